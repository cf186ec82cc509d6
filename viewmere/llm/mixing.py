"""Weighted source mixing that fits whole documents to each source's budget as a subset-sum problem.

Each source is repeated for as many full passes as fit in its target. The remaining budget is fitted against the
source's histogram of exact document lengths, and seeded sampling then fills the quota for each length. The solver
sees only one row per distinct length, and sampling ranks documents over range partitions, so a skewed source is never
collected into a single partition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs
from viewmere.llm.corpus import WHITESPACE, deduplicate_by_key
from viewmere.operators.joins import join_dimension
from viewmere.operators.ordering import add_row_number
from viewmere.workspace import broadcast_if_small, stage

# Minimum budget reserved for the knapsack solver, so it has enough combinations to reach the exact sum.
_KNAPSACK_TOKENS = 1 << 14
# Null-safe join key: unlike a bare null, a struct containing null is equal to itself.
_SOURCE_KEY = "struct(source) AS source_key"


def count_document_words(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (word count, split on ASCII whitespace)."""
    size_sql = (
        f"CAST(coalesce(regexp_count(text, r'[^{WHITESPACE}]+'), 0) AS BIGINT) AS size"
    )
    return stage(deduplicate_by_key(docs).selectExpr("doc_id", "source", size_sql))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, with sources sorted by code point and nulls last."""
    sources = sizes.selectExpr("source IS NULL AS unnamed", "source").distinct()
    weight_sql = f"{literal(map(float, weights))}[CAST((place - 1) % {len(weights)} AS INT)] AS weight"
    return add_row_number(sources, ["unnamed", "source"]).selectExpr(
        "source", weight_sql
    )


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weights = weights.selectExpr(
        _SOURCE_KEY, "nanvl(CAST(weight AS DOUBLE), 0D) AS weight"
    )
    weights = weights.groupBy("source_key").agg(*named_exprs(weight="max(weight)"))
    sources = length_counts.groupBy("source_key").agg(
        *named_exprs(source_size="sum(size * documents)")
    )
    sources = stage(
        sources.join(weights, "source_key", "left").selectExpr(
            "source_key",
            "source_size",
            "greatest(weight, 0D) AS weight",
            f"{max_repeats}D * source_size AS most",
        )
    )
    scale = 0.0
    while True:
        is_capped = f"most <= {literal(scale)} * weight"
        remaining_budget = f"{literal(float(budget_share))} * sum(source_size) - sum(IF({is_capped}, most, 0D))"
        next_scale = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0D, weight)))"
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.selectExpr(
                "source_key",
                "source_size",
                f"least(most, {literal(scale)} * weight) AS target",
            )
        scale = next_scale


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return per-length quotas, bounded by ``counts``, whose total length is closest to the budget.

    Ties go to the lower total. Each count is split into bundles of 1, 2, 4, ... documents (binary splitting), and the
    first bundle to reach each sum is recorded for backtracking.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = []
    remaining, bundle_size = counts.copy(), 1
    while remaining.any() and not reachable[budget]:
        for length_idx in np.flatnonzero(remaining):
            n_docs = min(bundle_size, remaining[length_idx])
            remaining[length_idx] -= n_docs
            weight = n_docs * lengths[length_idx]
            new_sums = weight + np.flatnonzero(
                reachable[:-weight] & ~reachable[weight:]
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((length_idx, n_docs))
            if reachable[budget]:
                break
        bundle_size *= 2

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        length_idx, n_docs = bundles[backpointers[total]]
        quotas[length_idx] += n_docs
        total -= n_docs * lengths[length_idx]
    return quotas


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each positive length to select so their total is at or near the budget.

    Most of the budget is allocated proportionally to preserve the length distribution, carrying the rounding error
    from each length to the next. The knapsack solver fits only the remainder, so its table size scales with the
    longest document rather than the budget.
    """
    proportional_budget = max(budget - max(_KNAPSACK_TOKENS, 2 * int(lengths.max())), 0)
    total = int(lengths @ counts)
    cumulative = 0
    allocated = 0
    quotas = np.zeros_like(counts)
    for length_idx, (length, n_docs) in enumerate(
        zip(lengths.tolist(), counts.tolist())
    ):
        cumulative += length * n_docs
        quotas[length_idx] = quota = min(
            n_docs, (cumulative * proportional_budget // total - allocated) // length
        )
        allocated += quota * length
    return quotas + _bounded_knapsack(lengths, counts - quotas, budget - allocated)


def _compute_quotas(histogram: pa.Table) -> pa.Table:
    """Compute per-length quotas for one source, processing lengths in seeded random order to avoid length bias."""
    histogram = histogram.sort_by([("turn", "ascending"), ("size", "ascending")])
    quotas = fit_budget(
        histogram["size"].to_numpy(),
        histogram["documents"].to_numpy(),
        histogram["budget"][0].as_py(),
    )
    return histogram.select(["source_key", "size"]).append_column(
        "quota", pa.array(quotas)
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    ``sizes`` has the columns ``doc_id``, ``source`` and ``size`` (in words or tokens). The budget is ``budget_share``
    times the total size, allocated by ``weights`` (``source``, ``weight``), with at most ``max_repeats`` copies per
    document. Each output row has the document's ``size``, ``source``, ``copies`` and ``taken`` (copies times size),
    plus its source's ``source_size`` and ``target``. Sampling among documents of equal length is determined by the
    seed, so results are reproducible regardless of partitioning.

    Null is treated as its own source. Sources without a positive weight get no budget, and duplicate weights resolve
    to the maximum. Documents with a null or zero size are never selected, and long documents are never split. Rows
    with a null ID are dropped, the rest are deduplicated by ID, and extra columns are ignored. Empty input returns an
    empty DataFrame.
    """
    sizes = sizes.selectExpr(
        "doc_id", _SOURCE_KEY, "greatest(CAST(size AS BIGINT), 0) AS size"
    )
    sizes = deduplicate_by_key(sizes, content="size")
    length_counts = stage(
        sizes.groupBy("source_key", "size").agg(*named_exprs(documents="count(*)"))
    )
    targets = _compute_source_targets(
        length_counts, weights, budget_share, max_repeats
    ).selectExpr(
        "*",
        "CAST(round(target) AS BIGINT) DIV greatest(source_size, 1) AS passes",
        "CAST(round(target) AS BIGINT) % greatest(source_size, 1) AS budget",
    )
    histograms = join_dimension(
        length_counts.filter("size > 0"), targets, "source_key"
    ).selectExpr(
        "source_key", "size", "documents", "budget", f"xxhash64({seed}, size) AS turn"
    )
    schema = length_counts.selectExpr("source_key", "size", "documents AS quota").schema
    quotas = histograms.groupBy("source_key").applyInArrow(_compute_quotas, schema)

    with_sort_key = sizes.selectExpr("*", f"xxhash64({seed}, doc_id) AS draw")
    ranked = add_row_number(
        with_sort_key, ["draw", "doc_id"], by=["source_key", "size"]
    )
    plan = join_dimension(
        join_dimension(ranked, quotas, ["source_key", "size"], "left"),
        targets,
        "source_key",
    )
    plan = plan.selectExpr(
        "*", "CAST(IF(size = 0, 0, passes + IF(place <= quota, 1, 0)) AS INT) AS copies"
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source_key.source",
        "copies",
    )


def apply_mixture_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to the plan, adding or overwriting a one-based ``copy_number`` column."""
    docs = deduplicate_by_key(docs).drop("copy_number")
    copies = plan.filter("copies > 0").selectExpr(
        "doc_id", "explode(sequence(1, copies)) AS copy_number"
    )
    return docs.join(broadcast_if_small(copies), "doc_id")
