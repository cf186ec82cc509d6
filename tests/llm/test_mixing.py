"""Tests for source mixing: targets against exact fractions, and budget fitting against brute-force subset sums."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ODD_TEXTS, collect_by_id, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from viewmere.llm.mixing import fit_budget, apply_mixture_plan, plan_mixture
from viewmere.llm.queries import source_mixture, plan_default_mixture

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    budget, targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def check_plan_deviations(rows: list, texts: dict) -> list[float]:
    """Validate a plan's sizes, targets and limits, and return each source's absolute deviation from its target."""
    sizes, selected_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += len((texts[row.doc_id] or "").encode().split())
        selected_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            float(targets[row.source])
        )
        assert row.size == len(
            (texts[row.doc_id] or "").encode().split()
        ) and row.taken in (0, row.size, 2 * row.size)
    return [abs(selected_sizes[source] - target) for source, target in targets.items()]


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=5),
    st.floats(0, 1),
)
@settings(deadline=None)
def test_small_budget_selects_nearest_subset_sum(histogram, share):
    lengths = np.array(list(histogram))
    available_counts = np.array(list(histogram.values()))
    budget, subset_sums = int(share * (lengths @ available_counts)), {0}
    for length, n_docs in histogram.items():
        subset_sums = {
            total + length * count
            for total in subset_sums
            for count in range(n_docs + 1)
        }
    selected_counts = fit_budget(lengths, available_counts, budget)
    assert (0 <= selected_counts).all() and (selected_counts <= available_counts).all()
    assert selected_counts @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_proportionally():
    lengths = np.arange(50, 5000)
    available_counts = np.full(4950, 10**7)
    budget = int(lengths @ available_counts) // 3 + 1
    selected_counts = fit_budget(lengths, available_counts, budget)
    assert (
        selected_counts @ lengths == budget
        and np.abs(selected_counts / available_counts - 1 / 3).max() < 1e-4
    )


def test_sample_sources_meet_targets_to_nearest_word(spark, sample_dir, sample_texts):
    assert (
        max(
            check_plan_deviations(
                source_mixture(spark, sample_dir).collect(), sample_texts
            )
        )
        <= 0.5
    )


def test_mixture_is_independent_of_partitioning_with_skew_ties_and_edge_cases(
    frame, as_on_a_cluster
):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["w " * rng.randrange(1, 9) for _ in range(600)]
    sources = [rng.choice(["hot"] * 9 + [None, "", "Z", "\uffff", "😀"]) for _ in texts]
    rows = [*zip(range(len(texts)), texts, ["wordless", *sources[1:]])]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, [*rows, rows[20], (None, "a b", "hot")])
    )
    plan = plan_default_mixture(docs.repartition(5))
    assert max(check_plan_deviations(plan.collect(), dict(enumerate(texts)))) <= 0.5
    assert collect_by_id(plan) == collect_by_id(
        plan_default_mixture(frame(DOCS_SCHEMA, rows[::-1]))
    )

    mixed_df = apply_mixture_plan(docs, plan)
    assert mixed_df.columns == [*docs.columns, "copy_number"]
    expected_copies = [
        (row.doc_id, i + 1) for row in plan.collect() for i in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "copy_number"), expected_copies)


def test_applies_custom_weights_without_truncating_long_documents(frame):
    sizes = frame(
        "doc_id bigint, source string, size bigint",
        [(1, "a", 10**6), (2, "b", 10**6), (3, "c", None)],
    )
    weights = frame(
        "source string, weight double",
        [("a", 0.0), ("a", 3.0), ("b", None), ("unused", 9.0)],
    )
    plan = collect_by_id(
        plan_mixture(sizes, weights, budget_share=0.9, max_repeats=3),
        "target",
        "copies",
    )
    assert plan == {1: (1.8e6, 2), 2: (0, 0), 3: (0, 0)}


def test_handles_empty_input(frame):
    assert plan_default_mixture(frame(DOCS_SCHEMA, [])).collect() == []
