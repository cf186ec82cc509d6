"""Benchmark decontamination using spaced seeds, implemented in pure Spark SQL.

A *seed* hashes the words at the ``#`` positions of a fixed mask and skips those at the ``-`` positions, so it tolerates
substitutions there. Documents and benchmark items are joined on their seeds, and each hit gives a candidate alignment
that is then verified word by word. The masks form a lossless family (Kucherov, Noe and Roytberg, "Multiseed Lossless
Filtration", 2005): at least one seed matches for every placement of the allowed substitutions.
Items shorter than every mask are hashed in full, using a contiguous mask of the same length.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs
from viewmere.functions.text import words
from viewmere.llm.corpus import select_texts, exclude_documents
from viewmere.operators.joins import join_dimension
from viewmere.operators.reshape import union_all
from viewmere.workspace import broadcast_if_small, stage


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Raises ``ValueError`` if the masks could miss such an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-#-##", "##--####")

    def __post_init__(self) -> None:
        seed_positions = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seed_positions):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _extract_seeds(
    tokenized: DataFrame, masks: tuple[str, ...], *columns: str
) -> DataFrame:
    """Compute a ``seed`` hash for each mask at every ``position`` where it fits within ``words``."""
    min_length = min(map(len, masks))
    hashed = tokenized.selectExpr(
        *columns, "transform(words, word -> xxhash64(word)) AS hashes"
    )
    positions = hashed.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(hashes) - {min_length}, 0))) AS position",
    )
    seeds = []
    for mask in masks:
        hash_args = ", ".join(
            f"hashes[position + {offset}]" for offset in _mask_offsets(mask)
        )
        seeds.append(
            f"IF(position + {len(mask)} <= size(hashes), xxhash64({literal(mask)}, {hash_args}), NULL)"
        )
    return positions.selectExpr(
        *columns, "position", f"explode(array({', '.join(seeds)})) AS seed"
    ).dropna(subset="seed")


def _find_alignments(
    texts: DataFrame, items: DataFrame, masks: tuple[str, ...]
) -> DataFrame:
    """Find candidate alignments by joining on seeds. ``shift`` is the item's word offset within the document."""
    short_items = items.filter(
        f"item_words > 0 AND item_words < {min(map(len, masks))}"
    )
    exact_masks = sorted(
        "#" * row.item_words
        for row in short_items.select("item_words").distinct().collect()
    )
    groups = [
        (items, masks),
        *(
            (short_items.filter(f"item_words = {len(mask)}"), (mask,))
            for mask in exact_masks
        ),
    ]
    item_seeds = union_all(
        _extract_seeds(group, group_masks, "item_key", "item_words")
        for group, group_masks in groups
    )
    item_seeds = item_seeds.withColumnRenamed("position", "item_position")
    doc_seeds = _extract_seeds(
        texts.select("doc_id", words("text").alias("words")),
        (*masks, *exact_masks),
        "doc_id",
    )
    hits = doc_seeds.join(broadcast_if_small(item_seeds), "seed")
    return hits.selectExpr(
        "doc_id", "item_key", "item_words", "position - item_position AS shift"
    ).distinct()


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        "item_id", words("coalesce(text, '')").alias("words")
    ).distinct()
    items = stage(
        items.selectExpr(
            "*", "xxhash64(words) AS item_key", "size(words) AS item_words"
        )
    )
    alignments = stage(_find_alignments(texts, items, rule.masks))

    candidates = texts.join(
        broadcast_if_small(alignments.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    passages = alignments.join(
        candidates.select("doc_id", words("text").alias("words")), "doc_id"
    ).selectExpr(
        "* EXCEPT (words)",
        "slice(words, greatest(shift, 0) + 1, item_words + least(shift, 0)) AS passage",
    )
    compared = join_dimension(passages, items, ["item_key", "item_words"]).selectExpr(
        "doc_id",
        "item_id",
        "item_words",
        "greatest(shift, 0) AS passage_start",
        f"least(item_words, {rule.window}) AS width",
        f"IF(item_words < {rule.window}, 0, {rule.substitutions}) AS allowed",
        "transform(passage, (word, i) -> word = words[i - least(shift, 0)]) AS same",
    )
    is_match = "i + width <= size(same) AND size(array_remove(slice(same, i + 1, width), true)) <= allowed"
    # Drop non-matches with explode: predicate pushdown on a row filter would repeat the comparison for every window.
    starts_sql = f"filter(array(filter(sequence(0, size(same)), i -> {is_match})), found -> size(found) > 0)"
    overlaps = compared.selectExpr("*", f"explode({starts_sql}) AS starts").selectExpr(
        "*",
        "slice(same, starts[0] + 1, array_max(starts) - starts[0] + width) AS overlap",
    )
    return overlaps.selectExpr(
        "doc_id",
        "item_id",
        "passage_start + starts[0] AS first_word",
        "size(overlap) AS n_words",
        "size(array_remove(overlap, true)) AS n_substituted",
        "item_words",
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find all overlaps between documents and benchmark items (``item_id``, ``text``).

    An overlap starts at ``first_word`` (zero-based) and spans ``n_words`` words, from the first to the last matching
    window of an alignment. ``n_substituted`` is its mismatch count and ``item_words`` is the item's word count.

    Matching ignores case and punctuation. Items shorter than the window, including single words, must match exactly
    and in full. Items with no words, such as null or empty ones, never match. Items are deduplicated.
    """
    return _find_overlaps(select_texts(docs), benchmark, rule)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_overlaps``, and the item and length of its longest overlap.

    Ties for the longest overlap go to the highest ``item_id``. Long texts are not truncated. Null and empty texts are
    never flagged, and an empty benchmark flags nothing. Rows with a null ID are dropped, the rest are deduplicated by
    ID, and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = select_texts(docs)
    doc_overlaps = _find_overlaps(texts, benchmark, rule).groupBy("doc_id")
    doc_overlaps = doc_overlaps.agg(
        *named_exprs(n_overlaps="count(*)", longest="max(struct(n_words, item_id))")
    )
    return texts.join(doc_overlaps, "doc_id", "left").selectExpr(
        "doc_id",
        "n_overlaps IS NOT NULL AS contaminated",
        "coalesce(n_overlaps, 0) AS n_overlaps",
        "coalesce(longest.n_words, 0) AS overlap_words",
        "longest.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns."""
    return exclude_documents(
        docs, find_benchmark_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )
