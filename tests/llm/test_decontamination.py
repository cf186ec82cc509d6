"""Tests for spaced-seed decontamination against a reference word-alignment implementation."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    ODD_TEXTS,
    collect_by_id,
    replace_words,
    reference_leaks,
    prose,
    read_column,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewmere.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from viewmere.llm.queries import benchmark_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    actual = collect_by_id(benchmark_contamination(spark, sample_dir), "contaminated")
    contaminated_ids = {
        doc_id
        for doc_id, _ in reference_leaks(
            sample_texts, read_column(sample_dir, "benchmark", "text")
        )
    }
    assert contaminated_ids and actual == {
        doc_id: (doc_id in contaminated_ids,) for doc_id in sample_texts
    }


def test_matches_with_any_two_substitutions_but_not_three(documents, frame):
    item = prose(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    result_df = detect_contamination(
        documents([replace_words(item, positions) for positions in substitutions]),
        frame(ITEMS_SCHEMA, [(9, " ".join(item))]),
    )
    expected = [
        (True, 1, 13, 9) if len(positions) == 2 else (False, 0, 0, None)
        for positions in substitutions
    ]
    assert collect_by_id(result_df) == dict(enumerate(expected))


def test_small_vocabulary_overlaps_match_reference_without_broadcast_joins(
    documents, frame, as_on_a_cluster
):
    rng = random.Random(2)
    items = {
        item_id: " ".join(prose(item_id, rng.randrange(5, 25), vocabulary=3))
        for item_id in range(30)
    }
    texts = ODD_TEXTS + [
        " ".join(prose(100 + seed, rng.randrange(40), vocabulary=3))
        for seed in range(300)
    ]
    overlaps = find_benchmark_overlaps(
        documents(texts), frame(ITEMS_SCHEMA, list(items.items()))
    ).collect()
    assert (
        {(row.doc_id, row.item_id) for row in overlaps}
        == reference_leaks(dict(enumerate(texts)), items)
        != set()
    )


def test_locates_overlaps_ignoring_case_and_punctuation(documents, frame):
    item = prose(3, 30)
    texts = [
        " ".join(prose(4, 100_000)) + " " + replace_words(item, [10, 20]).upper(),
        ", ".join(item[12:]),
    ]
    items = frame(
        ITEMS_SCHEMA,
        [(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (4, item[12])],
    )
    expected = [(0, 1, 100_000, 30, 2, 30), (1, 1, 0, 18, 0, 30), (1, 4, 0, 1, 0, 1)]
    expected += [
        (0, 4, pos, 1, 0, 1)
        for pos, word in enumerate(texts[0].lower().split())
        if word == item[12]
    ]
    assert_rows_equal(find_benchmark_overlaps(documents(texts), items), expected)


def test_short_items_of_every_length_require_full_match(documents, frame):
    items = {n: [f"i{n}w{pos}" for pos in range(n)] for n in range(1, 13)}
    texts, expected = [], []
    for n, item in items.items():
        expected += [(len(texts), n, 0, n, 0, n), (len(texts) + 1, n, 20, n, 0, n)]
        texts += [
            " ".join(item),
            " ".join(prose(n, 20) + item + ["end"]),
            " ".join(item[:-1]),
            replace_words(item, [n // 2]),
        ]
    benchmark = frame(ITEMS_SCHEMA, [(n, " ".join(item)) for n, item in items.items()])
    assert_rows_equal(find_benchmark_overlaps(documents(texts), benchmark), expected)


def test_handles_duplicate_and_null_ids_and_conflicting_columns(frame):
    leaked_text = " ".join(prose(5, 20))
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (2, "clean"),
        (2, "clean"),
        (None, "clean"),
        (3, None),
    ]
    docs = with_conflicting_columns(frame("doc_id bigint, text string", rows))
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(frame(ITEMS_SCHEMA, [(None, leaked_text)]))
    )
    assert clean_df.columns == docs.columns and sorted(collect_by_id(clean_df)) == [
        2,
        3,
    ]


def test_handles_empty_tables(documents, frame):
    assert (
        detect_contamination(documents([]), frame(ITEMS_SCHEMA, [(1, "a b c")])).count()
        == 0
    )
    assert collect_by_id(
        detect_contamination(documents(["a b c"]), frame(ITEMS_SCHEMA, [])),
        "contaminated",
    ) == {0: (False,)}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("######",))
