"""Tests for the grouped prefix-filter Jaccard join against an all-pairs reference implementation."""

import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    ODD_TEXTS,
    collect_by_id,
    replace_words,
    reference_jaccard,
    prose,
    with_conflicting_columns,
)
from viewmere.llm import jaccard
from viewmere.llm.jaccard import drop_near_duplicates, jaccard_components
from viewmere.llm.queries import near_duplicate_components
from viewmere.llm.shingles import ShardingConfig


def make_near_duplicate_texts() -> list:
    """Generate loose and tight near-duplicate clusters, many exact duplicates, a long chain and low-vocabulary texts."""
    rng = random.Random(5)
    base_words = prose(1, 60)
    tight_cluster_words = prose(2, 200)
    chain_words = prose(3, 400)
    texts = ODD_TEXTS + [
        "a b c d",
        "A  B\tC\nD",
        "a b c d e",
        "a a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts += [
        replace_words(
            base_words, rng.sample(range(60), rng.randrange(4)), rng.choice("xyz")
        )
        for _ in range(70)
    ]
    texts += [
        replace_words(
            tight_cluster_words, rng.sample(range(200), rng.randrange(6)), f"u{i}_"
        )
        for i in range(60)
    ]
    texts += [" ".join(base_words)] * 40 + [
        " ".join(chain_words[start : start + 50]) for start in range(0, 300, 5)
    ]
    texts += [
        " ".join(prose(seed, rng.randrange(5, 60), vocabulary=2)) for seed in range(60)
    ]
    texts += [" ".join(base_words[:40] + prose(100 + seed, 8)) for seed in range(20)]
    rng.shuffle(texts)
    return texts


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    assert collect_by_id(
        near_duplicate_components(spark, sample_dir)
    ) == reference_jaccard(sample_texts)


@pytest.mark.parametrize(
    ("threshold", "count_links", "sharding"),
    [
        (0.75, True, ShardingConfig(2000, 3)),
        (0.5, True, ShardingConfig()),
        (0.75, False, ShardingConfig()),
    ],
)
def test_links_and_components_match_reference_regardless_of_sharding(
    documents, as_on_a_cluster, threshold, count_links, sharding
):
    texts = make_near_duplicate_texts()
    result_df = jaccard_components(
        documents(texts), threshold, 5, count_links, sharding, tile_load=4000
    )
    expected = reference_jaccard(dict(enumerate(texts)), Fraction(threshold))
    assert collect_by_id(result_df) == {
        doc_id: row if count_links else row[:2] for doc_id, row in expected.items()
    }


@pytest.mark.parametrize(
    ("edits", "count_links", "expected"),
    [(1, True, (196, 0, 1500)), (5, False, (196, 0))],
)
def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    documents, monkeypatch, edits, count_links, expected
):
    captured_tiles = []
    original_tiles_fn = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles_fn(*args))
        or captured_tiles[0],
    )
    base_words, rng = prose(4, 200), random.Random(4)
    texts = [" ".join(base_words)] + [
        replace_words(base_words, rng.sample(range(200), edits), f"u{i}_")
        for i in range(1500)
    ]
    result_df = jaccard_components(
        documents(texts),
        count_links=count_links,
        sharding=ShardingConfig(4000),
        tile_load=4000,
    )
    assert set(collect_by_id(result_df).values()) == {expected}
    assert captured_tiles[0].count() == 0


def test_handles_threshold_ties_long_texts_duplicate_ids_and_conflicting_columns(frame):
    words = prose(6, 24)
    long_doc_words = prose(7, 100_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (3, " ".join(words[6:])),
        (None, " ".join(words)),
    ]
    rows += [
        (1, " ".join(words)),
        (-5, " ".join(long_doc_words)),
        (2**62, replace_words(long_doc_words, [99_999])),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(frame("doc_id bigint, text string", rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(collect_by_id(deduped_df)) == [
        -5,
        1,
        3,
        7,
        8,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(documents, texts):
    assert collect_by_id(jaccard_components(documents(texts))) == reference_jaccard(
        dict(enumerate(texts))
    )
