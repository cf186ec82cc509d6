"""Tests for exact deduplication using content-defined chunking."""

import hashlib
import re

import pytest

from tests.llm.support import ODD_TEXTS, collect_by_id, prose, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal
from viewmere.llm.exact_dedup import (
    chunk_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from viewmere.llm.queries import exact_duplicate_groups


def expected_groups(texts: list) -> dict:
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return {
        i: (
            normalised.index(text),
            normalised.count(text),
            normalised.index(text) == i,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for i, text in enumerate(normalised)
    }


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir), "exact_duplicate_groups", sample_dir
    )


@pytest.mark.parametrize(("chunk_words", "hash_bits"), [(128, 64), (3, 2)])
def test_groups_are_exact_even_if_chunk_hashes_collide(
    documents, as_on_a_cluster, chunk_words, hash_bits
):
    long_doc_words = prose(1, 30_000)
    texts = (
        ODD_TEXTS
        + ["a b", "a  b", "a\x0b\x0cb", " a b", "a b ", "b a", "a b a b", "ab"]
        + ["hot copy"] * 40
    )
    texts += [
        " ".join(long_doc_words),
        "\n".join(long_doc_words),
        " ".join([*long_doc_words[:-1], "other"]),
    ]
    texts += [" ".join(prose(seed, 4, vocabulary=3)) for seed in range(100)]
    assert collect_by_id(
        find_exact_duplicates(documents(texts), chunk_words, hash_bits)
    ) == expected_groups(texts)


def test_inserted_word_changes_only_nearby_chunks(documents):
    words = prose(2, 5000)
    chunks = chunk_texts(
        documents([" ".join(words), " ".join(["new", *words])]), 64
    ).collect()
    before, after = (
        {row.chunk for row in chunks if row.doc_id == doc_id} for doc_id in (0, 1)
    )
    assert len(before) > 40 and len(after - before) <= 2


def test_handles_duplicate_and_null_ids_and_conflicting_columns(frame):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (3, "b"), (None, "a"), (4, None)]
    docs = with_conflicting_columns(frame("doc_id bigint, text string", rows))
    assert collect_by_id(find_exact_duplicates(docs), "keep_id", "group_size") == {
        1: (1, 2),
        2: (1, 2),
        3: (3, 1),
        4: (4, 1),
    }
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept"),
        [(1, "a", "extra"), (3, "b", "extra"), (4, None, "extra")],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(documents, texts):
    assert collect_by_id(find_exact_duplicates(documents(texts))) == expected_groups(
        texts
    )
