"""Tests for suffix arrays against a naive sort, and for repeat removal against sliding-window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tests.llm.support import (
    ODD_TEXTS,
    collect_by_id,
    replace_words,
    prose,
    with_conflicting_columns,
)
from viewmere.llm.queries import repeated_byte_removal
from viewmere.llm.repeats import remove_repeats
from viewmere.llm.suffix_array import (
    permuted_lcp_array,
    suffix_array,
    encode_with_sentinel,
)


def reference_remove_repeats(texts: dict, width: int) -> dict:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        hash(data[pos : pos + width])
        for data in encoded_texts.values()
        for pos in range(len(data) - width + 1)
    )
    results = {}
    for doc_id, data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if window_counts[hash(data[pos : pos + width])] > 1:
                removal_mask[pos : pos + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            retained_bytes,
        )
    return results


@given(
    st.binary(max_size=60)
    | st.builds(lambda unit, n: unit.encode() * n, st.text("ab\0"), st.integers(1, 9))
)
@search_settings(deadline=None, max_examples=400)
def test_suffix_and_lcp_arrays_match_reference(data):
    encoded = encode_with_sentinel(data)
    suffixes = suffix_array(encoded)
    assert suffixes.tolist() == sorted(
        range(len(encoded)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp_array(encoded, suffixes)[suffixes].tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(
    "text",
    [
        " ".join(prose(1, 2000)),
        "".join(replace_words(prose(2, 100), [pos]) for pos in range(20)),
        "".join(random.Random(3).choices("ab", k=9000)),
        "ab" * 2000 + "x" * 3000 + "ab" * 500,
    ],
    ids=["prose", "near copies", "two letters", "runs"],
)
def test_blockwise_induced_sorting_matches_reference_on_long_texts(text):
    data = text.encode()
    suffixes = suffix_array(encode_with_sentinel(data))
    assert suffixes.tolist() == sorted(
        range(len(data) + 1), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp_array(encode_with_sentinel(data), suffixes)[
        suffixes
    ].tolist() == [0, *expected_lcp]


def test_window_routed_to_one_shard_by_two_keys_does_not_match_itself(
    documents, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    full_text = " ".join(prose(4, 300))
    texts = [full_text] + [
        f"{'<' * 20}{pos}|{full_text[pos : pos + 30]}|{pos}{'>' * 20}"
        for pos in range(0, len(full_text), 7)
    ]
    actual = collect_by_id(remove_repeats(documents(texts), 40))
    assert (
        actual == reference_remove_repeats(dict(enumerate(texts)), 40)
        and actual[0][1] == []
    )


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            bool(spans),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in reference_remove_repeats(
            sample_texts, 400
        ).items()
    }
    assert collect_by_id(repeated_byte_removal(spark, sample_dir)) == expected


def test_flags_documents_by_repeats_not_length(spark, documents, tmp_path):
    shared, doubled, too_short, unique = (
        " ".join(prose(seed, 1000)) for seed in range(5, 9)
    )
    texts_with_repeats = [
        shared[:400],
        f"<{shared[:400]}>",
        f"{doubled[:400]}|{doubled[:400]}",
    ]
    clean_texts = [too_short[:399], f"<{too_short[:399]}>", unique, "", None]
    documents(texts_with_repeats + clean_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = repeated_byte_removal(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
    ]
    expected = [(400, True), (400, True), (800, True)] + [(0, False)] * len(clean_texts)
    assert collect_by_id(result_df, "n_removed", "has_repeats") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(15, 1 << 20), (16, 200), (1, 1 << 20)]
)
def test_removal_matches_reference_with_and_without_shard_key_splitting(
    documents, as_on_a_cluster, width, shard_bytes
):
    rng = random.Random(width)
    quote = " ".join(prose(1, 9))
    texts = ODD_TEXTS + [
        "".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(60)
    ]
    texts += [
        f"{rng.random()}{quote[rng.randrange(30) :]}{rng.random()}" for _ in range(80)
    ] + [quote] * 30
    texts += [
        "pq" * 8,
        "r" * width,
        "s" * (width + 1),
        "ABCDEFGHIJ",
        "KLMNOPQRST",
        "ABCDEFGHIJKLMNOPQRST",
    ]
    assert collect_by_id(
        remove_repeats(documents(texts), width, shard_bytes)
    ) == reference_remove_repeats(dict(enumerate(texts)), width)


def test_handles_length_boundary_long_texts_duplicate_ids_and_conflicting_columns(
    frame,
):
    long_text = " ".join(prose(2, 40_000))
    rows = [
        (1, long_text + "|" + long_text[100:700]),
        (2, f"<{long_text[32_600:33_000]}>"),
        (3, f"<{long_text[70_000:70_399]}>"),
    ]
    docs = with_conflicting_columns(
        frame("doc_id bigint, text string", [*rows, rows[2], (None, long_text)])
    )
    actual = collect_by_id(remove_repeats(docs))
    assert actual == reference_remove_repeats(dict(rows), 400)
    assert (
        actual[2][1:] == ([(1, 401)], b"<>")
        and actual[3][1] == []
        and len(actual[1][1]) == 3
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(documents, texts):
    assert collect_by_id(remove_repeats(documents(texts))) == reference_remove_repeats(
        dict(enumerate(texts)), 400
    )
