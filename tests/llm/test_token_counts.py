"""Tests for token counting against the SentencePiece library."""

import os

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ODD_TEXTS, collect_by_id, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from viewmere.llm.queries import TOKENIZER_FILE, document_token_counts
from viewmere.llm.token_counts import count_tokens, load_vocabulary, token_counts

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)
VOCABULARY = load_vocabulary(MODEL_FILE)
FRAGMENTS = st.sampled_from(
    [
        " ",
        "▁",
        "a",
        "the",
        "ing",
        "=",
        "-",
        "\r",
        "\n",
        ");",
        "<s>",
        "é",
        "語",
        "😀",
        "1",
    ]
)
RUNS = st.builds(
    str.__mul__,
    FRAGMENTS | st.text(max_size=4),
    st.sampled_from([1, 1, 1, 2, 3, 17, 150]),
)


@given(st.lists(st.lists(RUNS).map("".join), max_size=5))
@settings(deadline=None, max_examples=200)
def test_counts_match_sentencepiece_for_arbitrary_text(texts):
    counts = count_tokens([text.encode() for text in texts], VOCABULARY)
    assert counts.tolist() == [len(REFERENCE_TOKENIZER.encode(text)) for text in texts]


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    counts = {
        doc_id: len(REFERENCE_TOKENIZER.encode(text))
        for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: (len(sample_texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    }
    assert collect_by_id(document_token_counts(spark, sample_dir)) == expected


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(frame):
    rows = [
        *enumerate([*ODD_TEXTS, " " * 200_001, "ab" * 100_000, "<s>x</s><unk>"]),
        (None, "a"),
        (4, "one"),
    ]
    docs = with_conflicting_columns(frame("doc_id bigint, text string", rows))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "")),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(token_counts(docs, MODEL_FILE), expected)


def test_handles_empty_input(documents):
    assert token_counts(documents([]), MODEL_FILE).collect() == []
