"""Tests for license detection: exact matches against a naive search, and fuzzy matches against edit distance."""

import random
import re

import pytest

from tests.llm.support import ODD_TEXTS, collect_by_id, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from viewmere.llm.licenses import LicenseNotice, find_license_notices
from viewmere.llm.queries import document_licenses

BASE_PHRASE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_scan(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def assert_job_matches_reference(spark, data_dir: str, texts: dict) -> dict:
    actual = collect_by_id(document_licenses(spark, data_dir))
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        i: reference_scan(text) for i, text in texts.items()
    }
    for *_, base_labels, labels, score in actual.values():
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            0 < score <= 1
        ) == bool(labels)
    return actual


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    assert_job_matches_reference(spark, sample_dir, sample_texts)


def test_handles_edge_case_texts_and_misspelt_notices(spark, documents, tmp_path):
    texts = [
        "Apachee Licence 2.0",
        "CC-BY cc_by\ncc cc by",
        "MIT License, MIT Licence, MIT license",
        "éMIT license",
    ]
    texts += [
        "submit licenses",
        "apache licensee apache license",
        "w " * 300_000 + "GNU General\tPublic License",
    ]
    documents(texts + ODD_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = assert_job_matches_reference(
        spark, str(tmp_path), dict(enumerate(texts + ODD_TEXTS))
    )
    assert actual[0][4:] == ("", "apache", 1 - 2 / 14) and actual[4][4:] == ("", "", 0)


def test_fuzzy_match_reports_minimum_edit_distance_only_within_limit(documents):
    rng = random.Random(1)
    phrase = "apache license"
    texts = []
    expected = {}
    for doc_id in range(1500):
        mutated = phrase
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", "e", "c", " "])
                + mutated[pos + rng.randrange(2) :]
            )
        words = f"see a {mutated} e now".split()
        texts.append(" ".join(words))
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(
            edit_distance(ngram, phrase) if abs(len(ngram) - len(phrase)) <= 2 else 3
            for ngram in ngrams
        )
        expected[doc_id] = (min_edits if min_edits <= 2 else None,)
    result_df = find_license_notices(
        documents(texts), [LicenseNotice("apache", phrase, 2)]
    )
    assert (
        collect_by_id(result_df.selectExpr("doc_id", "array_min(matches.edits)"))
        == expected
    )


def test_reports_spans_with_duplicate_rows_and_conflicting_columns(frame):
    docs = with_conflicting_columns(
        frame(
            "doc_id bigint, text string",
            [(i, "é: MIT -- Licence.") for i in (1, 1, None)],
        )
    )
    result_df = find_license_notices(
        docs, [LicenseNotice("mit", "MIT License", 1)] * 2
    ).selectExpr("doc_id", "inline(matches)")
    assert_rows_equal(
        result_df,
        [(i, 4, 18, 1, "mit", "MIT License", 1, 1 - 1 / 11) for i in (1, 1, None)],
    )


def test_handles_empty_inputs_and_rejects_invalid_notices(documents):
    assert find_license_notices(documents([])).collect() == []
    assert collect_by_id(find_license_notices(documents(["MIT License"]), [])) == {
        0: (2, [])
    }
    with pytest.raises(ValueError, match="more than half"):
        find_license_notices(documents([]), [LicenseNotice("any", "cc", 1)])
