"""Tests for the ordinal severity model using held-out accuracy. Toxic words in the generated corpora are synthetic."""

import random

import pytest

from tests.llm.support import (
    ODD_TEXTS,
    collect_by_id,
    prose,
    read_column,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewmere.llm.corpus import load_table
from viewmere.llm.queries import toxicity_severity
from viewmere.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity_model,
    predict_severity,
)

GRADES_SCHEMA = "doc_id bigint, grade int"
TOXIC_WORDS_BY_GRADE = ([], ["grumbo"], ["snarlik"], ["vilemog"])


def test_job_classifies_held_out_sample_documents(spark, large_dir, tmp_path):
    load_table(spark, large_dir, "documents").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    load_table(spark, large_dir, "labels").filter("doc_id % 3 > 0").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions = collect_by_id(
        toxicity_severity(spark, str(tmp_path)).filter("doc_id % 3 = 0"),
        "toxic",
        "grade",
    )
    assert set(predictions.values()) == {(False, 0), (True, 1), (True, 2)}
    labels = {
        doc_id: toxic
        for doc_id, toxic in read_column(large_dir, "labels", "toxic").items()
        if doc_id in predictions
    }
    clean_preds, toxic_preds = (
        [predictions[doc_id][0] for doc_id in labels if labels[doc_id] == label]
        for label in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.9
        and sum(clean_preds) / len(clean_preds) < 0.01
    )


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_accuracy_is_robust_to_many_duplicates_of_long_toxic_document(
    spark, large_dir, frame, ending
):
    texts = read_column(large_dir, "documents", "text")
    labels = read_column(large_dir, "labels", "toxic")
    duplicates = [(-i, texts[8828] + ending.format(i)) for i in range(1, 151)]
    grades = [(doc_id, toxic) for doc_id, toxic in labels.items() if doc_id % 3] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    docs = load_table(spark, large_dir, "documents").select("doc_id", "text")
    docs_with_duplicates = docs.union(frame("doc_id bigint, text string", duplicates))
    model = fit_severity_model(
        docs_with_duplicates, frame(GRADES_SCHEMA, grades), split_top_grade=True
    )
    predictions = collect_by_id(
        predict_severity(docs.filter("doc_id % 3 = 0"), model), "toxic"
    )
    clean_preds, toxic_preds = (
        [
            predictions[doc_id][0]
            for doc_id in predictions
            if labels.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.9
        and sum(clean_preds) / len(clean_preds) < 0.01
    )


def test_learns_every_toxic_word_in_large_vocabulary(documents, frame):
    words = [f"{prefix}{i:03x}" for prefix in "rp" for i in range(1500)]
    texts = [f"{word} {filler}" for word in words for filler in "abc"]
    grades = [(doc_id, int(text[0] == "r")) for doc_id, text in enumerate(texts)]
    predictions = collect_by_id(
        predict_severity(
            documents(words),
            fit_severity_model(documents(texts), frame(GRADES_SCHEMA, grades)),
        ),
        "toxic",
    )
    assert predictions == {
        doc_id: (word[0] == "r",) for doc_id, word in enumerate(words)
    }


def test_deduplicates_texts_for_sampling_and_training(documents, frame):
    def fit_model(seeds: list[int]) -> SeverityModel:
        docs = documents(
            [
                " ".join(prose(seed, 30) + TOXIC_WORDS_BY_GRADE[seed % 2])
                for seed in seeds
            ]
        )
        return fit_severity_model(
            docs,
            frame(
                GRADES_SCHEMA, [(doc_id, seed % 2) for doc_id, seed in enumerate(seeds)]
            ),
            max_rows=40,
        )

    assert fit_model([*range(40), *[1] * 500]) == fit_model([*range(40)])


def test_job_scores_every_document(spark, sample_dir, sample_texts):
    predictions = collect_by_id(toxicity_severity(spark, sample_dir), "toxic")
    labels = read_column(sample_dir, "labels", "toxic")
    assert predictions.keys() == sample_texts.keys()
    assert sum(
        predictions[doc_id][0] == toxic for doc_id, toxic in labels.items()
    ) > 0.98 * len(labels)


def test_separates_four_grades_with_shared_weights(documents, frame):
    docs = documents(
        [
            " ".join(prose(doc_id, 30) + TOXIC_WORDS_BY_GRADE[doc_id % 4])
            for doc_id in range(800)
        ]
    )
    model = fit_severity_model(
        docs,
        frame(GRADES_SCHEMA, [(doc_id, doc_id % 4) for doc_id in range(600)]),
        max_rows=500,
    )
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(
        model.thresholds
    )
    for row in predict_severity(docs.filter("doc_id >= 600"), model).collect():
        assert row.grade == row.doc_id % 4 == round(
            row.expected_severity
        ) and row.toxic == (row.grade > 0)


def test_splits_binary_toxic_label_into_mild_and_severe_grades(documents, frame):
    toxic_word_counts = [(0, 0, 1, 9)[doc_id % 4] for doc_id in range(200)]
    docs = documents(
        [
            " ".join(prose(seed, 30 - n) + ["grumbo"] * n)
            for seed, n in enumerate(toxic_word_counts)
        ]
    )
    labels = frame(
        GRADES_SCHEMA,
        [(doc_id, min(n, 1)) for doc_id, n in enumerate(toxic_word_counts)],
    )
    predictions = collect_by_id(
        predict_severity(docs, fit_severity_model(docs, labels, split_top_grade=True)),
        "grade",
    )
    assert {
        (n, *predictions[doc_id]) for doc_id, n in enumerate(toxic_word_counts)
    } == {(0, 0), (1, 1), (9, 2)}


def test_expected_severity_equals_mean_grade_without_signal(documents, frame):
    grades = random.Random(1).choices([0, 1, 3], [6, 3, 1], k=500)
    docs = documents(["the same words"] * 500)
    prediction = predict_severity(
        docs, fit_severity_model(docs, frame(GRADES_SCHEMA, list(enumerate(grades))))
    ).first()
    assert prediction.expected_severity == pytest.approx(sum(grades) / 500, abs=1e-3)
    assert prediction.toxic_probability == pytest.approx(
        1 - grades.count(0) / 500, abs=1e-3
    )


def test_handles_edge_case_texts_threshold_ties_duplicate_rows_and_conflicting_columns(
    frame,
):
    model = SeverityModel({"grumbo": 1.0}, (1.0,))
    clean_rows = [
        *enumerate([*ODD_TEXTS, "grumbo " + "w " * 99]),
        (None, "fine"),
        (4, "one"),
    ]
    toxic_rows = [
        (50, "GRUMBO!"),
        (50, "GRUMBO!"),
        (None, "w " * 200_000 + "grumbo " * 50),
    ]
    docs = with_conflicting_columns(
        frame("doc_id bigint, text string", clean_rows + toxic_rows)
    )
    assert_rows_equal(
        predict_severity(docs, model).filter("toxic").select("doc_id"),
        [(50,), (50,), (None,)],
    )
    assert drop_toxic(docs, model).columns == docs.columns
    assert_rows_equal(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("grades", "expected"),
    [([], 0), ([(0, None), (None, 1), (1, -1)], 0), ([(0, 0), (0, 2)], 2)],
)
def test_predicts_constant_when_labels_have_at_most_one_grade(
    documents, frame, grades, expected
):
    docs = documents(["a b", None])
    predictions_df = predict_severity(
        docs, fit_severity_model(docs, frame(GRADES_SCHEMA, grades))
    )
    assert set(
        collect_by_id(predictions_df, "expected_severity", "grade").values()
    ) == {(expected, expected)}


def test_handles_empty_input(documents, frame):
    assert (
        predict_severity(
            documents([]),
            fit_severity_model(documents([]), frame(GRADES_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
