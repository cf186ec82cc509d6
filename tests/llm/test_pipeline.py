"""Tests for the corpus pipeline, comparing each stage with a reference implementation on the same input."""

import re
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    ODD_TEXTS,
    replace_words,
    reference_jaccard,
    reference_leaks,
    prose,
    read_column,
    with_conflicting_columns,
)
from viewmere.llm.corpus import load_table
from viewmere.workspace import stage

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def write_corpus(frame, output_dir, docs: list, labels: list, items: list) -> str:
    with_conflicting_columns(frame(DOCS_SCHEMA, docs)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    frame("doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    frame("item_id bigint, text string", items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_matches_reference_on_sample_documents(spark, sample_dir):
    stage_dfs = [load_table(spark, sample_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, exact_deduped, near_deduped, decontaminated = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs[1:-1]
    )

    labels = read_column(sample_dir, "labels", "toxic")
    assert sum(
        (doc_id in non_toxic) != toxic for doc_id, toxic in labels.items()
    ) > 0.98 * len(labels)
    min_id_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", non_toxic[doc_id]): doc_id
        for doc_id in sorted(non_toxic, reverse=True)
    }
    assert exact_deduped.keys() == set(min_id_by_text.values())
    assert near_deduped.keys() == {
        component for _, component, _ in reference_jaccard(exact_deduped).values()
    }
    leaks = reference_leaks(near_deduped, read_column(sample_dir, "benchmark", "text"))
    assert decontaminated.keys() == near_deduped.keys() - {
        doc_id for doc_id, _ in leaks
    }
    assert len(non_toxic) > len(exact_deduped) > len(near_deduped) > len(decontaminated)

    copy_counts = Counter(row.doc_id for row in stage_dfs[-1].collect())
    sizes = {
        doc_id: len(text.encode().split()) for doc_id, text in decontaminated.items()
    }
    assert max(copy_counts.values()) == 2
    assert (
        abs(
            sum(sizes[doc_id] * n for doc_id, n in copy_counts.items())
            - 1.5 * sum(sizes.values())
        )
        <= 10
    )


def test_drops_injected_bad_documents_and_handles_edge_case_rows(
    spark, frame, tmp_path
):
    # "grumbo" is a synthetic toxic word.
    texts = [" ".join(prose(n, 60) + ["grumbo"] * 2 * (n % 4 == 0)) for n in range(80)]
    texts += [
        texts[1].replace(" ", "\n"),
        replace_words(texts[2].split(), [30]),
        *ODD_TEXTS,
    ]
    docs = [(n, text, None) for n, text in enumerate(texts)]
    labels = [(n, None, int(n % 4 == 0)) for n in range(60)] + [
        (61, 1, None),
        (None, 1, 1),
    ]
    items = [(1, " ".join(texts[3].split()[20:40])), (None, None)]
    mixed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            frame, tmp_path, [*docs, docs[5], (None, "a", "b")], labels, items
        ),
    )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts.keys() == {n for n in range(80) if n % 4 and n != 3} | {
        86,
        88,
        89,
        90,
        91,
        92,
    }
    assert set(copy_counts.values()) == {1, 2}


def test_handles_empty_tables(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(frame, tmp_path, [], [], [])).collect()
        == []
    )
