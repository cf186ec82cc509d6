"""Tests for running a corpus job by name from the command line."""

from viewmere.llm.__main__ import main


def test_job_writes_all_result_rows(
    spark, sample_dir, sample_texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv",
        ["viewmere.llm", "document_licenses", sample_dir, f"{tmp_path}/result"],
    )
    main()
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(sample_texts)
