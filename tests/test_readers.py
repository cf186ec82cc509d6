"""Tests for the CSV and JSON readers. All file contents, including malformed inputs, are synthetic."""

import json
import os
import random
import time
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import tables
from tests.support.compare import assert_rows_equal
from tests.support.delivered import LandedFiles, read_csv_text
from viewmere.operators.conform import Lookups
from viewmere.operators.deliveries import identify_source
from viewmere.plans.ingest import queries
from viewmere.plans.ingest.deliveries import CsvDelivery
from viewmere.schemas import MOVIES, REVIEWS, SOURCES, USERS
from viewmere.sources import files
from viewmere.sources.csv_bodies import explode_csv_cells, parse_csv_bodies
from viewmere.sources.json_bodies import explode_json_cells, parse_json_bodies
from viewmere.sources.lake import Lake

BODIES_SCHEMA = "file_id bigint, body string"
CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "a",
    "NA",
    " ",
    "\\",
    "é",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]


@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=16).map("".join),
        min_size=40,
        max_size=60,
    )
)
@hypothesis_settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_csv_parser_matches_reference_parser_on_arbitrary_text(spark, texts):
    bodies = texts + ["a,b,c,d\n" + text for text in texts]
    parsed_df = parse_csv_bodies(
        spark.createDataFrame(
            tables.make_arrow_table(BODIES_SCHEMA, list(enumerate(bodies)))
        )
    )
    for row in parsed_df.collect():
        actual = (
            None
            if row.problem
            else (
                row.header,
                [
                    cells + [None] * (len(row.header) - len(cells))
                    for cells in row.records
                ],
            )
        )
        assert actual == read_csv_text(bodies[row.file_id]), repr(bodies[row.file_id])


def test_large_csv_field_with_quotes_and_newlines_is_parsed_intact(frame):
    text = 'say "hi",\r\n' * 100_000
    body = 'text,n\n"' + text.replace('"', '""') + '",1\n'
    assert_rows_equal(
        explode_csv_cells(parse_csv_bodies(frame(BODIES_SCHEMA, [(1, body)]))),
        [(1, 0, 0, "text", text), (1, 0, 1, "n", "1")],
    )


def test_record_and_column_oriented_json_produce_same_cells(frame):
    records = [
        {"a": "12", "b": 1.5, "c": None},
        {"a": "", "b": True, "c": {"nested": 1}},
        {"a": 'q"\\\n'},
    ]
    columns = {
        name: {
            str(i): record[name] for i, record in enumerate(records) if name in record
        }
        for name in "abc"
    }
    expected_cells = [
        (0, "a", "12", None, None),
        (0, "b", None, 1.5, None),
        (1, "a", "", None, None),
        (1, "b", None, None, True),
        (2, "a", 'q"\\\n', None, None),
    ]
    parsed_df = parse_json_bodies(
        frame(
            BODIES_SCHEMA,
            [(1, json.dumps(records, indent=1)), (2, json.dumps(columns))],
        )
    )
    assert_rows_equal(
        explode_json_cells(parsed_df),
        [(file_id, *cell) for file_id in (1, 2) for cell in expected_cells],
    )


def test_malformed_or_unsupported_json_is_flagged_unreadable(frame):
    bodies = [
        "",
        "null",
        "7",
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}][]',
        "[null]",
        "[[]]",
        '{"a": 1}',
        '{"a": null}',
        "[{'a': 1}]",
    ]
    assert (
        parse_json_bodies(frame(BODIES_SCHEMA, list(enumerate(bodies))))
        .filter("problem IS NULL")
        .collect()
        == []
    )


def test_json_parser_matches_python_reference_on_random_documents(spark, tmp_path):
    rng = random.Random(5)
    values = [
        "1",
        "-0.1",
        "1e-7",
        "12345678901234567890",
        "true",
        "null",
        "NaN",
        '"NA"',
        '"\\u00e9"',
        "[1]",
        '{"x": 1, "x": 2}',
    ]

    def generate_object(keys: list[str], value_factory) -> str:
        return (
            "{"
            + ", ".join(
                f'"{key}": {value_factory()}'
                for key in rng.choices(keys, k=rng.randrange(4))
            )
            + "}"
        )

    def generate_document() -> str:
        names = ["user_id", "age", "subscription_plan", "subscription_type", "A.b", ""]
        if rng.random() < 0.5:
            text = (
                "["
                + ", ".join(
                    generate_object(names, lambda: rng.choice(values))
                    for _ in range(rng.randrange(4))
                )
                + "]"
            )
        else:
            text = generate_object(
                names,
                lambda: generate_object(["0", "1", "10"], lambda: rng.choice(values)),
            )
        return text[: rng.randrange(len(text))] if rng.random() < 0.1 else text

    landing_rows = [
        (file_id, "users", "json", datetime(2025, 12, 1), generate_document())
        for file_id in range(400)
    ]
    data_dir = tables.write_tables(tmp_path, {"landing_files": landing_rows})
    assert_rows_equal(
        queries.json_read_cells(spark, data_dir),
        LandedFiles(data_dir).json_read_cells(),
    )
    assert_rows_equal(
        queries.files_read_inferred_types(spark, data_dir),
        LandedFiles(data_dir).files_read_inferred_types(),
    )
    assert_rows_equal(
        queries.raw_validation_snapshot(spark, data_dir),
        LandedFiles(data_dir).raw_validation_snapshot(),
    )


def test_duplicate_json_key_does_not_cause_quadratic_parse_time(frame):
    def measure_parse_seconds(extra_members: str, expected_sum: int) -> float:
        body = (
            '{"n": {'
            + ", ".join(f'"{number}": 1' for number in range(100_000))
            + extra_members
            + "}}"
        )
        cells = explode_json_cells(
            parse_json_bodies(frame("file_id bigint, body string", [(1, body)]))
        )
        start_time = time.time()
        assert cells.selectExpr("count(*)", "sum(number_value)").first() == (
            100_000,
            expected_sum,
        )
        return time.time() - start_time

    baseline_seconds = measure_parse_seconds("", 100_000)
    assert measure_parse_seconds(', "7": 8', 100_007) < 5 * baseline_seconds + 5


def test_bronze_accepts_fractional_release_year(frame):
    landing_rows = [
        (1, "movies", "csv", None, "movie_id,title,release_year\nm,Half,1999.5\n")
    ]
    delivery = CsvDelivery(frame(tables.SCHEMAS["landing_files"], landing_rows))
    row = delivery.bronze(MOVIES, Lookups(), datetime(2026, 1, 1)).first()
    assert (row.release_year, row.unparsed_values) == (1999.5, {})


def test_unreadable_files_are_reported_with_the_reason(spark, awkward_dir, tmp_path):
    queries.csv_read_cells(spark, awkward_dir, str(tmp_path))
    error_counts = (
        spark.read.json(str(tmp_path / "unreadable-csv-files-*"))
        .groupBy("problem")
        .count()
    )
    assert_rows_equal(
        error_counts,
        [("no header", 2), ("unclosed quote", 1), ("record longer than header", 1)],
    )


def test_bronze_preserves_extra_columns_and_unparsed_values(frame):
    landing_df = frame(
        tables.SCHEMAS["landing_files"],
        [(1, "users", "csv", None, "user_id,age,city,Note,note\nu1,old,Ely,a,b\n")],
    )
    row = CsvDelivery(landing_df).bronze(USERS, Lookups(), datetime(2026, 1, 1)).first()
    assert (row.age, row.city, row.unparsed_values, row.extra_columns) == (
        None,
        "Ely",
        {"age": "old"},
        {"Note": "a", "note": "b"},
    )


def test_bronze_load_counts_match_manifest_and_quality_reports(
    spark, awkward_dir, tmp_path
):
    load_results = queries.bronze_layer_load(spark, awkward_dir, str(tmp_path))
    loaded_counts = (
        load_results.filter("status = 'loaded'")
        .groupBy("source_name")
        .sum("rows_loaded")
        .collect()
    )
    lake = Lake(spark, str(tmp_path))
    assert_rows_equal(lake.manifest().select("table_name", "row_count"), loaded_counts)
    assert_rows_equal(
        lake.reports.read("bronze").select("table_name", "total_records"), loaded_counts
    )


def test_each_validation_run_writes_separate_full_snapshot(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result = queries.raw_validation_snapshot(spark, awkward_dir, str(tmp_path))
    row_counts = dict(result.select("source_name", "total_records").collect())
    assert len(list(tmp_path.iterdir())) == 2
    for run_dir in tmp_path.iterdir():
        assert {
            name: spark.read.parquet(f"{run_dir}/snapshot/{name}").count()
            for name in SOURCES
        } == row_counts
        assert spark.read.json(f"{run_dir}/validation").count() == result.count()


def test_source_is_identified_by_its_columns(frame):
    assert (
        identify_source(frame("user_id string, movie_id string, rating double", []))
        is REVIEWS
    )
    assert identify_source(frame("title string", [])) is MOVIES
    assert identify_source(frame("invoice string", [])) is None


def test_csv_round_trip_preserves_text(spark, frame, tmp_path):
    rng = random.Random(4)
    rows = [
        (
            str(n),
            *(
                "x".join(rng.choices(CSV_FRAGMENTS + ["#", "\t"], k=3))
                for _ in range(2)
            ),
        )
        for n in range(500)
    ]
    rows += [("null", None, None), ("quotes", '""', '"'), ("breaks", "\n\n", "\r")]
    files.write_csv(
        frame("id string, `a,b` string, c string", rows), str(tmp_path / "out")
    )
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path / "out")),
        [(None, None, None) if row[0] == "null" else row for row in rows],
    )


def test_csv_schema_inference_selects_narrowest_type(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,gappy,number,flag,text,blank\r\n0,1,1.5,True,7,\r\n+1,NA,2,false,x,n/a\r\n"
    )
    typed_df = files.read_untyped(spark, str(tmp_path / "t.csv"))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert_rows_equal(
        typed_df, [(0, 1.0, 1.5, True, "7", None), (1, None, 2.0, False, "x", None)]
    )


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "document",
    [
        [{"id": "007", "x": 1.5}, {"id": "8"}],
        {"id": {"0": "007", "1": "8"}, "x": {"0": 1.5}},
    ],
)
def test_read_json_supports_record_and_column_oriented_files(spark, tmp_path, document):
    (tmp_path / "t.json").write_text(json.dumps(document, indent=2))
    assert_rows_equal(
        files.read_json(spark, str(tmp_path / "t.json")), [(7, 1.5), (8, None)]
    )


def test_landing_files_are_numbered_by_modification_time(spark, tmp_path: Path):
    for name, mtime in [
        ("users/b.csv", 1),
        ("movies/z.json", 2),
        ("users/a.csv", 3),
        ("users/notes.txt", 0),
    ]:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(name)
        os.utime(path, (mtime, mtime))
    expected = [
        (1, "users", "csv", "users/b.csv"),
        (2, "movies", "json", "movies/z.json"),
        (3, "users", "csv", "users/a.csv"),
    ]
    assert_rows_equal(
        files.read_landing_folder(spark, str(tmp_path)).drop("received_at"), expected
    )
