"""Tests for data quality threshold boundaries, stored reports and sketch error bounds."""

import bisect
import json
from collections import Counter
from datetime import date, datetime
from math import nan

import pytest

from tests.support.compare import assert_rows_equal, column, fetch_sql_rows
from viewmere.operators import distributions, profiling, reports, sketches, validation
from viewmere.plans.analytics.queries import approx_title_reach
from viewmere.plans.quality import queries
from viewmere.schemas import USERS
from viewmere.sources.report_store import ReportStore

NOW = datetime(2026, 1, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_exactly_ten_percent_missing_is_not_flagged_and_exactly_five_is_complete(spark):
    df = spark.range(100).selectExpr(
        *(f"IF(id < {n}, double('NaN'), id) AS gaps_{n}" for n in (5, 6, 10, 11))
    )
    expected = [
        (5, False, True),
        (6, False, False),
        (10, False, False),
        (11, True, False),
    ]
    assert_rows_equal(
        profiling.missing_values(df).select(
            "missing_count", "above_threshold", "is_complete"
        ),
        expected,
    )


def test_duplicate_detection_ignores_lineage_and_treats_nan_as_null(frame):
    df = frame(
        "bronze_id bigint, a string, x double",
        [(0, "a", None), (1, "a", nan), (2, "a", None), (3, "A", None)],
    )
    assert_rows_equal(profiling.profile_duplicate_rows(df), [(4, 2, 50.0, True)])


@pytest.mark.parametrize(
    ("values", "outliers"),
    [([10] * 10 + [1000], 1), ([10] * 9 + [1000], 0), ([7] * 5, 0), ([7], 0)],
)
def test_outlier_detection_uses_sample_stddev(frame, values, outliers):
    df = frame("x int", values)
    assert profiling.zscore_outliers(df, ["x"]).first().outlier_count == outliers
    assert profiling.find_outlier_rows(df, ["x"], []).count() == outliers


def test_date_ranges_count_timestamps_and_treat_unparseable_text_as_invalid(frame):
    df = frame("t string", ["2024-05-01 08:00:00", "2024-05-01T09:00:00", "soon", None])
    assert_rows_equal(
        profiling.date_ranges(df, ["t"]),
        [("t", date(2024, 5, 1), date(2024, 5, 1), 2, 2, True)],
    )


def test_constant_column_has_null_correlation(frame):
    df = frame(
        "a double, b double, c double",
        [(1.0, 9.0, 0.1), (2.0, 7.0, 0.1), (3.0, 5.0, 0.1), (None, 0.0, None)],
    )
    expected = [
        ("a", "b", 3, -1.0, True),
        ("a", "c", 3, None, False),
        ("b", "c", 3, None, False),
    ]
    assert_rows_equal(profiling.compute_correlations(df, ["c", "b", "a"]), expected)


@pytest.mark.parametrize("value", [42.7, 15.99])
def test_constant_column_has_zero_variance_across_uneven_partitions(uneven_rows, value):
    df = uneven_rows.selectExpr(
        f"IF(id = 0, NULL, {value}D) AS age",
        "IF(id = 0, 5D, 99.9D) AS partly",
        "double(id) AS rising",
    )
    assert profiling.zscore_outliers(df, ["age"]).collect() == [
        ("age", value, 0.0, 0, 0.0)
    ]
    assert profiling.find_outlier_rows(df, ["age"], []).count() == 0
    assert reports.build_quality_report(df, USERS, NOW).first().outliers == {
        "age": (value, 0.0, 0, 0.0)
    }
    correlations = profiling.compute_correlations(df, df.columns).filter(
        "column_a = 'age'"
    )
    assert (
        correlations.select("correlation", "is_high").collect() == [(None, False)] * 2
    )


def test_cardinality_above_fifty_is_flagged(spark):
    df = spark.range(51).selectExpr("id AS many", "least(id, 49) AS enough")
    assert_rows_equal(
        profiling.cardinality(df, df.columns),
        [("many", 51, True), ("enough", 50, False)],
    )


def test_missing_required_column_is_reported_without_raising(frame):
    result = validation.validate_required(
        frame("a string, b string", [("x", None)]), ["a", "b", "c"]
    )
    assert_rows_equal(
        result,
        [("a", 1, False, 0, True), ("b", 1, False, 1, False), ("c", 1, True, 0, False)],
    )


def test_gold_totals_that_differ_from_silver_fail_the_scorecard(spark, frame):
    check = validation.reconcile_totals(frame("n bigint", [2, 1]), "n", spark.range(5))
    assert_rows_equal(
        validation.build_scorecard(check.selectExpr("'t' AS table_name", "*")),
        [("t", "totals", 2.0, 0.0, False, False)],
    )


def test_orphans_are_reported_once_per_violated_foreign_key(frame):
    facts = frame("a string, b string", [("x", "y"), ("known", "y"), (None, "known")])
    orphans = validation.find_orphans(
        facts, {key: frame(f"{key} string", ["known"]) for key in "ab"}
    )
    assert_rows_equal(
        orphans, [("x", "y", "a", "x"), ("x", "y", "b", "y"), ("known", "y", "b", "y")]
    )


def test_histogram_last_bin_is_inclusive_and_constant_column_has_one_bin(frame):
    assert column(
        distributions.histogram(frame("x int", [0, 1, 9, None]), "x", 3),
        "row_count",
        "bin_no",
    ) == [2, 0, 1]
    assert_rows_equal(
        distributions.histogram(frame("x int", [4, 4]), "x", 3), [(0, 4.0, 4.0, 2)]
    )


def test_report_store_writes_nested_json_and_full_distribution(spark, frame, tmp_path):
    countries = [
        name for size, name in enumerate("abcdefg", start=1) for _ in range(size)
    ]
    users = frame(
        "country string, age string, join_date string",
        [(name, "30", "2024-01-01") for name in countries],
    )
    ReportStore(spark, str(tmp_path)).save(users, USERS, NOW, "first")

    report = json.loads(
        "".join(part.read_text() for part in (tmp_path / "reports").rglob("*.json"))
    )
    assert (
        report["total_records"],
        report["total_columns"],
        report["duplicates"]["total_duplicates"],
    ) == (28, 3, 21)
    assert report["outliers"]["age"]["outlier_count"] == 0
    assert report["date_ranges"]["join_date"]["min_date"] == "2024-01-01"
    country = report["value_distributions"]["country"]
    assert (
        country["unique_values"],
        [value["category"] for value in country["top_values"]],
    ) == (7, list("gfedc"))
    assert country["top_values"][0]["percentage"] == 25
    distribution_df = spark.read.parquet(str(tmp_path / "distributions")).select(
        "category", "row_count"
    )
    assert_rows_equal(distribution_df, Counter(countries).items())


def test_latest_report_is_selected_by_timestamp(spark, frame, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    for run_id, year, emails in [
        ("a", 2025, [None, "x"]),
        ("b", 2026, [None]),
        ("c", 2024, ["x"]),
    ]:
        store.save(frame("email string", emails), USERS, datetime(year, 1, 1), run_id)
    assert_rows_equal(
        reports.compare_latest_reports(store.read()),
        [("users", "email", "missing_percentage", NOW, 100.0, 50.0)],
    )


def is_within_tolerance(
    estimate: int, expected: int, rel_tol: float = 0.05, abs_tol: int = 2
) -> bool:
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


def test_estimated_cardinalities_are_within_five_percent(spark, data_dir):
    exact_sql = "SELECT table_name, column_name, count(value), count(DISTINCT value) FROM result GROUP BY ALL"
    expected = {
        row[:2]: row[2:] for row in fetch_sql_rows("source_cells", data_dir, exact_sql)
    }
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_column_cardinality(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    assert all(
        estimates[key][0] == non_null
        and is_within_tolerance(estimates[key][1], distinct)
        for key, (non_null, distinct) in expected.items()
    )


def test_estimated_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = "SELECT column_name, list(try_cast(value AS DOUBLE)) FROM result WHERE value IS NOT NULL GROUP BY ALL"
    values_by_column = dict(fetch_sql_rows("source_cells", data_dir, exact_sql))
    estimates = queries.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(estimates) == 25
    for _, name, percentile, count, estimate in estimates:
        values = sorted(values_by_column.get(name, []))
        assert count == len(values) and (estimate is None) == (not values)
        assert (
            bisect.bisect_left(values, estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    df = spark.range(1_000_000, numPartitions=20).selectExpr(
        "id", "id % 50000 AS repeating"
    )
    distinct_counts = dict(
        sketches.approx_cardinality(df).drop("non_null_count").collect()
    )
    assert is_within_tolerance(
        distinct_counts["id"], 1_000_000
    ) and is_within_tolerance(distinct_counts["repeating"], 50_000)
    for row in sketches.approx_quantiles(df, ["id"], queries.PERCENTILES).collect():
        assert row.estimate == pytest.approx(row.percent_point * 10_000, abs=1000)


def assert_heavy_hitters(
    reported: list, exact_counts: Counter, min_support: float
) -> None:
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= min_support * total
    } <= {row[0] for row in reported}
    for value, estimate, reported_total in reported:
        assert (
            reported_total == total
            and exact_counts[value] >= min_support / 2 * total
            and abs(estimate - exact_counts[value]) <= min_support / 2 * total
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_frequent_searches_include_all_heavy_hitters(spark, data_dir):
    query_rows = fetch_sql_rows(
        "normalized_searches",
        data_dir,
        "SELECT query_text FROM result WHERE query_text IS NOT NULL",
    )
    assert_heavy_hitters(
        queries.approx_frequent_searches(spark, data_dir).collect(),
        Counter(row[0] for row in query_rows),
        0.002,
    )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "CAST(IF(id % 2 = 0, id, -floor(log(1.3, id))) AS STRING) AS v"
    )
    exact_counts = Counter(dict(df.groupBy("v").count().collect()))
    assert_heavy_hitters(
        sketches.find_frequent_values(df, "v", 0.01).collect(), exact_counts, 0.01
    )


def test_reach_from_merged_sketches_is_within_five_percent(spark, data_dir):
    expected = {
        row[:2]: row[2:] for row in fetch_sql_rows("exact_title_reach", data_dir)
    }
    estimates = {
        row[:2]: row[2:] for row in approx_title_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    assert all(
        estimates[key][0] == watches and is_within_tolerance(estimates[key][1], viewers)
        for key, (watches, viewers) in expected.items()
    )
