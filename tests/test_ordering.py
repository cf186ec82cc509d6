"""Tests for ranks, quantiles, row numbers and joins, run across many tasks to simulate a cluster."""

import random
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support.compare import assert_rows_equal, column, get_physical_plan
from viewmere.operators import joins, ordering
from viewmere.operators.batches import build_batch_predicates
from viewmere.operators.quantiles import QUARTILES, exact_quantiles
from viewmere.sources.files import read_csv

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_keep_first_returns_entire_earliest_row_per_key(frame):
    df = frame(
        "k string, line int, v string",
        [("a", 5, "later"), ("a", 2, None), (None, 9, "x"), (None, 1, "y")],
    )
    assert_rows_equal(
        ordering.keep_first(df, ["k"], "line"), [("a", 2, None), (None, 1, "y")]
    )


def test_top_k_limits_each_group_before_the_shuffle(spark):
    top_df = ordering.top_k(
        spark.range(100).selectExpr("id", "id < 3 AS small"), 2, [desc("id")], ["small"]
    )
    assert_rows_equal(
        top_df, [(2, True, 1), (1, True, 2), (99, False, 1), (98, False, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_running_total_handles_skewed_and_null_groups(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), number, rng.randrange(4))
        for number in range(500)
    ]
    expected = [
        (
            group,
            number,
            weight,
            sum(w for g, n, w in rows if g == group and n > number),
            sum(w for g, _, w in rows if g == group),
        )
        for group, number, weight in rows
    ]
    assert_rows_equal(
        ordering.running_total(
            frame("g string, n int, w int", rows), "w", [desc("n")], ["g"]
        ),
        expected,
    )


def test_add_row_number_orders_strings_by_code_point(frame):
    labels = ["b", "B", "", " a", "é", "\N{REPLACEMENT CHARACTER}", "\N{CLAPPER BOARD}"]
    assert column(
        ordering.add_row_number(frame("label string", labels), ["label"]),
        "label",
        "place",
    ) == sorted(labels)


def test_rows_are_numbered_in_file_order_across_files_and_splits(
    spark, settings, tmp_path
):
    for part, numbers in enumerate([range(10), range(10, 3000), range(3000, 3500)]):
        (tmp_path / f"part-{part}.csv").write_text(
            "n\n" + "".join(f"{number}\n" for number in numbers)
        )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    numbered_df = ordering.number_in_file_order(
        read_csv(spark, str(tmp_path), multiline=False), "id"
    )
    assert_rows_equal(numbered_df, [(str(number), number) for number in range(3500)])


def test_quartiles_interpolate(frame):
    assert_rows_equal(
        exact_quantiles(
            frame("x double", [1.0, 2.0, 3.0, 10.0, None, nan]), "x", QUARTILES
        ),
        [(1.75, 2.5, 4.75)],
    )
    assert_rows_equal(
        exact_quantiles(frame("x double", [None]), "x", QUARTILES), [(None, None, None)]
    )


def test_grouped_quantiles_match_numpy_with_heavily_repeated_value(frame):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([5.0, rng.gauss(0, 9), rng.gauss(0, 9)]) for _ in range(size)]
        for size in (1, 2, 7, 900)
    }
    probabilities = {
        f"p{percent}": percent / 100 for percent in (0, 1, 33, 50, 99, 100)
    }
    df = frame(
        "g int, x double",
        [(size, value) for size, values in groups.items() for value in values],
    )
    expected = [
        (size, *np.quantile(values, list(probabilities.values())).tolist())
        for size, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(df, "x", probabilities, ["g"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_uses_skew_join_after_dimension_deduplication(
    spark, settings, how
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS k", "xxhash64(id) AS payload"
    )
    dimension = ordering.keep_first(
        spark.range(2000).selectExpr("id % 900 AS k", "id AS line"), ["k"], "line"
    )
    joined_df = joins.join_dimension(facts, dimension, "k", how)
    aggregated_df = joined_df.groupBy("k").max(*joined_df.columns)
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_foreign_keys_match_exactly_without_fan_out(frame):
    facts = frame(
        "id int, k string", [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, "")]
    )
    valid_df = joins.enforce_foreign_keys(
        facts, {"k": frame("k string", ["a", "a", "", None])}
    )
    assert_rows_equal(valid_df, [(1, "a"), (2, "a"), (5, "")])


def test_normalize_by_max_within_groups(frame):
    df = frame("g int, x double", [(1, 2.0), (1, -4.0), (2, -1.0), (2, 0.0)])
    expected = [(1, 2.0, 1.0), (1, -4.0, -2.0), (2, -1.0, 0.0), (2, 0.0, 0.0)]
    assert_rows_equal(joins.normalize_by_max(df, ["x"], ["g"]), expected)


@pytest.mark.parametrize("values", [[], [7], [-(2**62), 0, 5, 2**62]])
def test_every_row_matches_exactly_one_batch_predicate(frame, values):
    df = frame("n bigint", values)
    predicates = build_batch_predicates(df, "n", 3)
    assert len(predicates) == 3
    assert all(sum(row) == 1 for row in df.selectExpr(*predicates).collect())
