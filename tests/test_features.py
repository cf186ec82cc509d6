"""Tests for encoders, scalers and the feature store."""

from dataclasses import replace
from datetime import datetime
from math import nan

import pytest

from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, column
from viewmere.operators import encoding, features, scaling
from viewmere.operators.features import FeatureSettings
from viewmere.plans.features.queries import feature_store_build
from viewmere.sources.feature_store import FeatureStore

SETTINGS = FeatureSettings(keys=("id",), categorical=("plan",))


@pytest.fixture
def accounts(frame):
    rows = [
        (1, "b", 1.0, 4, True),
        (2, "a", 2.0, 4, False),
        (3, "B", 3.0, 8, None),
        (4, None, 10.0, None, True),
        (5, "b", nan, 8, False),
    ]
    return frame("id bigint, plan string, x double, y int, stayed boolean", rows)


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("standard", [-0.848528, -0.565685, -0.282843, 1.697056, None]),
        ("minmax", [0, 1 / 9, 2 / 9, 1, None]),
        ("robust", [-0.5, -1 / 6, 1 / 6, 2.5, None]),
    ],
)
def test_scalers(accounts, method, expected):
    df = accounts.selectExpr(
        "id", "x", "IF(id < 3, 5, NULL) AS constant", "double(NULL) AS blank"
    )
    scaled = scaling.scale(df, ["x", "constant", "blank"], method)
    assert column(scaled, "x") == pytest.approx(expected, abs=1e-6)
    assert column(scaled, "constant") == [0, 0, None, None, None]
    assert column(scaled, "blank") == [None] * 5


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"scaling": "log"}, "Unknown scaling"),
        ({"encoding": "hash"}, "Unknown encoding"),
        ({"encoding": "target"}, "needs a target"),
    ],
)
def test_invalid_settings_raise_value_error(change, message):
    with pytest.raises(ValueError, match=message):
        replace(SETTINGS, **change)


def test_encoders(accounts):
    levels = encoding.fit_levels(accounts, ["plan"], target="stayed")
    assert column(encoding.label_encode(accounts, levels, ["plan"]), "plan_code") == [
        2,
        1,
        0,
        -1,
        2,
    ]
    assert column(encoding.target_encode(accounts, levels, ["plan"]), "plan_mean") == [
        0.5,
        0.0,
        None,
        None,
        0.5,
    ]
    assert column(encoding.one_hot(accounts, levels, ["plan"]), "flags") == [
        [0, 1],
        [1, 0],
        [0, 0],
        [0, 0],
        [0, 1],
    ]


@pytest.mark.parametrize("countries", [10, 2000])
def test_feature_schema_is_independent_of_cardinality(spark, tmp_path, countries):
    users = [
        {"line_no": n, "user_id": f"u{n}", "country": f"C{n:04}"}
        for n in range(countries)
    ]
    data_dir = tables.write_tables(tmp_path, {"users": users})
    assert_matches_sql(
        feature_store_build(spark, data_dir, f"{tmp_path}/store"),
        "feature_store_build",
        data_dir,
    )
    store = FeatureStore(spark, f"{tmp_path}/store")
    stored = store.read_features(*store.runs())
    assert len(stored.columns) == 40
    assert stored.filter("user_id = 'u3'").first().flags == [
        int(code == 3) for code in range(1, countries)
    ]


@pytest.mark.parametrize("value", [42.7, 15.99])
def test_constant_column_scales_to_zero_across_uneven_partitions(uneven_rows, value):
    scaled = scaling.scale(uneven_rows.selectExpr(f"{value}D + id * 0 AS x"), ["x"])
    assert scaled.distinct().collect() == [(0.0,)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_label_codes_are_contiguous_at_high_cardinality(spark):
    df = spark.range(20_000).selectExpr("id", "lpad(id, 5, '0') AS c")
    assert (
        encoding.label_encode(df, encoding.fit_levels(df, ["c"]), ["c"])
        .filter("c_code != id")
        .isEmpty()
    )


def test_keys_and_label_codes_are_excluded_from_scaling_and_interactions(accounts):
    result = features.apply_features(
        accounts,
        features.fit_features(
            accounts, replace(SETTINGS, encoding="label", scaling="minmax")
        ),
    )
    assert result.columns == ["id", "x", "y", "stayed", "plan_code", "x_x_y"]
    assert column(result, "x_x_y") == pytest.approx([0, 0, 2 / 9, None, None])


@pytest.mark.parametrize(
    ("categorical", "numeric", "added"),
    [(("plan",), (), "flags"), ((), ("x", "y"), "x_x_y")],
)
def test_supports_categorical_only_or_numeric_only_features(
    accounts, categorical, numeric, added
):
    fitted = features.fit_features(
        accounts, replace(SETTINGS, categorical=categorical, numeric=numeric)
    )
    assert (
        features.apply_features(accounts, fitted).filter("id = 1").first()[added]
        is not None
    )


def test_temporal_features_are_included_in_interactions(frame):
    users = frame(
        "id bigint, plan string, join_date string, last_payment_date string",
        [(1, "a", "2024-01-01", "2023-12-31 22:00:00")],
    )
    now = datetime(2024, 1, 3)
    assert_rows_equal(
        features.add_temporal_features(users, now).select(*features.TEMPORAL_FEATURES),
        [(-1, 2, 1, 0, 1)],
    )
    assert (
        "join_month_x_join_quarter"
        in features.engineer_features(users, SETTINGS, now).columns
    )


@pytest.mark.parametrize(
    ("method", "encoder"),
    [("standard", "one_hot"), ("minmax", "label"), ("robust", "target")],
)
def test_saved_parameters_reproduce_stored_features_for_single_row(
    spark, accounts, tmp_path, method, encoder
):
    FeatureStore(spark, str(tmp_path)).build(
        accounts,
        replace(SETTINGS, scaling=method, encoding=encoder, target="stayed"),
        "first",
    )
    store = FeatureStore(spark, str(tmp_path))
    assert store.runs() == ["first"]
    recomputed = features.apply_features(
        accounts.filter("id = 1"), store.load_parameters("first")
    )
    assert_rows_equal(
        recomputed,
        store.read_features("first")
        .filter("id = 1")
        .select(*recomputed.columns)
        .collect(),
    )
