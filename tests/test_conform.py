"""Tests for schema conformance and data cleaning on small, hand-checked inputs."""

from datetime import datetime
from math import nan

import pytest

from tests.support.compare import assert_rows_equal, column
from viewmere.operators import cleaning, conform
from viewmere.operators.conform import Lookups, MissingColumnsError
from viewmere.schemas import MOVIES, RECOMMENDATION_LOGS, USERS, WATCH_HISTORY

NOW = datetime(2026, 1, 1)


def test_error_lists_all_missing_required_columns(frame):
    with pytest.raises(
        MissingColumnsError, match="movies lacks required columns: release_year, title"
    ):
        conform.to_layer_schema(frame("movie_id string", []), MOVIES)


def test_alias_collision_keeps_first_column(frame):
    movies = frame(
        "rating string, content_rating string, `odd.name` int", [("PG", "ignored", 1)]
    )
    assert conform.apply_aliases(movies, MOVIES).first().asDict() == {
        "content_rating": "PG",
        "odd.name": 1,
    }


def test_coercion_nulls_invalid_values_without_dropping_rows(frame):
    df = frame(
        "n string, d double, t string",
        [("1e2", nan, "01/05/2024"), ("12d", 1.5, "soon")],
    )
    coerced = conform.coerce_dates(conform.coerce_numerics(df, ["n", "d"]), ["t"])
    assert_rows_equal(coerced, [(100.0, None, datetime(2024, 1, 5)), (None, 1.5, None)])


def test_clicks_are_stored_as_zero_or_one(frame):
    schema = "id int, user_id string, movie_id string, recommendation_date string, was_clicked string"
    impressions = frame(
        schema,
        [
            {"id": i, "was_clicked": text}
            for i, text in enumerate(["True", "false", "1", "?"])
        ],
    )
    assert column(
        conform.to_layer_schema(impressions, RECOMMENDATION_LOGS), "clicked"
    ) == [1, 0, 1, None]


def test_defaults_add_missing_columns_and_preserve_existing_nulls(frame):
    with_defaults = conform.add_default_columns(frame("genre string", [None]), MOVIES)
    assert with_defaults.first().asDict() == {
        "genre": None,
        "duration": 0.0,
        "content_rating": "unrated",
    }


def test_standardize_users_nulls_ages_outside_13_to_100_and_uppercases_countries(frame):
    users = frame(
        "age double, country string",
        [(12.0, "usa "), (13.0, "Großbritannien"), (100.0, "méxico"), (101.0, None)],
    )
    expected = [
        (None, "USA "),
        (13.0, "GROSSBRITANNIEN"),
        (100.0, "MÉXICO"),
        (None, None),
    ]
    assert_rows_equal(conform.standardize_users(users), expected)


def test_missing_join_date_defaults_to_first_watch_date(frame):
    watches = frame(
        "user_id string, watch_date timestamp_ntz",
        [("a", datetime(2024, 5, 1)), ("a", datetime(2024, 2, 1)), (None, NOW)],
    )
    users = conform.enrich(
        frame("user_id string", ["a", "b", None]),
        USERS,
        Lookups(conform.first_watches(watches)),
        NOW,
    )
    defaults = ("basic", "unknown", None, "unspecified")
    assert_rows_equal(
        users,
        [
            ("a", datetime(2024, 2, 1), *defaults),
            ("b", None, *defaults),
            (None, None, *defaults),
        ],
    )


def test_missing_join_date_defaults_to_now_without_watch_history(frame):
    assert (
        conform.enrich(frame("user_id string", ["a"]), USERS, Lookups(), NOW)
        .first()
        .join_date
        == NOW
    )


@pytest.fixture
def runtimes(frame):
    movies = frame(
        "line_no int, movie_id string, duration double",
        [(2, "m", 10.0), (1, "m", 100.0), (3, "untimed", None)],
    )
    return Lookups(runtimes=conform.get_title_runtimes(movies))


def test_watch_is_completed_at_90_percent_of_first_listed_runtime(frame, runtimes):
    rows = [
        (1, "m", 90.0),
        (2, "m", 89.9),
        (3, "m", None),
        (4, "untimed", 500.0),
        (5, "unknown", 500.0),
    ]
    watches = frame("id int, movie_id string, watch_duration double", rows)
    assert column(
        conform.enrich(watches, WATCH_HISTORY, runtimes, NOW), "completed"
    ) == [1, 0, 0, 0, 0]


def test_missing_watch_duration_defaults_to_runtime(frame, runtimes):
    watches = frame("movie_id string", ["m", "unknown"])
    assert_rows_equal(
        conform.enrich(watches, WATCH_HISTORY, runtimes, NOW),
        [("m", 100.0, 1), ("unknown", None, 0)],
    )
    assert_rows_equal(
        conform.enrich(watches, WATCH_HISTORY, Lookups(), NOW),
        [("m", 0.0, 0), ("unknown", 0.0, 0)],
    )


def test_foreign_keys_are_checked_only_against_available_dimensions(frame):
    impressions = frame(
        "user_id string, movie_id string", [("known", "any"), ("stranger", "any")]
    )
    cleaned = cleaning.clean_log(
        impressions, RECOMMENDATION_LOGS, {"users": frame("user_id string", ["known"])}
    )
    assert_rows_equal(cleaned, [("known", "any")])


def test_median_imputation(frame):
    df = frame("id int, x double", list(enumerate([1.0, 2.0, 3.0, 10.0, None, nan])))
    assert column(cleaning.impute_median(df, "x"), "x") == [
        1.0,
        2.0,
        3.0,
        10.0,
        2.5,
        2.5,
    ]
    assert column(cleaning.impute_median(df.filter("id > 3"), "x"), "x") == [None, None]


def test_iqr_filter_drops_outliers_and_nulls_but_keeps_boundary_values(frame):
    assert_rows_equal(
        cleaning.filter_iqr(frame("x double", [1.0, 2.0, 3.0, 10.0, None, nan]), "x"),
        [(1.0,), (2.0,), (3.0,)],
    )
    assert (
        cleaning.filter_iqr(frame("x double", [0.1, 0.1, 0.2, 0.3, 0.6]), "x").count()
        == 5
    )
