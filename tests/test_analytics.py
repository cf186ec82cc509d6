"""Check algorithms that avoid all-pairs joins and whole-group windows against brute-force results."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import permutations

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal
from viewmere.operators import audience, components, conversions, similarity, usage
from viewmere.plans.analytics import queries
from viewmere.plans.dataset import Dataset

NOON = datetime(2025, 5, 1, 12)


def test_finds_connected_components_of_chain_ring_and_star(frame):
    nodes = random.Random(6).sample(range(10_000), 400)
    chain = nodes[:250]
    ring = nodes[250:300]
    star = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], node) for node in star),
        (-1, -1),
    ]
    expected = [
        (node, min(group))
        for group in (chain, ring, star)
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(
        components.connected_components(frame("a int, b int", edges)), expected
    )


@pytest.mark.parametrize(
    ("min_common", "slice_size", "shared", "breadth"),
    [(1, 256, 4, 28), (3, 4, 6, 23), (5, 7, 4, 28), (3, 256, 10, 30)],
)
def test_co_watch_similarity_is_exact_with_high_volume_accounts(
    frame, min_common, slice_size, shared, breadth
):
    rng = random.Random(7)
    titles = [f"m{i:02}" for i in range(30)]
    views = [
        (f"u{user}", title)
        for user in range(60)
        for title in rng.sample(titles, rng.choice([1, 2, 5, 9]))
    ]
    views += [
        (f"shared{account}", title)
        for account in range(shared)
        for title in rng.sample(titles, breadth)
    ]
    viewers = {
        title: {user for user, movie_id in views if movie_id == title}
        for title in titles
    }
    overlaps = [
        (a, b, len(viewers[a] & viewers[b])) for a, b in permutations(titles, 2)
    ]
    scored_pairs = [
        (a, b, n, n / math.sqrt(len(viewers[a]) * len(viewers[b])))
        for a, b, n in overlaps
        if n >= min_common
    ]
    expected = [
        (title, other_title, rank, overlap, cosine)
        for title in titles
        for rank, (_, other_title, overlap, cosine) in enumerate(
            sorted(
                (pair for pair in scored_pairs if pair[0] == title),
                key=lambda pair: (-round(pair[3], 9), pair[1]),
            )[:10],
            1,
        )
    ]
    watches = frame("user_id string, movie_id string", views + views[:50])
    assert_rows_equal(
        similarity.find_co_watched_titles(
            watches, min_common=min_common, slice_size=slice_size
        ),
        expected,
    )


def test_candidate_pairs_scale_linearly_when_accounts_watch_entire_catalog(spark):
    def count_candidate_pairs(num_titles: int) -> int:
        watches = spark.range(10 * num_titles).selectExpr(
            "string(id % 10) AS user_id", "string(id DIV 10) AS movie_id"
        )
        return similarity._build_candidate_pairs(watches, 10, 3, 256).count()

    assert (count_candidate_pairs(1000), count_candidate_pairs(2000)) == (
        11 * 999,
        11 * 1999,
    )


def test_skewed_join_key_is_distributed_across_partitions(spark):
    events = spark.range(200).selectExpr(
        "id", "'u' AS user_id", "'m' AS movie_id", "DATE '2025-01-01' AS day"
    )
    clicks, plays = (
        events.withColumnRenamed("id", name)
        for name in ("recommendation_id", "session_id")
    )
    matches = conversions.match_clicks_to_plays(clicks, plays, tile_size=20)
    rows = matches.selectExpr(
        "recommendation_id", "session_id", "spark_partition_id() AS task"
    ).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 200 * 200
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_survival_right_censors_active_subscriptions(frame):
    def make_account(tenure_days: int, is_active: bool) -> tuple:
        return (
            "Basic",
            NOON - timedelta(tenure_days if is_active else 400),
            NOON - timedelta(400 - tenure_days),
            is_active,
        )

    rows = [
        make_account(29, False),
        make_account(30, True),
        make_account(45, False),
        make_account(60, False),
        make_account(200, True),
    ]
    schema = "subscription_type string, join_date timestamp_ntz, last_payment_date timestamp_ntz, is_active boolean"
    expected = [
        (0, 1, 0, 5, 4 / 5),
        (1, 1, 1, 4, 3 / 5),
        (2, 1, 0, 2, 3 / 10),
        (6, 0, 1, 1, 3 / 10),
    ]
    assert_rows_equal(
        audience.compute_subscription_survival(frame(schema, rows), NOON).drop(
            "subscription_type"
        ),
        expected,
    )


def test_viewer_counts_as_new_once_and_returning_only_after_lapsing(frame):
    months = {"steady": [1, 1, 2, 3], "back": [1, 3], "late": [3, 4, 5]}
    plays = [
        (user, datetime(2025, month, 9)) for user in months for month in months[user]
    ]
    movement = usage.compute_audience_movement(
        frame("user_id string, watch_date timestamp_ntz", plays), datetime(2025, 5, 1)
    )
    expected = [
        (1, 2, 2, 0, 0, 0),
        (2, 1, 0, 1, 0, 1),
        (3, 3, 1, 1, 1, 0),
        (4, 1, 0, 1, 0, 2),
    ]
    assert_rows_equal(
        movement, [(date(2025, month, 1), *counts) for month, *counts in expected]
    )


def test_position_bias_alone_produces_no_lift(frame):
    click_stats = [
        ("top", 1, 8, 4),
        ("low", 2, 8, 1),
        ("both", 1, 8, 4),
        ("both", 2, 8, 3),
    ]
    rows = [
        (version, position, int(n < clicks))
        for version, position, total, clicks in click_stats
        for n in range(total)
    ]
    impressions = frame(
        "algorithm_version string, position_in_list int, clicked int",
        [*rows, ("top", 1, None)],
    )
    expected = [
        ("top", 8, 4, 4.0, 1.0, 0.0),
        ("low", 8, 1, 2.0, 0.5, -1 / math.sqrt(1.5)),
        ("both", 16, 7, 6.0, 7 / 6, 1 / math.sqrt(3.5)),
    ]
    assert_rows_equal(
        conversions.compute_position_adjusted_clicks(impressions), expected
    )


@pytest.mark.parametrize("busy_from", [1, 100])
def test_session_spans_long_play_and_thirty_minute_gap(frame, busy_from):
    play_timings = [(0, 600.0), (10, 1.0), (630, 0.2), (661, None), (691.5, 5.0)]
    rows = [
        ("u", f"s{minute}", "m", NOON + timedelta(minutes=minute), duration)
        for minute, duration in play_timings
    ]
    plays = frame(
        "user_id string, session_id string, movie_id string, watch_date timestamp_ntz, watch_duration double",
        rows,
    )
    expected = [(0, 661, 4), (691.5, 696.5, 1)]
    assert_rows_equal(
        usage.viewing_sittings(plays, busy_from=busy_from),
        [
            (
                "u",
                NOON + timedelta(minutes=start),
                NOON + timedelta(minutes=end),
                count,
                1,
            )
            for start, end, count in expected
        ],
    )


def test_sessionization_matches_sql_for_high_and_low_volume_accounts(
    spark, awkward_dir
):
    sessions = usage.viewing_sittings(
        Dataset(spark, awkward_dir).watches(), busy_from=15
    )
    assert_matches_sql(sessions, "viewing_sittings", awkward_dir)


def test_conversion_window_covers_seven_calendar_days_from_any_weekday(frame):
    cases = [
        (f"{day}+{lag_days}", day, lag_days)
        for day in range(7)
        for lag_days in range(-8, 16)
    ]
    recommendations = frame(
        "user_id string, movie_id string, recommendation_date timestamp_ntz",
        [(user, "m", NOON + timedelta(day)) for user, day, _ in cases],
    )
    plays = frame(
        "user_id string, movie_id string, watch_date timestamp_ntz",
        [
            (user, "m", NOON + timedelta(day + lag_days, hours=-12))
            for user, day, lag_days in cases
        ],
    )
    result = conversions.flag_conversions(recommendations, plays).select(
        "user_id", "converted"
    )
    assert_rows_equal(
        result, [(user, 0 <= lag_days <= 6) for user, _, lag_days in cases]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        queries.rfm_segments,
        queries.device_viewing_profile,
        queries.viewing_sittings,
        queries.search_to_watch_conversion,
        queries.content_similar_titles,
        queries.duplicate_account_clusters,
    ],
)
def test_results_do_not_depend_on_partitioning_or_join_strategy(
    spark, awkward_dir, job
):
    assert_matches_sql(job(spark, awkward_dir), job.__name__, awkward_dir)
