"""Model tests: holdout accuracy, data leakage, and valid output on edge-case and empty tables."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_rows_equal, connect, get_physical_plan
from viewmere.catalog import build_job_sql
from viewmere.config import DEFAULT_AS_OF
from viewmere.models import (
    churn,
    forecast,
    queries,
    recommender,
    related_searches,
    segments,
    text,
)
from viewmere.plans.dataset import Dataset

HOLDOUT_TIMESTAMP = pd.Timestamp(queries.HOLDOUT_START)


def table(name: str, data_dir: str) -> pd.DataFrame:
    return connect(data_dir).sql(build_job_sql(name)).df()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "valid"),
    [
        (queries.churn_prediction, "churn_probability BETWEEN 0 AND 1"),
        (queries.churn_early_warning, "cancel_probability BETWEEN 0 AND 1"),
        (queries.rating_prediction, "predicted_rating BETWEEN 1 AND 5"),
        (queries.personal_recommendations, "score BETWEEN 0 AND 1"),
        (queries.genre_viewing_forecast, "forecast_watches BETWEEN 0 AND 1e6"),
        (queries.title_popularity_prediction, "predicted_watches BETWEEN 0 AND 1e9"),
        (
            queries.review_sentiment,
            "sentiment_score BETWEEN -1 AND 1 AND predicted_sentiment IS NOT NULL",
        ),
        (
            queries.search_intent,
            "predicted_intent IN ('title', 'genre', 'person', 'help')",
        ),
        (queries.user_segments, "segment BETWEEN 0 AND 4"),
        (queries.user_density_segments, "(segment = -1) = (role = 'unusual')"),
        (
            queries.related_search_suggestions,
            "suggestion != query_text AND score BETWEEN 0 AND 1",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_model_output_is_valid_for_every_row(spark, request, data, job, valid):
    result = job(spark, request.getfixturevalue(data))
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    valid_flags = [row[0] for row in result.selectExpr(valid).collect()]
    assert all(valid_flags) and bool(valid_flags) == (data == "awkward_dir")


def test_churn_prediction_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = queries.churn_prediction(spark, sample_dir).toPandas()
    assert sorted(scored.user_id) == sorted(table("clean_users", sample_dir).user_id)
    labelled = scored.dropna()
    churned = labelled.churned.astype(bool)
    assert roc_auc(labelled.churn_probability, churned) > 0.78
    assert labelled.churn_probability.mean() == pytest.approx(churned.mean(), abs=0.02)


def test_churn_probability_does_not_leak_own_label(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    user_id = dataset.users.where("is_active").orderBy("user_id").first().user_id
    flipped_df = dataset.users.selectExpr(
        "* EXCEPT (is_active)", f"is_active AND user_id != '{user_id}' AS is_active"
    )
    before, after = (
        churn.predict_churn(users, dataset.watches(), DEFAULT_AS_OF)
        .where(f"user_id = '{user_id}'")
        .first()
        for users in (dataset.users, flipped_df)
    )
    assert (before.churned, after.churned) == (False, True)
    assert after.churn_probability == pytest.approx(before.churn_probability, abs=1e-6)


@pytest.mark.parametrize(
    ("data", "least_area"), [("sample_dir", 0.67), ("large_dir", 0.74)]
)
def test_churn_early_warning_meets_auc_and_calibration_thresholds(
    spark, request, data, least_area
):
    data_dir = request.getfixturevalue(data)
    scored = queries.churn_early_warning(spark, data_dir).toPandas()
    periods = table("subscription_history_build", data_dir)
    ends_in_horizon = periods.valid_to.between(
        HOLDOUT_TIMESTAMP, HOLDOUT_TIMESTAMP + timedelta(90), inclusive="left"
    )
    cancelled_users = set(
        periods.user_id[ends_in_horizon & (periods.end_reason == "cancel")]
    )
    active = periods[
        (periods.valid_from < HOLDOUT_TIMESTAMP)
        & ~(periods.valid_to < HOLDOUT_TIMESTAMP)
    ]
    expected = [
        (user, plan, user in cancelled_users)
        for user, plan in zip(active.user_id, active.subscription_type)
    ]
    assert_rows_equal(scored.iloc[:, :3].values, expected)
    assert roc_auc(scored.cancel_probability, scored.cancelled) > least_area
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.cancelled.mean(), abs=0.04
    )


def test_churn_early_warning_ignores_data_after_cutoff(spark, small_dir, tmp_path):
    dataset = Dataset(spark, small_dir)
    dataset.raw("users").drop(
        "is_active", "last_payment_date", "monthly_spend"
    ).write.parquet(f"{tmp_path}/users.parquet")
    dataset.raw("movies").write.parquet(f"{tmp_path}/movies.parquet")
    for name, time_col in [
        ("watch_history", "watch_date"),
        ("subscription_events", "event_at"),
    ]:
        dataset.raw(name).where(f"{time_col} < DATE '2025-10-01'").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    full_scores, cutoff_scores = (
        queries.churn_early_warning(spark, str(path)).drop("cancelled")
        for path in (small_dir, tmp_path)
    )
    assert_rows_equal(cutoff_scores, full_scores.collect(), 1e-6)


def test_rating_prediction_beats_mean_baseline_on_holdout(spark, sample_dir):
    reviews = table("clean_reviews", sample_dir).rename(columns={"review_date": "at"})
    watches = table("clean_watches", sample_dir).rename(
        columns={"watch_date": "at", "user_rating": "rating"}
    )
    ratings = pd.concat(
        [df[["user_id", "movie_id", "rating", "at"]] for df in (reviews, watches)]
    ).dropna()
    ratings = ratings[ratings.rating.between(1, 5)]
    pairs = ratings.groupby(["user_id", "movie_id"], as_index=False).agg(
        rating=("rating", "mean"), since=("at", "min")
    )

    predicted = queries.rating_prediction(spark, sample_dir).toPandas()
    assert_rows_equal(
        predicted.iloc[:, :3].values,
        pairs[pairs.since >= HOLDOUT_TIMESTAMP].iloc[:, :3].values,
    )
    baseline_rmse = rmse(
        predicted.actual_rating
        - ratings.rating[ratings["at"] < HOLDOUT_TIMESTAMP].mean()
    )
    assert (
        rmse(predicted.actual_rating - predicted.predicted_rating)
        < 0.85 * baseline_rmse
    )


def test_recommendations_are_unwatched_personalized_and_beat_popularity_baseline(
    spark, sample_dir
):
    watches = table("clean_watches", sample_dir)
    train_pairs, holdout_pairs = (
        set(zip(split.user_id, split.movie_id))
        for split in (
            watches[watches.watch_date < HOLDOUT_TIMESTAMP],
            watches[watches.watch_date >= HOLDOUT_TIMESTAMP],
        )
    )
    popular = list(
        pd.Series([title for _, title in sorted(train_pairs)]).value_counts().index
    )
    viewers = {user for user, _ in train_pairs}
    baseline = {
        (user, title)
        for user in viewers
        for title in [t for t in popular if (user, t) not in train_pairs][:10]
    }

    recommendations = queries.personal_recommendations(spark, sample_dir).toPandas()
    recommended_pairs = set(zip(recommendations.user_id, recommendations.movie_id))
    assert (
        len(recommended_pairs) == len(recommendations) == 10 * len(viewers)
        and not recommended_pairs & train_pairs
    )
    assert len(recommended_pairs & holdout_pairs) > len(baseline & holdout_pairs)
    assert recommendations.movie_id.isin(popular[:20]).mean() < 0.6


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    watches = table("clean_watches", awkward_dir).drop_duplicates(
        ["user_id", "movie_id"]
    )
    viewer_counts = watches.movie_id.value_counts()
    genres = dict(zip(watches.movie_id, watches.genre))
    expected = []
    for user, user_watches in watches.groupby("user_id"):
        scores = []
        for title in set(genres) - set(user_watches.movie_id):
            genre_affinity = (user_watches.genre == genres[title]).sum() / max(
                (watches.genre == genres[title]).sum(), 1
            )
            scores.append(
                float(
                    viewer_counts[title]
                    * (genre_affinity + 4 / len(watches))
                    / (4 + len(user_watches))
                )
            )
        expected += [
            (user, rank, score)
            for rank, score in enumerate(sorted(scores, reverse=True)[:3], start=1)
        ]
    dataset = Dataset(spark, awkward_dir)
    assert_rows_equal(
        recommender.recommend_titles(dataset.watches(), dataset.movies, k=3).drop(
            "movie_id"
        ),
        expected,
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    watches = table("clean_watches", sample_dir)
    daily_counts = defaultdict(
        int, watches.groupby(["genre", watches.watch_date.dt.date]).size().to_dict()
    )
    start = date(2025, 12, 4)
    rows = queries.genre_viewing_forecast(spark, sample_dir).collect()
    assert len(rows) == 28 * len({genre for genre, day in daily_counts if day < start})
    assert all(actual == daily_counts[genre, day] for genre, day, actual, _ in rows)
    baseline_error = sum(
        abs(actual - daily_counts[genre, start + timedelta((day - start).days % 7 - 7)])
        for genre, day, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in rows)
        < 0.85 * baseline_error
    )


def test_forecast_excludes_horizon_from_training(frame):
    watches = frame(
        "genre string, watch_date timestamp_ntz",
        [("g", datetime(2025, 1, 1))] * 3 + [("g", datetime(2025, 1, 2))] * 99,
    )
    assert_rows_equal(
        forecast.forecast_genres(watches, date(2025, 1, 2), days=1),
        [("g", date(2025, 1, 2), 99, 3.0)],
    )


def test_new_title_popularity_prediction_beats_constant_baseline(spark, sample_dir):
    added_dates = (
        table("clean_movies", sample_dir).set_index("movie_id").added_to_platform
    )
    watches = table("clean_watches", sample_dir)
    days_since_added = (watches.watch_date - watches.movie_id.map(added_dates)).dt.days
    early_counts, later_counts = (
        watches.movie_id[days_since_added.between(*bounds)].value_counts()
        for bounds in [(0, 13), (14, 89)]
    )
    new_titles = added_dates.index[added_dates.between("2025-01-01", "2025-09-30")]

    predicted = queries.title_popularity_prediction(spark, sample_dir).toPandas()
    assert_rows_equal(
        predicted.iloc[:, :3].values,
        [
            (title, int(early_counts.get(title, 0)), int(later_counts.get(title, 0)))
            for title in new_titles
        ],
    )
    actual = np.log1p(predicted.later_watches)
    assert rmse(actual - np.log1p(predicted.predicted_watches)) < 0.95 * rmse(
        actual - actual.mean()
    )


def test_sentiment_is_accurate_on_holdout_and_depends_only_on_text(spark, sample_dir):
    reviews = Dataset(spark, sample_dir).raw("reviews").where("trim(review_text) != ''")
    scored = text.score_sentiment(reviews, "review_date < DATE '2025-10-01'").toPandas()
    holdout = scored[
        (scored.review_date >= HOLDOUT_TIMESTAMP) & scored.sentiment.notna()
    ]
    assert (holdout.sentiment == holdout.predicted_sentiment).mean() > 0.85
    assert (
        holdout.groupby("sentiment")
        .sentiment_score.mean()[["negative", "neutral", "positive"]]
        .is_monotonic_increasing
    )
    assert (
        scored.groupby(scored.review_text.str.lower()).sentiment_score.nunique().max()
        == 1
    )


def test_search_intent_is_accurate_on_holdout(spark, sample_dir):
    classified = queries.search_intent(spark, sample_dir).toPandas()
    assert (
        len(classified) == table("normalized_searches", sample_dir).query_text.count()
    )
    holdout = classified[
        (classified.search_date >= HOLDOUT_TIMESTAMP) & classified.intent.notna()
    ]
    assert (holdout.intent == holdout.predicted_intent).mean() > 0.9


def test_sentiment_does_not_truncate_long_reviews(frame):
    # Synthetic reviews.
    rows = [
        ("superb", "positive"),
        ("awful", "negative"),
        ("filler " * 5000 + "superb", None),
        ("filler " * 5000 + "awful", None),
    ]
    scored = text.score_sentiment(
        frame("review_text string, sentiment string", rows)
    ).collect()
    assert all(
        row.review_text.endswith("superb") == (row.predicted_sentiment == "positive")
        for row in scored
    )


def standardise(df: pd.DataFrame) -> np.ndarray:
    return ((df - df.mean()) / df.std(ddof=0)).to_numpy()


def test_kmeans_converges_to_five_compact_segments(spark, sample_dir):
    users = queries.user_segments(spark, sample_dir).toPandas()
    watches = table("clean_watches", sample_dir).dropna(subset="watch_date")
    by_user = watches.assign(
        weekend=watches.watch_date.dt.weekday >= 5,
        evening=watches.watch_date.dt.hour >= 18,
    ).groupby("user_id")
    expected = pd.concat(
        [np.log(by_user.size()), by_user[["completed", "weekend", "evening"]].mean()],
        axis=1,
    )
    assert_rows_equal(users.iloc[:, :5].values, expected.reset_index().values)

    points = standardise(users[list(segments.HABITS)])
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() > 0.99
    assert (
        squared_distances[np.arange(len(points)), users.segment].sum()
        < 0.55 * (points**2).sum()
    )


def test_density_segments_separate_ring_from_blob_and_label_noise(frame):
    rng = random.Random(8)
    ring = [(10 * np.cos(step / 50), 10 * np.sin(step / 50)) for step in range(315)]
    blob = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(100)]
    rows = [
        (shape, *point)
        for shape, points in {
            "ring": ring,
            "blob": blob,
            "stray": [(20.0, 20.0), (-20.0, 15.0)],
        }.items()
        for point in points
    ]
    segmented = segments.density_segments(
        frame("shape string, x double, y double", rows), ["x", "y"], cell_width=0.2
    ).toPandas()
    assert set(zip(segmented["shape"], segmented.segment)) == {
        ("ring", 0),
        ("blob", 1),
        ("stray", -1),
    }
    cells = np.floor(standardise(segmented[["x", "y"]]) / 0.2)
    assert list(segmented.neighbours) == list(
        (np.abs(cells[:, None] - cells).max(axis=2) <= 1).sum(axis=1)
    )


def test_overlapping_clusters_merge_only_when_density_valleys_are_ignored(frame):
    rng = random.Random(10)
    points = [
        (rng.gauss(centre, 1), rng.gauss(0, 1))
        for centre in (-2.2, 2.2)
        for _ in range(2000)
    ]
    for valley_depth, expected_segment_count in [(0.2, 2), (1.0, 1)]:
        segmented = segments.density_segments(
            frame("x double, y double", points),
            ["x", "y"],
            0.2,
            valley_depth=valley_depth,
        )
        centre_labels = (
            segmented.where("abs(abs(x) - 2.2) < 1 AND abs(y) < 1")
            .selectExpr("x > 0", "segment")
            .distinct()
            .collect()
        )
        assert (
            len(centre_labels) == 2
            and len({segment for _, segment in centre_labels}) == expected_segment_count
        )


def test_density_outliers_are_a_minority_and_further_from_the_mean(spark, sample_dir):
    users = queries.user_density_segments(spark, sample_dir).toPandas()
    assert sorted(users.user_id) == sorted(
        set(table("clean_watches", sample_dir).dropna(subset="watch_date").user_id)
    )
    is_outlier = (users.role == "unusual").to_numpy()
    distance = np.linalg.norm(standardise(users[list(segments.HABITS)]), axis=1)
    assert (
        0 < is_outlier.mean() < 0.2
        and distance[is_outlier].mean() > distance[~is_outlier].mean()
    )


def test_density_segments_are_not_artifacts_of_low_watch_counts(spark, large_dir):
    users = queries.user_density_segments(spark, large_dir).toPandas()
    by_segment = users[users.segment >= 0].groupby("segment")
    for _, members in by_segment:
        assert len(
            members.drop_duplicates(list(segments.HABITS))
        ) > 100 and members.log_watches.median() > np.log(5)
    assert (
        by_segment.evening_share.mean().max() - by_segment.evening_share.mean().min()
        > 0.3
    )


def test_kmeans_assigns_identical_points_to_one_segment(frame):
    assert_rows_equal(
        segments.kmeans_segments(frame("x double", [1.0, 1.0]), ["x"]),
        [(1.0, 0), (1.0, 0)],
    )


def test_queries_without_shared_terms_are_related_by_cooccurrence(frame):
    # Synthetic search log in which each user searches a single topic.
    topics = [
        ["cowboy", "saloon", "sheriff", "ranch"],
        ["rocket", "alien", "orbit", "laser"],
        ["refund", "invoice", "cancel", "billing"],
    ]
    rng = random.Random(9)
    rows = [
        (f"u{user}", query, datetime(2025, 1, 1 + day))
        for user in range(90)
        for day, query in enumerate(rng.sample(topics[user % 3], 3))
    ]
    suggestions = related_searches.related_searches(
        frame("user_id string, search_query string, search_date timestamp_ntz", rows)
    )
    expected = [(a, b) for topic in topics for a, b in product(topic, topic) if a != b]
    assert_rows_equal(suggestions.select("query_text", "suggestion"), expected)


def test_cooccurrence_counts_match_reference_for_long_history(frame):
    searches = [
        ("u", f"a{n} b{n % 7}", datetime(2025, 1, 1) + timedelta(minutes=n))
        for n in range(5000)
    ]
    words = " ".join(query for _, query, _ in searches).split()
    context_pairs = [
        (a, b)
        for offset in range(1, 6)
        for a, b in zip(words, words[offset:])
        if a != b
    ]
    histories = frame(
        "user_id string, query_text string, first_asked timestamp_ntz", searches
    )
    expected = Counter(context_pairs + [(b, a) for a, b in context_pairs])
    assert_rows_equal(
        related_searches.count_cooccurrences(histories, 300),
        [(*pair, n) for pair, n in expected.items()],
    )


def test_suggestions_preserve_query_intent_without_intent_labels(spark, sample_dir):
    labelled = table("normalized_searches", sample_dir).dropna(
        subset=["query_text", "intent"]
    )
    intents = labelled.groupby("query_text").intent.agg(lambda labels: labels.mode()[0])
    suggestions = queries.related_search_suggestions(spark, sample_dir).toPandas()
    intent_pairs = (
        suggestions[["query_text", "suggestion"]]
        .apply(lambda texts: texts.map(intents))
        .dropna()
    )
    chance_agreement = (
        intent_pairs.query_text.value_counts(normalize=True)
        * intent_pairs.suggestion.value_counts(normalize=True)
    ).sum()
    assert (
        intent_pairs.query_text == intent_pairs.suggestion
    ).mean() > chance_agreement + 0.25
    user_counts = (
        table("normalized_searches", sample_dir).groupby("query_text").user_id.nunique()
    )
    assert (
        suggestions.suggestion.map(user_counts).min() == 2
        and (suggestions.query_text.map(user_counts) == 1).any()
    )


def test_suggestions_match_brute_force_scoring(spark, small_dir):
    histories = related_searches.build_search_histories(
        Dataset(spark, small_dir).raw("search_logs")
    )
    terms = related_searches.weight_query_terms(histories)
    affinities_df = related_searches.compute_word_affinities(
        related_searches.count_cooccurrences(histories)
    )
    affinity = {(word, other): value for word, other, value in affinities_df.collect()}
    pair_scores: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for source, candidate in product(terms.collect(), repeat=2):
        similarity = (
            1.0
            if source.word == candidate.word
            else affinity.get((source.word, candidate.word), 0.0)
        )
        score = (
            source.salience
            * similarity
            * candidate.salience
            * (candidate.searchers / (candidate.searchers + 1)) ** 0.5
        )
        if (
            score > 0
            and candidate.searchers > 1
            and source.query_text != candidate.query_text
        ):
            pair_scores[source.query_text][candidate.query_text] = max(
                score, pair_scores[source.query_text][candidate.query_text]
            )
    expected = [
        (query, rank, score)
        for query, scores in pair_scores.items()
        for rank, score in enumerate(sorted(scores.values(), reverse=True)[:5], 1)
    ]
    assert_rows_equal(
        related_searches.suggest_queries(terms, affinities_df).drop("suggestion"),
        expected,
    )
