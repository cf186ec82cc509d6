"""Feature engineering jobs. The input is the silver users table unless stated otherwise."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal
from viewmere.operators import audience, encoding, features, scaling
from viewmere.operators.features import TEMPORAL_FEATURES, FeatureSettings
from viewmere.operators.joins import attach_attributes
from viewmere.plans.dataset import Dataset
from viewmere.schemas import USERS
from viewmere.sources.feature_store import FeatureStore
from viewmere.workspace import materialize, generate_unique_path, generate_run_id

USER_NUMERIC_COLUMNS = ("age", "monthly_spend", "household_size")
PLAY_NUMERIC_COLUMNS = ("watch_duration_minutes", "progress_percentage", "user_rating")
USER_FEATURES = FeatureSettings(
    ("user_id",), USERS.categories, USER_NUMERIC_COLUMNS + TEMPORAL_FEATURES
)


def _load_silver_users(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize selected silver user columns so cleaning runs once for both fit and transform."""
    return materialize(Dataset(spark, data_dir).users.selectExpr("user_id", *columns))


def temporal_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each user's subscription tenure, days since last payment, and sign-up month, weekday and quarter."""
    return features.add_temporal_features(Dataset(spark, data_dir).users, as_of).select(
        "user_id", *TEMPORAL_FEATURES
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each user's plan, country and gender, dropping the first level of each."""
    users = _load_silver_users(spark, data_dir, *USERS.categories)
    levels = encoding.fit_levels(users, USERS.categories)
    return encoding.one_hot(users, levels, USERS.categories).drop("unseen_levels")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encode each user's plan, country and gender as indices into the sorted levels."""
    users = _load_silver_users(spark, data_dir, *USERS.categories)
    return encoding.label_encode(
        users, encoding.fit_levels(users, USERS.categories), USERS.categories
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode each user's plan, country and gender as the share of active subscribers per level."""
    users = _load_silver_users(spark, data_dir, "is_active", *USERS.categories)
    levels = encoding.fit_levels(users, USERS.categories, target="is_active")
    return encoding.target_encode(users.drop("is_active"), levels, USERS.categories)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each user's age, spend and household size to z-scores."""
    return scaling.scale(
        _load_silver_users(spark, data_dir, *USER_NUMERIC_COLUMNS),
        USER_NUMERIC_COLUMNS,
        "standard",
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each user's age, spend and household size to [0, 1]."""
    return scaling.scale(
        _load_silver_users(spark, data_dir, *USER_NUMERIC_COLUMNS),
        USER_NUMERIC_COLUMNS,
        "minmax",
    )


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric columns of raw plays by median and interquartile range, which are robust to outliers."""
    plays = (
        Dataset(spark, data_dir)
        .raw("watch_history")
        .select("session_id", *PLAY_NUMERIC_COLUMNS)
    )
    return scaling.scale(plays, PLAY_NUMERIC_COLUMNS, "robust")


def feature_store_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: FeatureSettings = USER_FEATURES,
) -> DataFrame:
    """Store user features and their fitted parameters. Return the features without ``flags`` and ``unseen_levels``."""
    users = features.add_temporal_features(Dataset(spark, data_dir).users, as_of)
    store = FeatureStore(spark, out_dir or generate_unique_path(spark, "features"))
    features_df = store.build(
        materialize(users.select(*settings.inputs(users))),
        settings,
        generate_run_id(as_of),
    )
    leading_columns = [
        name for name in (*settings.keys, "hot_flags") if name in features_df.columns
    ]
    return features_df.select(
        *leading_columns,
        *features_df.drop(*leading_columns, "flags", "unseen_levels").columns,
    )


def features_apply_saved(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    fit_cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Fit on users who joined before ``fit_cutoff`` and transform the rest using only the saved parameters."""
    users = _load_silver_users(
        spark,
        data_dir,
        f"join_date < {literal(fit_cutoff)} AS early",
        *USER_NUMERIC_COLUMNS,
        *USERS.categories,
    )
    store = FeatureStore(spark, out_dir or generate_unique_path(spark, "features"))
    run_id = generate_run_id(as_of)
    settings = FeatureSettings(("user_id",), USERS.categories, USER_NUMERIC_COLUMNS)
    store.save_parameters(
        features.fit_features(users.filter("early"), settings), run_id
    )
    transformed = features.apply_features(
        users.filter("early IS NOT TRUE"), store.load_parameters(run_id)
    )
    return transformed.select(
        "user_id", *USER_NUMERIC_COLUMNS, "hot_flags", "unseen_levels"
    )


def user_activity_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute per-user features from recent watch, search, review and click activity."""
    dataset = Dataset(spark, data_dir)
    watches = attach_attributes(
        dataset.typed("watch_history"), dataset.movies, "movie_id", ["genre"], "inner"
    )
    logs = (
        dataset.silver(name, joined_later="users")
        for name in ("search_logs", "reviews", "recommendation_logs")
    )
    return audience.compute_recent_activity(dataset.users, watches, *logs, as_of)
