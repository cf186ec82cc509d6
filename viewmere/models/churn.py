"""Estimate the probability that each user has churned from viewing activity, plan and demographics."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.reshape import union_all
from viewmere.workspace import run_concurrently, materialize

RECENT_DAYS = (30, 90, 180)

# Do not add is_active or last_payment_date: both would cause target leakage.
_NUMERIC_FEATURES = {
    "has_watched": "IF(idle_days IS NULL, 0, 1)",
    "log_plays": "log1p(plays)",
    **{f"log_plays_{days}": f"log1p(plays_{days})" for days in RECENT_DAYS},
    "log_idle_days": "log1p(idle_days)",
    "log_plays_missed": "log1p(idle_days * plays / (30 + span_days))",
    "completion_rate": "completion_rate",
    "has_age": "IF(age IS NULL, 0, 1)",
    "age": "age",
    "household_size": "household_size",
}
_CATEGORICAL_FEATURES = ("subscription_type", "gender")
_CATEGORY_HASH_BUCKETS = 64


def assemble_features(
    df: DataFrame,
    keep_columns: Sequence[str],
    numeric_exprs: Mapping[str, str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Return ``keep_columns`` and a ``features`` vector of SQL ``numeric_exprs`` (null as 0) and hashed categoricals."""
    levels = {f"{name}_level": f"lower(trim({name}))" for name in categorical_columns}
    values = {
        name: f"coalesce(CAST({expr} AS DOUBLE), 0D)"
        for name, expr in numeric_exprs.items()
    }
    hasher = FeatureHasher(
        inputCols=list(levels), outputCol="levels", numFeatures=_CATEGORY_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, "levels"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(df.select(*keep_columns, *named_exprs(**values, **levels)))
    ).select(*keep_columns, "features")


def with_probability(
    df: DataFrame, training: DataFrame, output_column: str
) -> DataFrame:
    """Add ``P(label = 1)`` from logistic regression, or the smoothed positive rate if ``training`` lacks a class."""
    n_positive, n_negative = training.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_positive and n_negative):
        return df.selectExpr(
            "*",
            f"{literal((n_positive + 1) / (n_positive + n_negative + 2))} AS {output_column}",
        )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(training)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def build_churn_features(
    users: DataFrame, watches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``user_id``, the ``churned`` label and a ``features`` vector. Missing feature values default to 0."""
    age_in_days = f"datediff({literal(as_of.date())}, to_date(watch_date))"
    watch_stats = (
        watches.filter(f"watch_date < {literal(as_of)}")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                plays="count(*)",
                **{
                    f"plays_{days}": f"count_if({age_in_days} <= {days})"
                    for days in RECENT_DAYS
                },
                idle_days=f"min({age_in_days})",
                span_days=f"max({age_in_days}) - min({age_in_days})",
                completion_rate="avg(completed)",
            )
        )
    )
    inputs = users.join(watch_stats, "user_id", "left").selectExpr(
        "*", "NOT is_active AS churned"
    )
    return assemble_features(
        inputs, ["user_id", "churned"], _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )


def predict_churn(
    users: DataFrame, watches: DataFrame, as_of: datetime, n_folds: int = 3
) -> DataFrame:
    """Return out-of-fold churn probabilities from logistic regression, so no score uses the user's own label.

    Users are hashed into ``n_folds`` folds, and each fold is scored by a model trained on the remaining folds.
    """
    features = build_churn_features(users, watches, as_of).selectExpr(
        "*", f"pmod(xxhash64(user_id), {n_folds}) AS fold"
    )
    features = materialize(features)
    labelled = features.filter("churned IS NOT NULL").selectExpr(
        "fold", "CAST(churned AS DOUBLE) AS label", "features"
    )

    def score_fold(fold: int) -> DataFrame:
        scored = with_probability(
            features.filter(f"fold = {fold}"),
            labelled.filter(f"fold != {fold}"),
            "churn_probability",
        )
        return scored.select("user_id", "churned", "churn_probability")

    return union_all(
        run_concurrently(users.sparkSession, range(n_folds), score_fold).values()
    )
