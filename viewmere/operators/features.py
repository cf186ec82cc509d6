"""Feature engineering: temporal features, categorical encoding, numeric scaling and pairwise interactions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, quoted
from viewmere.functions.times import whole_days_between
from viewmere.operators import encoding
from viewmere.operators.conform import coerce_dates
from viewmere.operators.profiling import get_numeric_columns
from viewmere.operators.scaling import SCALING_METHODS, apply_scaler, fit_scaler

ENCODINGS = {
    "one_hot": encoding.one_hot,
    "label": encoding.label_encode,
    "target": encoding.target_encode,
}
TEMPORAL_FEATURES = (
    "subscription_length_days",
    "days_since_last_payment",
    "join_month",
    "join_day_of_week",
    "join_quarter",
)


@dataclass(frozen=True)
class FeatureSettings:
    """Column selection, encoding and scaling settings for feature engineering.

    Attributes:
        keys: Columns that identify a row. They are never scaled.
        categorical: Columns to encode.
        numeric: Columns to scale and use in interactions. Defaults to all numeric data columns with no other role.
        encoding: ``one_hot``, ``label`` or ``target``.
        scaling: ``standard``, ``minmax`` or ``robust``.
        target: Column to average per level for target encoding.
    """

    keys: Sequence[str]
    categorical: Sequence[str]
    numeric: Sequence[str] | None = None
    encoding: str = "one_hot"
    scaling: str = "standard"
    target: str | None = None

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; choose from {', '.join(ENCODINGS)}"
            )
        if self.scaling not in SCALING_METHODS:
            raise ValueError(
                f"Unknown scaling method {self.scaling!r}; choose from {', '.join(SCALING_METHODS)}"
            )
        if self.encoding == "target" and self.target is None:
            raise ValueError("Target encoding needs a target column")

    def numeric_in(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` to scale and use in interaction features."""
        if self.numeric is not None:
            return list(self.numeric)
        return [
            name
            for name in get_numeric_columns(df)
            if name not in (*self.keys, *self.categorical, self.target)
        ]

    def inputs(self, df: DataFrame) -> list[str]:
        """Return all columns of ``df`` that these settings use."""
        return [
            *self.keys,
            *self.categorical,
            *self.numeric_in(df),
            *filter(None, [self.target]),
        ]


@dataclass(frozen=True)
class FittedFeatures:
    """Fitted state needed to apply the same feature transformations to new data."""

    settings: FeatureSettings
    scaler: DataFrame
    levels: DataFrame


def add_subscription_length(users: DataFrame) -> DataFrame:
    """Add the number of whole days from the join date to the last payment."""
    return users.withColumn(
        "subscription_length_days", whole_days_between("join_date", "last_payment_date")
    )


def add_payment_recency(users: DataFrame, as_of: datetime) -> DataFrame:
    """Add the number of whole days from the last payment to ``as_of``."""
    return users.withColumn(
        "days_since_last_payment",
        whole_days_between("last_payment_date", literal(as_of)),
    )


def add_join_date_parts(users: DataFrame) -> DataFrame:
    """Add the month, the weekday (Monday is 0) and the quarter of the join date."""
    return users.selectExpr(
        "*",
        "month(join_date) AS join_month",
        "weekday(join_date) AS join_day_of_week",
        "quarter(join_date) AS join_quarter",
    )


def add_temporal_features(users: DataFrame, as_of: datetime) -> DataFrame:
    """Add the five :data:`TEMPORAL_FEATURES`. Each is null if a required date is missing."""
    coerced = coerce_dates(users, ["join_date", "last_payment_date"])
    return add_join_date_parts(
        add_payment_recency(add_subscription_length(coerced), as_of)
    )


def add_interaction_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the product of each pair of columns as ``<a>_x_<b>``, in the order given."""
    products = (
        f"CAST({quoted(a)} AS DOUBLE) * {quoted(b)} AS {quoted(f'{a}_x_{b}')}"
        for a, b in combinations(columns, 2)
    )
    return df.selectExpr("*", *products)


def fit_features(df: DataFrame, settings: FeatureSettings) -> FittedFeatures:
    """Fit the scaler and the categorical levels on ``df``."""
    settings = replace(settings, numeric=settings.numeric_in(df))
    scaler = fit_scaler(df, settings.numeric, settings.scaling)
    return FittedFeatures(
        settings, scaler, encoding.fit_levels(df, settings.categorical, settings.target)
    )


def apply_features(df: DataFrame, fitted: FittedFeatures) -> DataFrame:
    """Encode, scale, then add interactions of the scaled values. Encoded columns skip the last two steps."""
    settings = fitted.settings
    encoded = (
        ENCODINGS[settings.encoding](df, fitted.levels, settings.categorical)
        if settings.categorical
        else df
    )
    return add_interaction_features(
        apply_scaler(encoded, fitted.scaler), settings.numeric
    )


def engineer_features(
    users: DataFrame, settings: FeatureSettings, as_of: datetime
) -> DataFrame:
    """Add the temporal features, then fit on these users and transform them."""
    enriched = add_temporal_features(users, as_of)
    return apply_features(enriched, fit_features(enriched, settings))
