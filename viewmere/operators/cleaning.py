"""Bronze-to-silver cleaning, with optional imputation and outlier removal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.conform import (
    apply_runtimes,
    get_arrival_order_column,
    derive_completed,
    nan_to_null,
    standardize_users,
)
from viewmere.operators.joins import (
    attach_attributes,
    attach_summary,
    enforce_foreign_keys,
)
from viewmere.operators.ordering import keep_first
from viewmere.operators.quantiles import MEDIAN, QUARTILES, exact_quantiles
from viewmere.schemas import USERS, WATCH_HISTORY, Source
from viewmere.workspace import materialize

# Values within this tolerance of an IQR bound count as in range, to allow for floating-point error in the bound.
_IQR_BOUND_TOLERANCE = 1e-9


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def drop_undated(df: DataFrame, time_column: str = "watch_date") -> DataFrame:
    """Drop rows where ``time_column`` is null."""
    return drop_null_keys(df, [time_column])


def clean_dimension(df: DataFrame, source: Source) -> DataFrame:
    """Clean users or movies for silver, keeping the first row per ID even if a later one is more complete."""
    keys = [source.record_id]
    deduplicated = keep_first(
        drop_null_keys(df, keys), keys, get_arrival_order_column(df)
    )
    return (
        standardize_users(deduplicated) if source.name == USERS.name else deduplicated
    )


def clean_log(
    df: DataFrame, source: Source, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Clean a log for silver by dropping rows with unknown users or titles. Duplicates are kept.

    A foreign key is enforced only if its silver table is in ``dimensions``. Plays also get a ``completed`` column.
    """
    parents = {
        key: dimensions[table]
        for key, table in source.foreign_keys.items()
        if table in dimensions
    }
    if source.name == WATCH_HISTORY.name and "movie_id" in parents:
        movies = parents.pop("movie_id")
        runtime_sql = (
            "duration" if "duration" in movies.columns else "CAST(NULL AS DOUBLE)"
        )
        df = apply_runtimes(
            df, movies.selectExpr("movie_id", f"{runtime_sql} AS runtime"), how="inner"
        )
    return enforce_foreign_keys(df, parents)


def watch_detail(watches: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich plays of known users and titles with their attributes and the ``completed`` flag.

    The two inner joins also enforce the foreign keys, so the plays do not need to be cleaned first.
    """
    with_movies = attach_attributes(
        watches, movies, "movie_id", ["title", "genre", "duration"], "inner"
    )
    user_columns = ["subscription_type", "country", "age", "gender", "primary_device"]
    return attach_attributes(
        derive_completed(with_movies, "duration"),
        users,
        "user_id",
        user_columns,
        "inner",
    )


def add_first_activity(
    df: DataFrame, key: str, time_column: str, output_column: str
) -> DataFrame:
    """Add each key's earliest ``time_column`` to its rows. Uses a join because a window cannot split a skewed key."""
    first_activity = df.groupBy(key).agg(
        *named_exprs(**{output_column: f"min({quoted(time_column)})"})
    )
    return attach_attributes(df, first_activity, key, [output_column])


def impute_constant(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each column with its value from ``fill_values``."""
    return df.fillna(dict(fill_values))


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a column with its exact median. An all-null column stays null."""
    df = nan_to_null(df)
    median = exact_quantiles(df, column, MEDIAN).scalar()
    return df.withColumn(column, coalesce(quoted(column), median))


def filter_iqr(df: DataFrame, column: str, multiplier: float = 1.5) -> DataFrame:
    """Drop rows whose value is null or more than ``multiplier`` interquartile ranges outside the quartiles."""
    margin = f"({literal(multiplier)} * (q3 - q1) + {literal(_IQR_BOUND_TOLERANCE)})"
    bounds = exact_quantiles(df, column, QUARTILES).selectExpr(
        f"q1 - {margin} AS _low", f"q3 + {margin} AS _high"
    )
    return (
        attach_summary(df, bounds)
        .filter(f"{quoted(column)} BETWEEN _low AND _high")
        .drop("_low", "_high")
    )


def dedup_by_email(users: DataFrame) -> DataFrame:
    """Deduplicate accounts by email, keeping the first row. Null emails are treated as a single address."""
    return keep_first(users, ["email"], get_arrival_order_column(users))


def clean_accounts(users: DataFrame) -> DataFrame:
    """Impute age and gender, deduplicate by email and remove monthly spend outliers."""
    imputed = impute_constant(impute_median(users, "age"), {"gender": "Unknown"})
    return filter_iqr(materialize(dedup_by_email(imputed)), "monthly_spend")
