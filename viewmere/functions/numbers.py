"""Numeric expressions that safely handle empty groups and nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from viewmere.config import SCORE_DECIMALS
from viewmere.functions.sql import literal


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return expr(f"coalesce(try_divide(CAST({numerator} AS DOUBLE), {denominator}), 0D)")


def percentage(numerator: str, denominator: str) -> Column:
    """Return the result of :func:`safe_divide` on a scale from 0 to 100."""
    return safe_divide(f"100D * ({numerator})", denominator)


def is_constant(value: str) -> str:
    """Build a SQL aggregate that checks whether all non-null values are equal.

    A variance check is unreliable: merging partial means of a value such as 42.7 leaves a deviation of about 1e-15.
    """
    return f"min({value}) = max({value})"


def mean_sql(value: str) -> str:
    """Build a SQL aggregate for the mean that is exact for constant columns."""
    return f"IF({is_constant(value)}, min({value}), avg({value}))"


def stddev_sql(value: str, function: str = "stddev_samp") -> str:
    """Build a SQL aggregate for the standard deviation that, where defined, is exactly 0 for constant columns."""
    return f"IF({is_constant(value)} AND {function}({value}) IS NOT NULL, 0D, {function}({value}))"


def clamp(value: str, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = literal(low), literal(high)
    return expr(
        f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
    )


def share_of_max(value: str, maximum: str) -> Column:
    """Return ``value / maximum`` if the maximum is positive, otherwise 0."""
    return expr(f"IF({maximum} > 0, ({value}) / {maximum}, 0D)")


def round_score(score: str) -> Column:
    """Round a score to remove floating-point noise caused by the order in which partitions are summed."""
    return expr(f"round({score}, {SCORE_DECIMALS})")
