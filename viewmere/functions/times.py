"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``timestampdiff`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that fall in
a daylight saving gap. These expressions return the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _interval_sql(start: str, end: str) -> str:
    return f"(CAST({end} AS TIMESTAMP_NTZ) - CAST({start} AS TIMESTAMP_NTZ))"


def whole_days_between(start: str, end: str) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, floored: minus two hours gives -1."""
    interval = _interval_sql(start, end)
    days = f"extract(DAY FROM {interval})"
    return expr(
        f"CAST({days} AS BIGINT) - IF({interval} < make_dt_interval({days}), 1, 0)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return expr(f"CAST(CAST({_interval_sql(start, end)} AS DECIMAL(18, 6)) AS DOUBLE)")


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. Adjacent buckets differ by 1."""
    since_year_one = _interval_sql("'0001-01-01'", timestamp)
    return expr(f"CAST({since_year_one} AS BIGINT) div {bucket_seconds}")


def hour_start(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return expr(
        f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def month_start(timestamp: str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return expr(f"trunc(to_date({timestamp}), 'MONTH')")
