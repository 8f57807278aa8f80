"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

``date_trunc`` converts to a zoned timestamp, which shifts values at DST transitions and is slow.
These functions index the seconds, hours or days since 1970-01-01 00:00 instead. Group by the
index, and convert it back to a timestamp after aggregating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400
HOURS_PER_WEEK = 168

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _period_sql(time_col: str, period_seconds: int) -> str:
    """Build the SQL for a period index.

    ``to_unix_timestamp`` truncates towards zero, so fractional seconds before 1970 are floored
    by subtracting one.
    """
    timestamp = f"CAST({time_col} AS TIMESTAMP_NTZ)"
    is_rounded_up = (
        f"{timestamp} < {_EPOCH} AND extract(SECOND FROM {timestamp}) % 1 > 0"
    )
    return f"floor((to_unix_timestamp({timestamp}) - if({is_rounded_up}, 1, 0)) / {period_seconds})"


def period_number(time_col: str, period_seconds: int) -> Column:
    """Return the index of the period containing ``time_col``, counted from the epoch."""
    return F.expr(_period_sql(time_col, period_seconds))


def period_start(index_col: str, period_seconds: int) -> Column:
    """Return the start timestamp for a period index; the inverse of :func:`period_number`."""
    return F.expr(
        f"timestampadd(SECOND, CAST({index_col} AS BIGINT) * {period_seconds}, {_EPOCH})"
    )


def truncate(time_col: str, period_seconds: int) -> Column:
    """Truncate ``time_col`` to the start of its period."""
    return period_start(_period_sql(time_col, period_seconds), period_seconds)


def day(time_col: str) -> Column:
    """Return the calendar date of ``time_col``."""
    return F.expr(f"date_from_unix_date(CAST({_period_sql(time_col, DAY)} AS INT))")


def first_of_month(time_col: str) -> Column:
    """Return the first day of the month of ``time_col``, a cheap monthly grouping key."""
    return F.trunc(day(time_col), "month")


def month_label(time_col: str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.expr(f"substring_index(CAST(CAST({time_col} AS DATE) AS STRING), '-', 2)")


def hour_of_day(time_col: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"CAST(pmod({_period_sql(time_col, HOUR)}, 24) AS INT)")


def iso_weekday(time_col: str) -> Column:
    """Return the ISO weekday, from Monday (1) to Sunday (7). Epoch day 0 was a Thursday."""
    return F.expr(f"CAST(pmod({_period_sql(time_col, DAY)} + 3, 7) + 1 AS INT)")


def boundary_minutes(start: str, end: str) -> Column:
    """Count minute boundaries crossed: 10:00:50 to 10:01:10 is 1; 10:00:00 to 10:00:59 is 0."""
    return F.expr(f"{_period_sql(end, MINUTE)} - {_period_sql(start, MINUTE)}")


def elapsed_minutes(start: str, end: str) -> Column:
    """Return the fractional minutes elapsed, after truncating both timestamps to whole seconds."""
    return F.expr(
        f"({_period_sql(end, SECOND)} - {_period_sql(start, SECOND)}) / {MINUTE}"
    )


def row_timestamp() -> Column:
    """Return each row's processing time, unlike ``current_timestamp``, which is fixed per query."""
    return F.reflect(F.lit("java.time.Instant"), F.lit("now")).cast("timestamp")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a zoned ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))
