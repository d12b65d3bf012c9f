"""Exact arithmetic on ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values using the session time zone,
which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobdeck.functions.values import ColumnOrName, as_column

SECONDS_DECIMAL_TYPE = "decimal(18,6)"


def interval(text: str) -> Column:
    """Build an interval literal, such as ``interval("30 DAYS")``."""
    return F.expr(f"INTERVAL {text}")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as a decimal, so that sums and comparisons are exact."""
    return (as_column(end) - as_column(start)).cast(SECONDS_DECIMAL_TYPE)


def duration_seconds_or_zero(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Like ``seconds_between``, but return 0 for null or negative durations."""
    return F.greatest(seconds_between(start, end), F.lit(0))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket. The bucket size ``minutes`` must divide 60 evenly."""
    minute = F.minute(timestamp)
    time_of_day = F.make_dt_interval(
        F.lit(0), F.hour(timestamp), minute - F.pmod(minute, F.lit(minutes))
    )
    return truncate_to_day(timestamp).cast("timestamp_ntz") + time_of_day


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    return truncate_to_minutes(timestamp, 60)
