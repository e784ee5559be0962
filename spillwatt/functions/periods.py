"""Calendar arithmetic on timezone-naive timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps around daylight-saving transitions. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spillwatt.functions.numeric import as_column

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(timestamp, "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def month_number(label_col: str) -> Column:
    """Convert a ``YYYY-MM`` label to months since year 0, so that months can be subtracted."""
    year = F.substring_index(label_col, "-", 1)
    month = F.substring_index(label_col, "-", -1)
    return year.cast("int") * 12 + month.cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_seconds(F.floor(to_epoch_seconds(timestamp) / 3600) * 3600)


def half_hour_slot(timestamp: Column | str) -> Column:
    """Return the timestamp's half-hour slot within the day, from 0 to 47."""
    return F.hour(timestamp) * 2 + (F.minute(timestamp) >= 30).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert to wall-clock epoch seconds. Integers are far cheaper per row than timestamps."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")
