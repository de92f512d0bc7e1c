"""Date expressions on timezone-naive timestamps. None of them depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, column

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a datetime or date (at midnight) to a timestamp_ntz literal for filter pushdown."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def in_time_range(ts: ColumnOrName, start: date, end: date) -> Column:
    """Return whether a timestamp is between `start` (inclusive) and `end` (exclusive)."""
    return (column(ts) >= timestamp_ntz_literal(start)) & (
        column(ts) < timestamp_ntz_literal(end)
    )


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(ts).cast("date")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month. It is cheaper to group by this, then format."""
    return F.trunc(truncate_to_day(ts), "month")


def format_month(month: ColumnOrName) -> Column:
    """Format a month as yyyy-MM, e.g. 2005-07."""
    return F.date_format(month, "yyyy-MM")


def weekday_index(ts: ColumnOrName) -> Column:
    """Return the day of the week (0 = Monday). Group by this, then apply `weekday_name`."""
    return F.weekday(truncate_to_day(ts))


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the full English day name for an index from `weekday_index`."""
    return F.get(F.lit(WEEKDAYS), weekday)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift timestamps in a DST gap."""
    return truncate_to_day(ts).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts)
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from `start` to `end`: 23:59 to 00:01 counts as one day."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def days_until(ts: ColumnOrName, day: date) -> Column:
    """Count calendar days from a timestamp to `day`; negative for timestamps after that day."""
    return days_between(ts, timestamp_ntz_literal(day))
