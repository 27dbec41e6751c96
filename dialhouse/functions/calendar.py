"""Helpers for dates and timezone-naive timestamps.

Feed timestamps have no time zone. Spark's `date_trunc`, `date_format` and `unix_timestamp` are avoided
because they convert through the session time zone, which shifts timestamps in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Default reporting period.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2026, 12, 31)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_KEY_TEMPLATES = {
    "hour": "hour({0}) * 10000",
    "minute": "hour({0}) * 10000 + minute({0}) * 100",
}


def to_date(moment: str) -> Column:
    """Cast a timestamp to a date."""
    return expr(f"CAST({moment} AS date)")


def month_start(moment: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc({moment}, 'month')")


def date_key(moment: str) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return expr(f"year({moment}) * 10000 + month({moment}) * 100 + day({moment})")


def month_key(moment: str) -> Column:
    """Return the month as a YYYYMM integer key."""
    return expr(f"year({moment}) * 100 + month({moment})")


def date_from_key(key: str) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return expr(date_from_key_sql(key))


def date_from_key_sql(key: str) -> str:
    return f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"


def time_key(moment: str, grain: str) -> Column:
    """Return the time of day as an HHMMSS integer key, truncated to the 'hour' or 'minute'."""
    return expr(_TIME_KEY_TEMPLATES[grain].format(moment))


def is_weekend(moment: str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return expr(f"weekday({moment}) IN (5, 6)")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def explode_months(start: str, end: str) -> Column:
    """Generate one row per month start from the month of `start` to that of `end` inclusive, if any."""
    start_month = f"trunc({start}, 'month')"
    end_month = f"trunc({end}, 'month')"
    offsets = f"IF({start_month} <= {end_month}, sequence(0, int(months_between({end_month}, {start_month}))), NULL)"
    return expr(f"explode(transform({offsets}, n -> add_months({start_month}, n)))")


def explode_days(start: str, end: str) -> Column:
    """Generate one row per date from `start` to `end` inclusive, if any."""
    start_day = f"unix_date(CAST({start} AS date))"
    end_day = f"unix_date(CAST({end} AS date))"
    epoch_days = f"IF({start_day} <= {end_day}, sequence({start_day}, {end_day}), NULL)"
    return expr(f"explode(transform({epoch_days}, n -> date_from_unix_date(n)))")


def to_epoch_hours(moment: str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive clock hours map to consecutive integers."""
    return expr(f"unix_date(CAST({moment} AS date)) * 24 + hour({moment})")


def from_epoch_hours(epoch_hours: str) -> Column:
    """Convert a `to_epoch_hours` value to the timestamp at the start of that hour."""
    return expr(f"{_EPOCH} + make_dt_interval(0, {epoch_hours})")


def to_epoch_seconds(moment: str) -> Column:
    """Return seconds since the Unix epoch, rounded down to a whole second."""
    date_sql = f"CAST({moment} AS date)"
    seconds_since_midnight = (
        f"CAST({moment} - CAST({date_sql} AS timestamp_ntz) AS bigint)"
    )
    return expr(
        f"unix_date({date_sql}) * {SECONDS_PER_DAY}L + {seconds_since_midnight}"
    )


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{day} 00:00:00'")


def shift_months(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)
