"""Date and time expressions for event times stored as UTC ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` depend on the session time zone
and give incorrect results around daylight-saving transitions. These functions do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    expr,
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    replace,
    substring,
    to_date,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMEZONE_PATTERN = r"Z|[+-](?:0\d|1[0-4]):[0-5]\d"
_DATE_ONLY_PATTERN = rf"\A{_DATE_PATTERN}\z"
_SIMPLE_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d\z"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:{_TIMEZONE_PATTERN})?)?\z"

# Origin for second and week counts: the first day of the calendar, which is a Monday.
_ORIGIN_DATE = "0001-01-01"


def normalize_timestamp(value: Column) -> Column:
    """Parse an ISO-8601 string to a UTC timestamp truncated to seconds, or null if invalid.

    The time, seconds, fractional seconds and UTC offset are each optional. The regexes validate only
    the format, since Spark's cast is more lenient; the cast then rejects invalid dates and times.
    """
    text = value.cast("string")
    local_ts_length = when(substring(text, 17, 1) == ":", 19).otherwise(16)
    local_ts = substring(text, 1, local_ts_length).try_cast("timestamp_ntz")
    # Parse the offset as a signed HHMM integer: -05:30 becomes -530, or -5 hours and -30 minutes.
    suffix = substring(text, -6, 6)
    offset_hhmm = replace(suffix, lit(":")).try_cast("int")
    utc_offset = make_dt_interval(
        hours=(offset_hhmm / 100).cast("int"), mins=offset_hhmm % 100
    )
    utc_ts = when(suffix.rlike(r"[+-]\d\d:"), local_ts - utc_offset).otherwise(local_ts)
    simple_ts = text.try_cast("timestamp_ntz")
    return when(text.rlike(_SIMPLE_TIMESTAMP_PATTERN), simple_ts).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), utc_ts
    )


def iso_string_upper_bound(ts: Column) -> Column:
    """Return a string that sorts after every ISO-8601 timestamp up to ``ts``, in any time zone."""
    next_day = least(date_add(to_date(ts), 1), lit("9999-12-31").cast("date"))
    return concat(next_day.cast("string"), lit("~"))


def parse_strict_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date. Return null for anything else."""
    return when(text.rlike(_DATE_ONLY_PATTERN), text.try_cast("date"))


def start_of_day(day: Column | str, offset_days: Column | int = 0) -> Column:
    """Return the timestamp at midnight on ``day`` plus ``offset_days``."""
    return date_add(day, offset_days).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` days."""
    return expr(f"INTERVAL {count:d} DAYS")


def month_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the first date of its month."""
    return trunc(to_date(ts), "month")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(to_date(ts)) + make_dt_interval(hours=hour(ts))


def to_seconds(ts: Column) -> Column:
    """Convert a timestamp to seconds since ``_ORIGIN_DATE``, for arithmetic and time bucketing."""
    return (ts - lit(_ORIGIN_DATE).cast("timestamp_ntz")).cast("long")


def to_fractional_weeks(ts: Column) -> Column:
    """Convert a timestamp to weeks since ``_ORIGIN_DATE``. Whole values fall on Monday at 00:00."""
    return to_seconds(ts) / SECONDS_PER_WEEK


def monday_of_week(week: Column) -> Column:
    """Convert a whole week number from :func:`to_fractional_weeks` to the date of its Monday."""
    return date_add(lit(_ORIGIN_DATE).cast("date"), (week * 7).cast("int"))


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour days between two timestamps, whereas ``datediff`` counts date boundaries."""
    return floor((end - start).cast("long") / SECONDS_PER_DAY)
