"""Trip timestamps and their calendar fields, always in UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Timestamps outside this range come from faulty clocks.
MIN_VALID_TIME = datetime(2000, 1, 1, tzinfo=UTC)
MAX_VALID_TIME = datetime(2029, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)

# These patterns only distinguish naive from zoned timestamps; Spark's casts validate the fields.
_NAIVE_TIME_PATTERN = r"^\s*+\d{4}(?:-[-0-9]++(?:[ T][0-9:.]++)?)?\s*+\z"
_ZONED_TIME_PATTERN = r"^\s*+\d{4}-\d++-\d++[ T]\d++:\d++:[0-9.]++\s*+\S"


def parse_trip_time(text: Column | str) -> Column:
    """Parse an ISO-like timestamp, assuming UTC if it has no time zone; return null if malformed."""
    text = F.col(text) if isinstance(text, str) else text
    # A direct cast would use the session time zone, where some local times fall in DST gaps.
    since_epoch = text.try_cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    micros = F.call_function("div", since_epoch, F.expr("INTERVAL 1 MICROSECOND"))
    return F.when(text.rlike(_NAIVE_TIME_PATTERN), F.timestamp_micros(micros)).when(
        text.rlike(_ZONED_TIME_PATTERN), text.try_cast("timestamp_ltz")
    )


def is_sound(time: Column) -> Column:
    """Check whether a timestamp is within the valid range; return false for null."""
    return time.between(MIN_VALID_TIME, MAX_VALID_TIME).eqNullSafe(True)


def valid_time_or_null(time: Column) -> Column:
    """Return the timestamp if it is within the valid range, otherwise null."""
    return F.when(is_sound(time), time)


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, 86400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.pmod(time_bucket(time, 3600), 24).cast("int")


def weekday(time: Column | str) -> Column:
    """Return the ISO day of the week, 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(time)) + 1


def week_start(time: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's week."""
    return F.trunc(utc_date(time), "week")


def week_number(time: Column | str) -> Column:
    """Return the ISO week number, 1 to 53."""
    return F.weekofyear(utc_date(time))


def calendar_year(time: Column | str) -> Column:
    """Return the calendar year, e.g. 2021 for 2021-01-01."""
    return F.year(utc_date(time))


def iso_year(time: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2020 for 2021-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), utc_date(time))


def month_key(time: Column) -> Column:
    """Return yyyyMM as an integer, or 0 for a null or invalid timestamp, giving at most 361 values."""
    day = utc_date(time)
    return F.when(is_sound(time), F.year(day) * 100 + F.month(day)).otherwise(0)


def weeks_spanned(first_week: Column | str, last_week: Column | str) -> Column:
    """Count the weeks between two week start dates, inclusive."""
    return F.datediff(last_week, first_week) / 7 + 1
