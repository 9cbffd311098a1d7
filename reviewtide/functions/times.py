"""UTC date and timestamp helpers that are independent of the session time zone."""

import calendar
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Larger epoch seconds overflow a 64-bit microsecond timestamp.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

# ISO 8601 date and time, with an optional Z or UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
UTC_OFFSET_LENGTH = len("+00:00")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY))
    return F.floor(second_of_day / SECONDS_PER_HOUR).cast("int")


def week_start(day: Column | str, first_weekday: int = calendar.MONDAY) -> Column:
    """Return the latest ``first_weekday`` (Monday is 0) on or before ``day``."""
    return F.date_sub(day, F.pmod(F.weekday(day) - int(first_weekday), F.lit(7)))


def pivot_period(day: Column, pivot_date: date) -> Column:
    """Label a date as 'pre-pivot' or 'post-pivot'; the pivot date itself is 'post-pivot'."""
    return F.when(day < F.lit(pivot_date), "pre-pivot").otherwise("post-pivot")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    text = F.trim(text)
    offset_sign = F.substring(text, -UTC_OFFSET_LENGTH, 1)
    offset_minutes = F.substring(text, -5, 2).cast("long") * 60 + F.substring(
        text, -2, 2
    ).cast("long")
    offset_micros = (
        F.when(offset_sign == "-", -60_000_000).otherwise(60_000_000) * offset_minutes
    )

    def parse_utc_micros(naive_text: Column) -> Column:
        return F.unix_micros(F.concat(naive_text, F.lit("Z")).try_cast("timestamp_ltz"))

    local_micros = parse_utc_micros(F.left(text, F.length(text) - UTC_OFFSET_LENGTH))
    epoch_micros = F.when(
        offset_sign.isin("+", "-"), local_micros - offset_micros
    ).otherwise(parse_utc_micros(F.rtrim(text, F.lit("Z"))))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.timestamp_micros(epoch_micros))


def parse_date(value: date | str) -> date:
    """Parse a parameter given as a date or an ISO string; raise ``ValueError`` otherwise."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(value, datetime) or not isinstance(value, date):
        raise ValueError(f"not a date: {value!r}")
    return value


def resolve_run_timestamp(now: datetime | None) -> datetime:
    """Return the timestamp for a job's output rows: ``now`` (UTC if naive) or the current time."""
    if now is None:
        return datetime.now(UTC)
    return now if now.tzinfo else now.replace(tzinfo=UTC)
