"""Date and timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r":[0-5]\d"

MONTH_PATTERN = rf"{_YEAR}-(?:0[1-9]|1[0-2])"
DATE_PATTERN = rf"{MONTH_PATTERN}-\d\d"

# 6/30/2025 19:24, 6/30/25 7:24:05 PM
_SLASH_DATETIME = (
    rf"\A\d\d?/\d\d?/(?:{_YEAR}|\d\d)"
    rf"(?: (?:\d|{_HOUR})(?:{_MINUTE_OR_SECOND}){{1,2}}| (?:0?[1-9]|1[0-2])(?:{_MINUTE_OR_SECOND}){{1,2}} [AP]M)?\z"
)
# 2025-06-30, 2025-06-30 19:24:05.120
_ISO_TIME = rf"[ T]{_HOUR}{_MINUTE_OR_SECOND}{_MINUTE_OR_SECOND}(?:\.\d+)?"
_ISO_LOCAL = rf"\A{DATE_PATTERN}(?:{_ISO_TIME})?\z"
# 2025-06-30T19:24:05Z, 2025-06-30T19:24:05+03:00
_ISO_ZONED = rf"\A{DATE_PATTERN}{_ISO_TIME}(?:Z|[+-]\d\d{_MINUTE_OR_SECOND})\z"

_SECONDS_PER_DAY = 86_400


def parse_time(stripped: Column, source_zone: str = "UTC") -> Column:
    """Parse a month-first or ISO datetime string as a timestamp, truncated to seconds.

    Strings without an offset are interpreted in ``source_zone``. Invalid dates and other formats return null.
    """
    without_fraction = F.regexp_replace(stripped, r"\.\d+", "")

    def to_utc(naive_seconds: Column) -> Column:
        local_ts = F.timestamp_seconds(naive_seconds)
        return (
            local_ts
            if source_zone == "UTC"
            else F.to_utc_timestamp(local_ts, source_zone)
        )

    return (
        F.when(
            stripped.rlike(_SLASH_DATETIME),
            to_utc(_slash_datetime_to_seconds(stripped)),
        )
        .when(
            stripped.rlike(_ISO_LOCAL), to_utc(_naive_epoch_seconds(without_fraction))
        )
        .when(stripped.rlike(_ISO_ZONED), without_fraction.try_cast("timestamp_ltz"))
    )


def _naive_epoch_seconds(ymd_text: Column) -> Column:
    """Convert a year-first datetime string to epoch seconds with no time zone adjustment."""
    return F.unix_timestamp(ymd_text.try_cast("timestamp_ntz"))


def _slash_datetime_to_seconds(text: Column) -> Column:
    with_century = F.regexp_replace(text, r"/(?=\d\d(?: |\z))", "/20")
    ymd_text = F.regexp_replace(
        with_century, r"(\d+)/(\d+)/(\d+)( [\d:]+)?.*", "$3-$1-$2$4"
    )
    is_hour_12 = text.contains(" 12:")
    half_day_seconds = _SECONDS_PER_DAY // 2
    am_pm_offset = (
        F.when(text.endswith("AM") & is_hour_12, -half_day_seconds)
        .when(text.endswith("PM") & ~is_hour_12, half_day_seconds)
        .otherwise(0)
    )
    return _naive_epoch_seconds(ymd_text) + am_pm_offset


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(text: Column) -> Column:
    """Parse a strict ``YYYY-MM`` string as the first day of that month; null for any other format."""
    return F.when(text.rlike(rf"\A{MONTH_PATTERN}\z"), text.try_cast("date"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date, "week")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_timestamp_literal(dt: datetime) -> Column:
    return F.lit(as_utc(dt))
