"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridops.timeframe import DAY, MICROSECOND, MINUTE, as_utc

# Bins are aligned to a Monday at midnight, so days start at 00:00 and weeks on Monday.
BIN_ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)

_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)?\z"
_ISO_EXTENDED = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?" + _ISO_OFFSET
_ISO_BASIC = r"^\d{8}T\d{4}(\d\d([.,]\d+)?)?" + _ISO_OFFSET

Time = Column | str | datetime


def micros(time: Time) -> Column:
    """Convert a column, column name or datetime to microseconds since the Unix epoch."""
    return F.unix_micros(F.lit(as_utc(time)) if isinstance(time, datetime) else time)


def epoch_micros(time: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, as a Python int."""
    return (as_utc(time) - datetime.fromtimestamp(0, UTC)) // MICROSECOND


def shift_time(time: Time, offset: timedelta) -> Column:
    return F.timestamp_micros(micros(time) + offset // MICROSECOND)


def seconds_between(start: Time, end: Time) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (micros(end) - micros(start)) / 1e6


def has_plausible_event_time() -> Column:
    """Check that `event_time` is at most one day before and ten minutes after `enqueued_time`."""
    return F.col("event_time").between(
        shift_time("enqueued_time", -DAY), shift_time("enqueued_time", 10 * MINUTE)
    )


def bin_index(time: Time, step: timedelta, origin: datetime = BIN_ORIGIN) -> Column:
    """Return the index of the bin containing `time`, which is negative before the origin."""
    offset = micros(time) - micros(origin)
    width = F.lit(step // MICROSECOND)
    return F.call_function("div", offset - F.pmod(offset, width), width)


def bin_time(index: Column, step: timedelta) -> Column:
    """Return the start timestamp of the bin at `index`."""
    return F.timestamp_micros(index * (step // MICROSECOND) + micros(BIN_ORIGIN))


def bin_start(time: Time, step: timedelta) -> Column:
    return bin_time(bin_index(time, step), step)


def minute_start(time: Time = "event_time") -> Column:
    return bin_start(time, MINUTE).alias("minute_start")


def count_minute_boundaries(start: Time, end: Time) -> Column:
    """Count the minute boundaries crossed from `start` to `end`, e.g. three from 00:57:59 to 01:00:00."""
    return bin_index(end, MINUTE) - bin_index(start, MINUTE)


def utc_wall_time(time: Column) -> Column:
    """Convert `time` to a UTC `timestamp_ntz`. Use this when extracting hours, days and months."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def season(wall_time: Column) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    month = F.month(wall_time)
    return (
        F.when(month.between(3, 5), "spring")
        .when(month.between(6, 8), "summer")
        .when(month.between(9, 11), "fall")
        .when(month.isNotNull(), "winter")
    )


def time_literal(time: datetime) -> str:
    return f"TIMESTAMP '{as_utc(time).isoformat()}'"


def parse_iso_time(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input yields null."""

    def build_cast(prefix: str, suffix: str) -> str:
        seconds = f"if(left({suffix}, 1) BETWEEN '0' AND '9', ':', ':00')"
        zone = f"if({suffix} RLIKE '[Z+-]', '', 'Z')"
        return f"try_cast(concat({prefix}, {seconds}, replace({suffix}, ',', '.'), {zone}) AS TIMESTAMP)"

    extended = build_cast(
        f"left({expr}, 16)", f"trim(LEADING ':' FROM substr({expr}, 17))"
    )
    basic = build_cast(
        f"regexp_replace(left({expr}, 13), '^(.{{4}})(..)(.{{5}})', '$1-$2-$3:')",
        f"substr({expr}, 14)",
    )
    return f"if({expr} RLIKE r'{_ISO_EXTENDED}', {extended}, if({expr} RLIKE r'{_ISO_BASIC}', {basic}, NULL))"


def format_iso_time(time: Column) -> Column:
    """Format `time` as an ISO 8601 string in UTC with microsecond precision."""
    return F.date_format(utc_wall_time(time), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
