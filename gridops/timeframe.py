"""Time ranges, time series steps and the option labels that reports use to select them."""

import re
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default for the `now` argument. Jobs never read the wall clock, so that runs are reproducible.
DEFAULT_NOW = datetime(2024, 6, 1, 1, 0, tzinfo=UTC)
# Default for jobs that also consume the bus, which is ahead of the stored tables.
DEFAULT_LIVE_NOW = DEFAULT_NOW + timedelta(minutes=10)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Options available in the reports.
AUTO_STEP = "Auto"
CUSTOM_PERIOD = "*custom*"
LOOKBACK_OPTIONS = "1min 5min 15min 30min 1hr 2hr 3hr 6hr 12hr 24hr".split()
PERIOD_OPTIONS = "1min 5min 10min 30min 1hour 2hours 4hours 6hours 12hours 1day 2days 7days 30days 365days".split()
STEP_OPTIONS = (
    "1sec 2sec 5sec 10sec 15sec 30sec 1min 2min 5min 10min 15min 30min 1hour 2hours 3hours 6hours 12hours 1day 7days"
).split()
BIN_LIMITS = (100, 200, 500, 1000, 1500)
DEFAULT_BIN_LIMIT = 1000
# Optional label prefix that a slicer uses to sort its options.
SORT_PREFIX_PATTERN = r"^[a-z]\s*-\s*"

_UNITS = {"sec": SECOND, "min": MINUTE, "hr": HOUR, "hour": HOUR, "day": DAY}


def as_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def normalize_label(label: str) -> str:
    """Lowercase an option label and strip any sort prefix such as ``"f - "``."""
    return re.sub(SORT_PREFIX_PATTERN, "", label.strip().lower())


def parse_span(label: str) -> timedelta:
    """Parse a label such as ``"30sec"`` or ``"l - 2Days"`` into a duration."""
    match = re.fullmatch(rf"(\d+)\s*({'|'.join(_UNITS)})s?", normalize_label(label))
    if not match:
        raise ValueError(f"{label!r} is not a length of time")
    return int(match[1]) * _UNITS[match[2]]


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, watermarks and windows."""
    return f"{duration // MICROSECOND} microseconds"


def _parse_duration_option(label: str, options: Sequence[str]) -> timedelta:
    duration = parse_span(label)
    if duration not in map(parse_span, options):
        raise ValueError(f"{label!r} is not one of {', '.join(options)}")
    return duration


@dataclass(frozen=True)
class TimeRange:
    """A time interval. The start is inclusive, and so is the end unless `include_end` is False."""

    start: datetime
    end: datetime
    include_end: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.end < self.start:
            raise ValueError(
                f"the range ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def last(
        cls, duration: timedelta, now: datetime, include_end: bool = True
    ) -> "TimeRange":
        return cls(as_utc(now) - duration, now, include_end)

    @property
    def length(self) -> timedelta:
        return self.end - self.start

    @property
    def label(self) -> str:
        return f"{self.start:%Y-%m-%dT%H:%M:%S} - {self.end:%Y-%m-%dT%H:%M:%S}"

    def covers(self, column: str = "event_time") -> Column:
        """Return a range predicate on `column`. It uses plain literals so that Spark pushes it down to the scan."""
        timestamp = F.col(column)
        return (timestamp >= self.start) & (
            timestamp <= self.end if self.include_end else timestamp < self.end
        )


def in_any_range(ranges: Iterable[TimeRange]) -> Column:
    return reduce(or_, (time_range.covers() for time_range in ranges))


def since(lookback: timedelta, now: datetime) -> Column:
    """Return a predicate for event times at most `lookback` before `now`. Future timestamps also match."""
    return F.col("event_time") >= as_utc(now) - lookback


def up_to(now: datetime) -> Column:
    """Return a predicate for event times at or before `now`."""
    return F.col("event_time") <= as_utc(now)


def ticks(interval: timedelta, duration: timedelta) -> Iterator[timedelta]:
    """Throttle a refresh loop: yield the elapsed time immediately, then every `interval` for `duration`."""
    start_time = time.monotonic()
    elapsed = timedelta(0)
    yield elapsed
    while elapsed + interval <= duration:
        elapsed = max(elapsed + interval, (time.monotonic() - start_time) * SECOND)
        time.sleep(max(0.0, start_time + elapsed / SECOND - time.monotonic()))
        yield elapsed


@dataclass(frozen=True)
class SeriesWindow:
    """Resolves a report's requested period, preferred step and bin limit to a time range and step.

    The bin limit caps the length of every series, regardless of the number of rows per key.
    """

    period: str = "1hour"
    preferred_step: str = AUTO_STEP
    max_bins: int = DEFAULT_BIN_LIMIT
    now: datetime = DEFAULT_NOW
    start: datetime | None = None
    end: datetime | None = None

    @property
    def time_range(self) -> TimeRange:
        is_custom = normalize_label(self.period) == CUSTOM_PERIOD
        if is_custom != (self.start is not None) or is_custom != (self.end is not None):
            raise ValueError(
                f"a start and an end go with the period {CUSTOM_PERIOD!r}, and only with it"
            )
        if is_custom:
            return TimeRange(self.start, self.end)
        return TimeRange.last(
            _parse_duration_option(self.period, PERIOD_OPTIONS), self.now
        )

    @property
    def step(self) -> timedelta:
        """The smallest step in `STEP_OPTIONS` that satisfies the bin limit and is at least the preferred step."""
        if not 0 < self.max_bins <= max(BIN_LIMITS):
            raise ValueError(f"the bin limit must be from 1 to {max(BIN_LIMITS)}")
        length = self.time_range.length
        preferred = self._preferred
        for step in map(parse_span, STEP_OPTIONS):
            if (
                preferred is None or step >= preferred
            ) and length <= step * self.max_bins:
                return step
        raise ValueError(f"no listed step fits {length} into {self.max_bins} bins")

    @property
    def widened(self) -> bool:
        """Whether the bin limit forced a larger step than the preferred one."""
        return self._preferred not in (None, self.step)

    @property
    def _preferred(self) -> timedelta | None:
        if normalize_label(self.preferred_step) == AUTO_STEP.lower():
            return None
        return _parse_duration_option(self.preferred_step, STEP_OPTIONS)
