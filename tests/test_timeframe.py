from datetime import datetime, timedelta

import pytest

from gridops.timeframe import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    SeriesWindow,
    TimeRange,
    parse_span,
    ticks,
)


@pytest.mark.parametrize(
    ("label", "span"),
    [
        ("30sec", 30 * SECOND),
        ("12HR", 12 * HOUR),
        ("f - 1Hour", HOUR),
        ("l -2days", 2 * DAY),
        (" 5 min ", 5 * MINUTE),
    ],
)
def test_parse_span_ignores_case_and_sort_prefix(label, span):
    assert parse_span(label) == span


@pytest.mark.parametrize(
    ("window", "step", "widened"),
    [
        (SeriesWindow("1hour", "Auto", 1000), 5 * SECOND, False),
        (SeriesWindow("1hour", "a - AUTO", 100), MINUTE, False),
        (SeriesWindow("1hour", "1min", 1000), MINUTE, False),
        (SeriesWindow("1day", "1min", 1000), 2 * MINUTE, True),
        (SeriesWindow("1day", "1min", 1440), MINUTE, False),
        (SeriesWindow("365days", "1min", 100), 7 * DAY, True),
    ],
)
def test_selects_smallest_step_within_max_bins(window, step, widened):
    assert (window.step, window.widened) == (step, widened)


def test_custom_period_normalizes_bounds_to_utc():
    start = datetime(2024, 5, 1)
    end = datetime.fromisoformat("2024-05-02T02:00+02:00")
    window = SeriesWindow("a - *Custom*", start=start, end=end)
    assert (window.time_range.label, window.step) == (
        "2024-05-01T00:00:00 - 2024-05-02T00:00:00",
        2 * MINUTE,
    )


@pytest.mark.parametrize(
    "window",
    [
        SeriesWindow("fortnight"),
        SeriesWindow("3hours"),
        SeriesWindow("1hour", "7sec"),
        SeriesWindow("1hour", max_bins=0),
        SeriesWindow("1hour", max_bins=10**6),
        SeriesWindow("*custom*", start=datetime(2024, 1, 1)),
        SeriesWindow("1hour", start=datetime(2024, 1, 1), end=datetime(2024, 1, 2)),
        SeriesWindow(
            "*custom*",
            max_bins=100,
            start=datetime(2000, 1, 1),
            end=datetime(2024, 1, 1),
        ),
    ],
)
def test_invalid_window_raises_value_error(window):
    with pytest.raises(ValueError):
        assert window.step


def test_time_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        TimeRange(datetime(2024, 1, 2), datetime(2024, 1, 1))


def test_ticks_yields_immediately_then_at_most_once_per_interval():
    interval = timedelta(milliseconds=20)
    assert list(ticks(interval, timedelta(0))) == [timedelta(0)]
    elapsed = list(ticks(interval, 3 * interval))
    assert 2 <= len(elapsed) <= 4
    assert all(
        later - earlier >= interval for earlier, later in zip(elapsed, elapsed[1:])
    )
