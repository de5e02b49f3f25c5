"""Tests for column functions on hand-picked values. The malformed inputs are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from gridops.functions import geo, timestamps
from gridops.functions.lenient_json import parse_object
from gridops.functions.numbers import lenient_double, lenient_int
from gridops.sources.schemas import BOOLEAN, DOUBLE, INT, POINTS, STRING, struct
from gridops.timeframe import DAY
from tests.support import time_at, collect_rows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on Python values and maps each input to its result."""

    def evaluate(column_fn, values):
        df = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(values))).alias("value")
        )
        results = collect_rows(df.select(column_fn(F.col("value")).alias("result")))
        return {value: row["result"] for value, row in zip(values, results)}

    return evaluate


def test_iso_timestamps_default_to_utc(apply):
    expected = {
        "2024-06-01T01:00:00": time_at(),
        "2024-06-01T01:00": time_at(),
        "2024-06-01T01:00Z": time_at(),
        "2024-06-01T01:00:00.250000Z": time_at(seconds=0.25),
        "2024-05-31T19:00:00-06:00": time_at(),
        "2024-06-01T06:30:00+0530": time_at(),
        "20240601T010203Z": time_at(2, 3),
        "20240601T0300+02": time_at(),
        "2024-06-01T01:02:03,5Z": time_at(2, 3.5),
        **dict.fromkeys(["", "now", "2024", "01:00:00", None]),
        **dict.fromkeys(
            ["2024-02-30T00:00:00", "2024-06-01T25:00:00", "2024-6-1T1:0:0"]
        ),
    }
    assert (
        apply(lambda _: F.expr(timestamps.parse_iso_time("value")), expected)
        == expected
    )


def test_weekly_bins_align_to_monday_before_and_after_origin(apply):
    expected = {
        datetime(2024, 1, 10, tzinfo=UTC): datetime(2024, 1, 8, tzinfo=UTC),
        datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): datetime(
            2023, 12, 25, tzinfo=UTC
        ),
        datetime(1969, 12, 31, tzinfo=UTC): datetime(1969, 12, 29, tzinfo=UTC),
    }
    assert apply(lambda time: timestamps.bin_start(time, 7 * DAY), expected) == expected


def test_counts_minute_boundaries_crossed(apply):
    expected = {time_at(-3, 59): 3, time_at(-2): 2, time_at(0, -1e-6): 1, time_at(): 0}
    assert (
        apply(
            lambda time: timestamps.count_minute_boundaries(time, time_at()), expected
        )
        == expected
    )


def test_lenient_double_parses_only_finite_decimal_strings(apply):
    expected = {" 1.5\t": 1.5, "-.5": -0.5, "+7.": 7.0, "1e-05": 1e-5}
    expected |= dict.fromkeys(
        ["", "NaN", "-Infinity", "1e999", "1d", "0x1p3", "1,5", "١", ".", None]
    )
    assert apply(lambda _: F.expr(lenient_double("value")), expected) == expected


def test_lenient_int_parses_only_in_range_integer_strings(apply):
    expected = {" +3 ": 3, "-007": -7, "3.0": None, "2147483648": None, "": None}
    assert apply(lambda _: F.expr(lenient_int("value")), expected) == expected


def test_parse_object_accepts_only_a_single_well_formed_object(apply):
    valid = [" {} ", '{"a": 1}\n']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
    ]
    invalid += [
        "{\"a\": 'x'}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
        '{"a": {"b": [1}',
        "null",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        apply(lambda _: parse_object("value", struct(a=INT)).isNotNull(), expected)
        == expected
    )


def test_type_mismatch_nulls_only_the_affected_field(apply):
    schema = struct(
        text=STRING,
        number=DOUBLE,
        flag=BOOLEAN,
        codes=ArrayType(INT),
        tires=MapType(STRING, DOUBLE),
        points=POINTS,
        parts=ArrayType(struct(n=INT)),
        last=INT,
    )
    cases = [
        ("text", "17", "17"),
        ("text", "[true]", "[true]"),
        ("text", 17, None),
        ("text", True, None),
        ("text", {"last": 2}, None),
        ("number", 3, 3.0),
        ("number", "12.5", None),
        ("number", "NaN", None),
        ("flag", "true", None),
        ("codes", [1, None], [1, None]),
        ("codes", [1, "x", {"last": 2}], None),
        ("codes", 4, None),
        ("tires", {"1": "12.5", "2": 33.25}, [("1", None), ("2", 33.25)]),
        ("points", [[1, 2], ["a", 2], 7], [[1.0, 2.0], None, None]),
        ("parts", [5, {"n": "x"}, {"n": 1}], [{"n": None}, {"n": None}, {"n": 1}]),
        ("parts", {"n": 1}, None),
    ]
    defaults = dict.fromkeys(schema.names) | {"last": 1}
    expected = {
        json.dumps({"in": {name: raw, "last": 1}}): defaults | {name: parsed}
        for name, raw, parsed in cases
    }
    assert (
        apply(lambda _: parse_object("value", struct(**{"in": schema}))["in"], expected)
        == expected
    )


def test_great_circle_distances(apply):
    distances_m = apply(
        lambda _: F.expr(geo.distance_m("179.5", "0", "value", "0")),
        [179.5, -179.5, -0.5],
    )
    assert list(distances_m.values()) == pytest.approx([0, 111195.08, 20015114.44])
