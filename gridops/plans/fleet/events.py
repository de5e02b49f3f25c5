"""Helpers for parsing truck telemetry events, which store many numeric fields as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.common import evaluate_once, make_struct
from gridops.functions.numbers import lenient_double, lenient_int
from gridops.operators.ordering import latest_per_key
from gridops.sources.schemas import INT, VEHICLE_TEXT_NUMBERS

# Order events by device timestamp, breaking ties by delivery order.
EVENT_ORDER = ("event_time", "telemetry_id")


def cast_measures(events_df: DataFrame, *columns: str) -> DataFrame:
    """Cast string measures (only `columns`, if given) to numeric types. Unparseable values become null."""
    return events_df.withColumns(
        {
            name: F.expr(
                (lenient_int if VEHICLE_TEXT_NUMBERS[name] == INT else lenient_double)(
                    name
                )
            )
            for name, dtype in events_df.dtypes
            if name in VEHICLE_TEXT_NUMBERS
            and dtype == "string"
            and (not columns or name in columns)
        }
    )


def valid_coordinates_sql(lat: str, lon: str) -> str:
    return f"abs({lat}) <= 90 AND abs({lon}) <= 180"


def has_position() -> Column:
    """Return a predicate that is true for events that pass `filter_valid_positions`."""
    return F.expr(
        valid_coordinates_sql(lenient_double("lat"), lenient_double("lon"))
    ).eqNullSafe(True)


def filter_valid_positions(events_df: DataFrame) -> DataFrame:
    """Cast `lat` and `lon` to doubles and keep only events with valid coordinates."""
    position = make_struct(
        lat=F.expr(lenient_double("lat")), lon=F.expr(lenient_double("lon"))
    )
    return (
        events_df.withColumn("place", evaluate_once(position))
        .withColumns({"lat": F.col("place.lat"), "lon": F.col("place.lon")})
        .drop("place")
        .filter(valid_coordinates_sql("lat", "lon"))
    )


def latest_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given `columns` of each truck's latest event."""
    return latest_per_key(
        events_df.select("vehicle_id", *EVENT_ORDER, *columns),
        "vehicle_id",
        EVENT_ORDER,
    )


def first_driver() -> Column:
    """Extract the driver ID, which trucks send as a single-element array."""
    return F.get("driver_id", 0)
