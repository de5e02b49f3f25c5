"""Parsers for JSON messages from the message bus. They support both batch and streaming DataFrames.

Each parser returns one row per message in its topic: the bus columns, a `reject_reason` that is null for
valid messages, and the message fields renamed to match the stored tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from gridops.functions.common import evaluate_once
from gridops.functions.lenient_json import parse_object, variant_text
from gridops.functions.timestamps import parse_iso_time
from gridops.sources.schemas import (
    ANY_PAYLOAD,
    DOUBLE,
    FRAME_CONTENT,
    INT,
    INTERVAL_READING,
    PAYLOADS,
    READING_PAYLOAD,
    STRING,
    VEHICLE_TEXT_NUMBERS,
    VEHICLE_TYPED_FIELDS,
    struct,
)

# Maps stored radar frame field names to their names in the wire format.
_RADAR_FIELD_NAMES = {
    "geo_type": "type",
    "props": "properties",
    "geom": "geometry",
    "frame_time": "timestamp",
    "place": "location",
    "zone_name": "name",
}


def _parse_topic(bus: DataFrame, topic: str, schema: StructType) -> DataFrame:
    return bus.filter(F.col("topic") == topic).withColumn(
        "message", evaluate_once(parse_object("body", schema))
    )


def _reject_reason(**reject_rules: Column) -> Column:
    """Return the name of the first matching reject rule, or null if none match. Malformed JSON is checked first."""
    reject_rules = {"bad_json": F.isnull("message"), **reject_rules}
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in reject_rules.items())
    ).alias("reject_reason")


def _is_blank(name: str) -> Column:
    return F.coalesce(name, F.lit("")) == ""


def cast_field_sql(field: str, data_type: DataType) -> str:
    """Return SQL that casts a parsed `field` to `data_type`. Fractional values in integer fields become null."""
    cast_sql = f"try_cast({field} AS {data_type.simpleString()})"
    return (
        f"if({field} = {cast_sql}, {cast_sql}, NULL)" if data_type == INT else cast_sql
    )


def parse_meter_messages(
    bus: DataFrame, payload_fields: Mapping[str, DataType] = ANY_PAYLOAD
) -> DataFrame:
    """Flatten meter envelopes of all four message types. Pass `payload_fields` to parse only a subset of fields."""
    telemetry_schema = struct(
        meter_id=STRING, timestamp=STRING, message_type=STRING, **payload_fields
    )
    return (
        _parse_topic(
            bus,
            "meter",
            struct(messageId=STRING, source=STRING, telemetry=telemetry_schema),
        )
        .withColumn(
            "event_time",
            evaluate_once(F.expr(parse_iso_time("message.telemetry.timestamp"))),
        )
        .select(
            *bus.columns,
            _reject_reason(
                no_meter=_is_blank("message.telemetry.meter_id"),
                bad_time=F.isnull("event_time"),
                unknown_type=~F.coalesce(
                    "message.telemetry.message_type", F.lit("")
                ).isin(*PAYLOADS),
            ),
            F.col("message.messageId").alias("message_id"),
            F.col("message.source").alias("source_system"),
            "event_time",
            "message.telemetry.*",
        )
        .drop("timestamp")
    )


def bus_readings(bus: DataFrame) -> DataFrame:
    """Return the valid interval readings from the bus."""
    messages = parse_meter_messages(bus, READING_PAYLOAD)
    readings = messages.filter(
        F.isnull("reject_reason") & (F.col("message_type") == INTERVAL_READING)
    )
    return readings.select(
        "bus_offset",
        "meter_id",
        "event_time",
        "enqueued_time",
        "source_system",
        *READING_PAYLOAD,
    )


def parse_vehicle_messages(bus: DataFrame) -> DataFrame:
    """Parse vehicle events, mapping fields by name. `DriverID` may be a single-element array or a plain string."""
    measurement_fields = {
        "tire_pressure": MapType(STRING, DOUBLE),
        **VEHICLE_TEXT_NUMBERS,
        **VEHICLE_TYPED_FIELDS,
    }
    schema = struct(
        EventID=STRING,
        VehicleID=STRING,
        JourneyID=STRING,
        DriverID=VariantType(),
        EventCategoryID=INT,
        timestamp=STRING,
        **measurement_fields,
    )
    driver_id = F.col("message.DriverID")
    return (
        _parse_topic(bus, "vehicle", schema)
        .withColumn(
            "event_time", evaluate_once(F.expr(parse_iso_time("message.timestamp")))
        )
        .select(
            *bus.columns,
            _reject_reason(
                no_vehicle=_is_blank("message.VehicleID"),
                bad_time=F.isnull("event_time"),
            ),
            F.col("message.EventID").alias("event_id"),
            F.col("message.VehicleID").alias("vehicle_id"),
            F.col("message.JourneyID").alias("journey_id"),
            variant_text(
                F.coalesce(F.try_variant_get(driver_id, "$[0]", "variant"), driver_id)
            ).alias("driver_id"),
            F.col("message.EventCategoryID").alias("event_category"),
            "event_time",
            *(f"message.{name}" for name in measurement_fields),
        )
    )


def _to_wire_type(stored_type: DataType) -> DataType:
    match stored_type:
        case StructType():
            return StructType(
                [
                    StructField(
                        _RADAR_FIELD_NAMES.get(f.name, f.name),
                        _to_wire_type(f.dataType),
                    )
                    for f in stored_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_wire_type(stored_type.elementType))
    return stored_type


def parse_weather_messages(bus: DataFrame) -> DataFrame:
    """Parse radar frames, preserving their nested structure."""
    stored_schema = struct(**FRAME_CONTENT)
    return (
        _parse_topic(bus, "weather", _to_wire_type(stored_schema))
        .withColumn("message", F.col("message").cast(stored_schema))
        .withColumn("frame_time", F.expr(parse_iso_time("message.props.frame_time")))
        .select(
            *bus.columns,
            _reject_reason(bad_time=F.isnull("frame_time")),
            "frame_time",
            "message.*",
        )
    )
