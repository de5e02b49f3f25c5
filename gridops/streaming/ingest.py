"""Ingest bus messages into typed tables. Invalid messages are quarantined; late messages are never dropped."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import expand_struct
from gridops.sources.bus import (
    cast_field_sql,
    parse_meter_messages,
    parse_vehicle_messages,
    parse_weather_messages,
)
from gridops.sources.schemas import ANY_PAYLOAD, BUS_MESSAGES, PAYLOADS, struct
from gridops.streaming.job import StreamJob, StreamOptions

# Keys of the `tire_pressure` map in vehicle messages.
TIRE_POSITIONS = ("1", "2", "3", "4", "5", "6")

_MAIN_METER_FIELDS = (
    "active_power_kw",
    "energy_net_kwh",
    "thd_current_percent",
    "battery_voltage",
    "power_outage",
    "alert_code",
    "error_codes",
    "outage_id",
)


def _clear_accepted_bodies(messages: DataFrame) -> DataFrame:
    """Set the raw body of accepted messages to null to reduce the size of the cached batch."""
    return messages.withColumn(
        "body", F.when(F.isnotnull("reject_reason"), F.col("body"))
    )


def _filter_accepted(messages: DataFrame) -> DataFrame:
    accepted_df = messages.filter(F.isnull("reject_reason")).drop(
        "reject_reason", "topic", "partition_key", "body"
    )
    return accepted_df.withColumn("processed_time", F.current_timestamp())


def _rejected(messages: DataFrame) -> DataFrame:
    return messages.filter(F.isnotnull("reject_reason")).select(
        *BUS_MESSAGES.names, "reject_reason"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_message_type(accepted_df: DataFrame, message_type: str) -> DataFrame:
    """Select one message type and its payload fields. Fields of other types are kept as JSON in `stray_fields`."""
    payload_fields = PAYLOADS[message_type]
    extra_fields = [name for name in ANY_PAYLOAD if name not in payload_fields]
    return accepted_df.filter(F.col("message_type") == message_type).selectExpr(
        "bus_offset",
        "message_id",
        "source_system",
        "meter_id",
        "event_time",
        "enqueued_time",
        "processed_time",
        # Cast per message type: a few fields are fractional in readings but integers in alerts.
        *(
            f"{cast_field_sql(name, data_type)} AS {name}"
            for name, data_type in payload_fields.items()
        ),
        f"if({' IS NULL AND '.join(extra_fields)} IS NULL, NULL, to_json(struct({', '.join(extra_fields)}))) AS stray_fields",
    )


def _build_meter_tables(messages: DataFrame) -> dict[str, DataFrame]:
    counts_df = messages.selectExpr(
        "count(*) AS total",
        "count_if(reject_reason IS NULL) AS accepted",
        "count(reject_reason) AS rejected",
    )
    accepted_df = _filter_accepted(messages)
    tables_by_type = {
        name: _select_message_type(accepted_df, name) for name in PAYLOADS
    }
    return tables_by_type | {
        "meter_quarantine": _rejected(messages),
        "meter_batches": counts_df,
    }


def meter_stream_ingest(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append valid meter messages to one table per message type, and invalid ones to `meter_quarantine`.

    `meter_batches` records the total, accepted and rejected message counts of each batch. Returns each
    message's destination and main fields.
    """
    job = StreamJob(spark, data_dir, "meter-ingest", stream)
    tables = job.fan_out(
        _clear_accepted_bodies(parse_meter_messages(job.bus())), _build_meter_tables
    )

    def select_with_destination(message_type: str) -> DataFrame:
        extra_schema = struct(
            **{
                name: ANY_PAYLOAD[name]
                for name in _MAIN_METER_FIELDS
                if name not in PAYLOADS[message_type]
            }
        )
        destination = F.lit(message_type).alias("destination")
        return tables[message_type].select(
            "*", destination, expand_struct(F.from_json("stray_fields", extra_schema))
        )

    quarantined_df = tables["meter_quarantine"].withColumn(
        "destination", F.lit("quarantine")
    )
    return _union_by_name(
        *map(select_with_destination, PAYLOADS), quarantined_df
    ).select(
        "bus_offset",
        "destination",
        "reject_reason",
        "message_id",
        "meter_id",
        "event_time",
        *_MAIN_METER_FIELDS,
    )


def vehicle_stream_ingest(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append vehicle events to `vehicle_events`, and invalid messages to `vehicle_quarantine`.

    Returns each message's main fields, or its reject reason.
    """
    job = StreamJob(spark, data_dir, "vehicle-ingest", stream)
    tables = job.fan_out(
        _clear_accepted_bodies(parse_vehicle_messages(job.bus())),
        lambda messages: {
            "vehicle_events": _filter_accepted(messages),
            "vehicle_quarantine": _rejected(messages),
        },
    )
    events_df = tables["vehicle_events"].withColumn(
        "tire_psi", F.array(*(F.col("tire_pressure")[tire] for tire in TIRE_POSITIONS))
    )
    return _union_by_name(events_df, tables["vehicle_quarantine"]).select(
        "bus_offset",
        "reject_reason",
        "event_id",
        "vehicle_id",
        "journey_id",
        "driver_id",
        "event_time",
        "tire_psi",
        "lat",
        "lon",
        "vehicle_speed",
        "engine_rpm",
        "fuel_level",
        "odometer",
    )


def weather_stream_ingest(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append radar frames to `radar_frames` without flattening, and invalid messages to `weather_quarantine`.

    Returns one row per rain zone, with its polygon's exterior ring as received.
    """
    job = StreamJob(spark, data_dir, "weather-ingest", stream)
    tables = job.fan_out(
        _clear_accepted_bodies(parse_weather_messages(job.bus())),
        lambda messages: {
            "radar_frames": _filter_accepted(messages),
            "weather_quarantine": _rejected(messages),
        },
    )
    zones_df = tables["radar_frames"].select(
        "*", F.posexplode("features").alias("zone_index", "zone")
    )
    return zones_df.select(
        "bus_offset",
        "zone_index",
        "frame_time",
        "props.storm_system_id",
        "props.frame_number",
        "props.storm_phase",
        "zone.props.intensity_level",
        "zone.props.color",
        "zone.props.rainfall_rate_mm_per_hour",
        F.get("zone.geom.coordinates", 0).alias("ring"),
    )
