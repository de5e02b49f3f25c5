"""Streaming jobs that route readings, enrich them, or upsert the latest reading per meter."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import seconds_between, utc_wall_time
from gridops.operators.ordering import latest_per_key
from gridops.operators.skew import join_dimension
from gridops.plans.assets.hierarchy import meters_with
from gridops.sources.bus import bus_readings
from gridops.sources.schemas import READING_PAYLOAD
from gridops.sources.sinks import IncrementalAggregateTable
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.lateness import CLOCK_SKEW_TOLERANCE, classify_arrival


def _select_candidates(readings: DataFrame, origin: str, id_column: str) -> DataFrame:
    origin_cols = [F.lit(origin).alias("origin"), F.col(id_column).alias("origin_id")]
    return readings.select(
        "meter_id",
        "event_time",
        *origin_cols,
        "enqueued_time",
        "source_system",
        *READING_PAYLOAD,
    )


def _get_latest_per_meter(candidates: DataFrame) -> DataFrame:
    return latest_per_key(
        candidates, "meter_id", ["event_time", F.col("origin") == "bus", "origin_id"]
    )


class LatestReadingsTable:
    """A job's `latest_readings` table, initialized from the stored readings if it does not exist yet."""

    def __init__(
        self, spark: SparkSession, data_dir: str, options: StreamOptions
    ) -> None:
        self._job = StreamJob(spark, data_dir, "latest-readings", options)
        self.folder, stored = self._job.folder, _select_candidates(
            self._job.tables["meter_readings"], "stored", "reading_id"
        )
        self._table = IncrementalAggregateTable(
            spark, self._job.path("latest_readings"), stored.schema
        )
        if self._table.latest() is None:
            self._table.merge(0, stored, _get_latest_per_meter)

    def merge_messages(self) -> None:
        incoming = _select_candidates(
            bus_readings(self._job.bus()), "bus", "bus_offset"
        )
        self._job.each_batch(
            incoming,
            lambda batch, batch_id: self._table.merge(
                batch_id + 1, batch, _get_latest_per_meter
            ),
        )

    def read(self) -> DataFrame:
        return _get_latest_per_meter(self._table.parts())


def read_latest_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest reading for each meter, with all columns. Safe to call while the stream is running."""
    return _get_latest_per_meter(
        IncrementalAggregateTable(spark, f"{output_dir}/latest_readings").parts()
    )


def latest_reading_upsert(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Initialize `latest_readings` from the stored readings, then upsert readings from the bus.

    Keeps the row with the latest event time. Ties prefer bus over stored readings, then the later delivery.
    Because the merge takes a maximum, it is idempotent and independent of batch order. Each batch writes only
    the meters it contains, so read the table with `read_latest_readings`. Returns the main columns.
    """
    latest_table = LatestReadingsTable(spark, data_dir, stream)
    latest_table.merge_messages()
    value_cols = [
        "active_power_kw",
        "voltage_volts",
        "energy_net_kwh",
        "battery_voltage",
        "power_outage",
    ]
    return latest_table.read().select(
        "meter_id", "event_time", "origin", "origin_id", *value_cols
    )


def reading_enrichment_stream(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append each reading's net energy to `enriched_readings`, with its meter's service class and grid hierarchy.

    Readings from unregistered meters are kept. The join uses a snapshot of the asset tables from job start.
    """
    job = StreamJob(spark, data_dir, "reading-enrichment", stream)
    reading_cols = ["reading_id", "meter_id", "event_time", "energy_net_kwh"]
    asset_cols = [
        "service_class",
        "transformer_id",
        "feeder_id",
        "feeder_name",
        "substation_id",
        "substation_name",
    ]
    readings = job.source("meter_readings")
    history = job.tables["meter_readings"]
    enriched = join_dimension(
        readings,
        meters_with(job.tables, *asset_cols),
        "meter_id",
        spread_by="reading_id",
        history=history,
    )
    return job.append_to(
        "enriched_readings", enriched.select(*reading_cols, *asset_cols)
    )


def late_reading_split(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append on-time readings to `timely_readings`, and late or future-dated ones to `untimely_readings`.

    Returns row and meter counts per arrival status and day, with the maximum gap between event and enqueued time.
    """
    job = StreamJob(spark, data_dir, "late-readings", stream)
    arrival_status = classify_arrival(tolerance)

    def split_by_arrival(readings: DataFrame) -> dict[str, DataFrame]:
        return {
            "timely_readings": readings.filter(arrival_status == "on_time"),
            "untimely_readings": readings.filter(
                arrival_status != "on_time"
            ).withColumn("arrival", arrival_status),
        }

    tables = job.fan_out(job.source("meter_readings"), split_by_arrival, cache=False)
    return (
        tables["timely_readings"]
        .withColumn("arrival", F.lit("on_time"))
        .unionByName(tables["untimely_readings"])
        .groupBy(
            "arrival",
            utc_wall_time(F.col("event_time")).cast("date").alias("event_date"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("meter_id").alias("meter_count"),
            F.max(F.abs(seconds_between("event_time", "enqueued_time"))).alias(
                "max_gap_seconds"
            ),
        )
    )
