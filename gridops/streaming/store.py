"""Telemetry store: appends bus messages to the four event tables that all jobs read."""

from collections.abc import Callable, Collection
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, validate_selection
from gridops.plans.assets.model import MeterModel
from gridops.session import cached, run_concurrently
from gridops.sources.bus import (
    cast_field_sql,
    parse_meter_messages,
    parse_vehicle_messages,
    parse_weather_messages,
)
from gridops.sources.days import (
    COMPACTED_DAYS_DIR,
    DatePartitionedTable,
    compaction_is_due,
)
from gridops.sources.filesystem import FileSystem
from gridops.sources.schemas import (
    ANY_PAYLOAD,
    BUS_MESSAGES,
    INTERVAL_READING,
    READING_PAYLOAD,
    SCHEMAS,
    struct,
)
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import EVENT_TIME_COLUMNS, Tables
from gridops.streaming.job import StreamJob, StreamOptions

# Source topic of each event table.
EVENT_TOPICS = {
    "meter_readings": "meter",
    "meter_alerts": "meter",
    "vehicle_telemetry": "vehicle",
    "weather_frames": "weather",
}
# Entity ID column of each event table, and the measure column that is summed as its checksum.
EVENT_MEASURES = {
    "meter_readings": ("meter_id", "energy_net_kwh"),
    "meter_alerts": ("meter_id", "battery_voltage"),
    "vehicle_telemetry": ("vehicle_id", "odometer"),
    "weather_frames": ("props.place", "props.overall_intensity"),
}
# Gap between the highest stored delivery ID and the IDs assigned to messages, since the history may keep growing.
_ID_OFFSET = 2**44


class TelemetryStore:
    """Appends valid messages to the event tables in `names`, and rejected messages to `rejected_messages`.

    With `copy_history`, the store is initialized as a copy of the data directory and can replace it.
    Otherwise it holds only the messages and compacts them itself. In both cases, `tables` exposes the history plus the
    messages ingested so far. A message's delivery ID is higher than all stored IDs and increases with its bus offset.
    """

    def __init__(
        self,
        job: StreamJob,
        names: Collection[str] = tuple(EVENT_TOPICS),
        copy_history: bool = False,
    ):
        self._job = job
        self._names = names
        store_tables = Tables(job.spark, job.folder)
        self.tables = (
            store_tables
            if copy_history
            else Tables(job.spark, job.tables.data_dir, additions=job.folder)
        )
        self._sinks = {name: store_tables.day_table(name) for name in names}

        def create_table(name: str) -> None:
            if name in names:
                self._create(name, copy_history)
            elif job.tables.exists(name) and not store_tables.exists(name):
                # The store's own bus table stays empty, because the messages are written to its event tables.
                df = (
                    job.tables[name].limit(0)
                    if name == "bus_messages"
                    else job.tables[name]
                )
                OverwriteTable(job.spark, store_tables.path(name)).replace(df)

        run_concurrently(job.spark, create_table, SCHEMAS if copy_history else names)

    def take_in_messages(
        self, then: Callable[[Callable[[str], DataFrame], int], None] | None = None
    ) -> None:
        """Ingest all available bus messages or, if the job has a trigger interval, run until stopped.

        After each batch, `then` is called with a function that reads the batch's rows from a table, and the batch ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._append(batch_df, batch_id)
            if then:
                then(
                    lambda name: self._sinks[name].read_batches(batch_id + 1), batch_id
                )
            if self.tables.additions and compaction_is_due(
                batch_id, self._job.options.batches_per_merge
            ):
                run_concurrently(
                    self._job.spark, DatePartitionedTable.compact, self._sinks.values()
                )

        self._job.each_batch(self._job.bus(), process_batch)

    def _create(self, name: str, copy_history: bool) -> None:
        sink = self._sinks[name]
        history_df = self._job.tables[name]
        if sink.has(0):
            return
        max_delivery_id = F.coalesce(F.max(history_df.columns[0]), F.lit(0))
        min_offset = (
            self._job.tables["bus_messages"]
            .agg(F.least(F.min("bus_offset"), F.lit(0)))
            .scalar()
        )
        metadata = {
            "shift": history_df.agg(max_delivery_id - min_offset + _ID_OFFSET).first()[
                0
            ]
        }
        sink.create(history_df if copy_history else None, metadata)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        payload_schema = (
            ANY_PAYLOAD if "meter_alerts" in self._names else READING_PAYLOAD
        )
        parsers = {
            "meter": lambda bus_df: parse_meter_messages(bus_df, payload_schema),
            "vehicle": parse_vehicle_messages,
            "weather": parse_weather_messages,
        }
        body_if_rejected = F.when(F.isnotnull("reject_reason"), F.col("body"))
        with ExitStack() as stack:
            parsed_by_topic = {
                topic: stack.enter_context(
                    cached(
                        parsers[topic](batch_df).withColumn("body", body_if_rejected)
                    )
                )
                for topic in {EVENT_TOPICS[name] for name in self._names}
            }

            def write_table(name: str) -> None:
                if name in self._names:
                    df = _to_table_schema(
                        parsed_by_topic[EVENT_TOPICS[name]],
                        name,
                        self._sinks[name].note(0)["shift"],
                    )
                    self._sinks[name].append(batch_id + 1, df, rebalance=True)
                    return
                topic_dfs = (
                    df.select(*BUS_MESSAGES.names, "reject_reason")
                    for df in parsed_by_topic.values()
                )
                rejected_df = reduce(DataFrame.union, topic_dfs).filter(
                    F.isnotnull("reject_reason")
                )
                self._job.output(name, rejected_df.schema).append(
                    batch_id + 1, rejected_df
                )

            run_concurrently(
                batch_df.sparkSession, write_table, [*self._names, "rejected_messages"]
            )


def _to_table_schema(parsed_df: DataFrame, name: str, id_offset: int) -> DataFrame:
    """Select the valid parsed messages that belong in table `name` and cast them to its schema."""
    valid_df = parsed_df.filter(F.isnull("reject_reason"))
    if EVENT_TOPICS[name] == "meter":
        valid_df = valid_df.filter(
            (F.col("message_type") == INTERVAL_READING) == (name == "meter_readings")
        )
    derived_exprs = {
        SCHEMAS[name].names[0]: f"bus_offset + {id_offset}L",
        "processed_time": "current_timestamp()",
        "driver_id": "if(driver_id IS NULL, NULL, array(driver_id))",
    }
    exprs = (
        derived_exprs.get(field.name) or cast_field_sql(field.name, field.dataType)
        for field in SCHEMAS[name]
    )
    return valid_df.selectExpr(*exprs).toDF(*SCHEMAS[name].names)


def telemetry_store_ingest(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain a store of all historical events and bus messages that any other job can use as its data directory.

    The history and the asset tables are copied once, when the store is created. Run `apply_asset_changes` alongside
    this job to keep the assets current, and `compact_store` to merge small files. Returns the row count, delivery
    count, time range and checksum for each meter, truck and radar site, as read back from the store.
    """
    store = TelemetryStore(
        StreamJob(spark, data_dir, "telemetry-store", stream), copy_history=True
    )
    store.take_in_messages()

    def summarize_table(name: str) -> DataFrame:
        (entity_col, measure_col), event_time = EVENT_MEASURES[name], F.expr(
            EVENT_TIME_COLUMNS[name]
        )
        return (
            store.tables[name]
            .groupBy(
                F.lit(name).alias("table_name"), F.col(entity_col).alias("entity_id")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(SCHEMAS[name].names[0]).alias("delivery_count"),
                F.min(event_time).alias("first_time"),
                F.max(event_time).alias("last_time"),
                F.sum(measure_col).alias("value_sum"),
            )
        )

    return reduce(DataFrame.union, map(summarize_table, EVENT_TOPICS))


def compact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Selection = tuple(EVENT_TOPICS),
    min_batches: int = 1,
) -> DataFrame:
    """Compact a store's small files into a few per table and day, without interrupting ingestion or readers.

    `data_dir` is the output directory of a bus ingestion job, or a meter model, whose bucketing is preserved. Only date
    partitions with new rows (including late data) are rewritten, and only in tables with at least `min_batches` new
    batches. Full-sized files are skipped and no row is modified. Returns the file, row and byte counts of the compacted
    data, before and after; `superseded_folders` lists the directories that can then be expired.
    """
    model = MeterModel(spark, data_dir)

    def compact_table(name: str) -> DataFrame:
        table = (
            model
            if name == "meter_readings" and model.exists()
            else Tables(spark, data_dir).day_table(name)
        )
        return table.compact(min_batches=min_batches).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, compact_table, validate_selection(tables, EVENT_TOPICS, "table")
        ),
    )


def superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories of a store or other output that compaction has superseded. This library never deletes them.

    They are safe to delete once every stream on the store has caught up and every session has re-registered its SQL.
    """
    table_paths = (
        path.rpartition("/")[0]
        for path in FileSystem(spark, data_dir).glob(
            f"{data_dir}/*/{COMPACTED_DAYS_DIR}"
        )
    )
    tables = {
        path.rpartition("/")[2].removesuffix(".parquet"): DatePartitionedTable(
            spark, path, struct()
        )
        for path in table_paths
    }
    folders = [
        (name, folder)
        for name, table in tables.items()
        for folder in table.superseded()
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")
