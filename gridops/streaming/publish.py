"""Publish stored tables back to the message bus, for replays and downstream systems."""

import itertools
import logging
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import make_struct
from gridops.functions.timestamps import format_iso_time
from gridops.session import resolve_output_dir, register_pickle_by_value
from gridops.sources.schemas import (
    ALERT_PAYLOAD,
    INTERVAL_READING,
    PAYLOADS,
    READING_PAYLOAD,
)
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from gridops.streaming.counters import (
    BatchReport,
    CountedTable,
    reported,
    write_with_counts,
)
from gridops.streaming.job import StreamJob, StreamOptions

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# The envelope version that consumers expect, and the maximum batch size that the bus accepts.
ENVELOPE_VERSION = "1.1"
BATCH_SIZE = 500
# Cap the file size, because gzip files are not splittable.
ENVELOPES_PER_FILE = 250_000

# Called with a batch ID and its JSON-encoded envelopes. Raises if delivery fails.
Transport = Callable[[str, list[str]], None]

# Envelopes are mostly repeated field names, which compress well even at the fastest level.
_OUTBOX_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_RECEIPT_FIELDS = """
    messageId string, messageType string, partitionKey string, priority string, correlationId string, batchId string,
    telemetry struct<timestamp: string, battery_voltage: double>"""


def _build_envelopes(
    df: DataFrame,
    origin: str,
    payload: Iterable[str],
    batch_size: int | None,
    **routing_fields: Column,
) -> DataFrame:
    """Serialize each row as an envelope, returning `batch_id`, the JSON `value`, `message_type` and `enqueued_time`.

    Each batch covers a range of `batch_size` IDs. This bounds its size without a count or sort, and keeps
    batches deterministic across task retries. If `batch_size` is None, envelopes have no batch ID.
    """
    record_id = F.col(f"{origin}_id")
    timestamp = F.col("timestamp")
    envelope = make_struct(
        messageId=F.concat_ws("-", F.lit(origin), record_id),
        messageType=F.coalesce("message_type", F.lit("unknown")),
        deviceId=F.col("meter_id"),
        timestamp=timestamp,
        version=F.lit(ENVELOPE_VERSION),
        telemetry=F.struct("meter_id", timestamp, "message_type", *payload),
        partitionKey=F.col("meter_id"),
        batchId=F.col("batch_id"),
        **routing_fields,
    )
    batch_start_id = record_id - F.pmod(record_id, F.lit(batch_size).cast("int"))
    return (
        df.withColumn("timestamp", format_iso_time(F.col("event_time")))
        .withColumn("batch_id", F.concat(F.lit(f"{origin}-"), batch_start_id))
        .select(
            "batch_id",
            F.to_json(envelope).alias("value"),
            "message_type",
            "enqueued_time",
        )
    )


def build_meter_envelopes(
    readings: DataFrame, alerts: DataFrame, batch_size: int | None = BATCH_SIZE
) -> DataFrame:
    """Convert batch or streaming readings and alerts to meter ingest envelopes. Null fields are omitted."""
    default_priority = F.lit("normal")
    readings = readings.withColumn("message_type", F.lit(INTERVAL_READING))
    reading_envelopes = _build_envelopes(
        readings,
        "reading",
        READING_PAYLOAD,
        batch_size,
        source=F.col("source_system"),
        priority=default_priority,
    )
    alert_envelopes = _build_envelopes(
        alerts,
        "alert",
        ALERT_PAYLOAD,
        batch_size,
        priority=F.coalesce("priority", default_priority),
        correlationId=F.col("outage_id"),
    )
    return reading_envelopes.union(alert_envelopes)


def _try_send_batch(transport: Transport, batch_id: str, envelopes: pa.Array) -> bool:
    try:
        transport(batch_id, envelopes.to_pylist())
    except Exception:
        log.exception("batch %s was not delivered", batch_id)
        return False
    return True


def _send_by_batch_id(envelopes: DataFrame, transport: Transport) -> DataFrame:
    """Group envelopes by batch ID and deduplicate them in a single shuffle, then send each batch."""

    def send_batches(batch_ids: pa.Array, batches: pa.Array) -> pa.Array:
        results = [
            _try_send_batch(transport, batch_id.as_py(), batch.values)
            for batch_id, batch in zip(batch_ids, batches)
        ]
        return pa.array(results, pa.bool_())

    batches = envelopes.groupBy("batch_id").agg(
        F.sort_array(F.collect_set("value")).alias("values")
    )
    delivered = F.arrow_udf(send_batches, "boolean").asNondeterministic()(
        "batch_id", "values"
    )
    return batches.withColumn("delivered", delivered).select(
        F.explode("values").alias("value"), "delivered"
    )


def _send_per_partition(
    envelopes: DataFrame, transport: Transport, batch_size: int, prefix: str
) -> DataFrame:
    """Send each partition's rows in batches of up to `batch_size`, without a shuffle."""

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_ids = (
            f"{prefix}-{TaskContext.get().partitionId()}-{index}"
            for index in itertools.count()
        )
        batches = (
            chunk.slice(start, batch_size)
            for chunk in chunks
            for start in range(0, len(chunk), batch_size)
        )
        for batch_id, batch in zip(batch_ids, batches):
            yield batch.append_column(
                "delivered",
                pa.repeat(
                    _try_send_batch(transport, batch_id, batch["value"]), len(batch)
                ),
            )

    messages = envelopes.select("value", "message_type")
    return messages.mapInArrow(
        send_partition, "value string, message_type string, delivered boolean"
    )


def _write_outbox(sent: DataFrame, folder: str, all_delivered: bool) -> None:
    """Write gzipped JSON lines partitioned by `delivered`.

    `partitionBy` sorts even on a constant column, so `all_delivered` writes directly to the partition directory.
    """
    options = _OUTBOX_OPTIONS | {"maxRecordsPerFile": ENVELOPES_PER_FILE}
    if all_delivered:
        sent.select("value").write.options(**options).text(f"{folder}/delivered=true")
    else:
        sent.select("value", "delivered").write.options(**options).partitionBy(
            "delivered"
        ).text(folder)


def _with_success_rate(totals: DataFrame) -> DataFrame:
    """Derive `failed` and `success_rate` from `total` and `successful`. The rate is 1.0 if there are no messages."""
    rate_expr = "coalesce(try_divide(successful, total), 1) AS success_rate"
    return totals.selectExpr("*", "total - successful AS failed", rate_expr)


def meter_message_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    transport: Transport | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all readings and alerts as batches of JSON envelopes, and return one receipt per message.

    Envelopes are written as gzipped JSON lines to the `outbox` directory, which simulates the bus. If a `transport` is
    given, executors first send each batch through it with at-least-once semantics. Failed batches are written to
    ``delivered=false`` and do not block the others. The `delivery_totals` table summarizes the run.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "publish")
    sources = tables["meter_readings"], tables["meter_alerts"]
    if transport:
        sent = _send_by_batch_id(build_meter_envelopes(*sources, batch_size), transport)
    else:
        sent = build_meter_envelopes(
            *(df.distinct() for df in sources), batch_size
        ).withColumn("delivered", F.lit(True))
    outbox = SnapshotTable(spark, f"{folder}/outbox")
    counts = {}

    def write_snapshot(path: str) -> None:
        count_conditions = {"total": F.lit(True), "successful": F.col("delivered")}
        counts.update(
            write_with_counts(
                sent,
                lambda df: _write_outbox(df, path, all_delivered=not transport),
                count_conditions,
            )
        )

    outbox.replace_with(write_snapshot, note=counts)
    totals = spark.sql(
        "SELECT bigint(:total) AS total, bigint(:successful) AS successful", counts
    )
    SnapshotTable(spark, f"{folder}/delivery_totals").replace(
        _with_success_rate(totals)
    )

    id_parts = F.split("messageId", "-", 2)
    published = spark.read.schema(_RECEIPT_FIELDS).json(outbox.current_folder())
    return published.select(
        id_parts[0].alias("origin"),
        id_parts[1].cast("long").alias("origin_id"),
        F.col("messageId").alias("message_id"),
        F.col("messageType").alias("message_type"),
        F.col("partitionKey").alias("partition_key"),
        F.col("telemetry.timestamp").cast("timestamp").alias("event_time"),
        "priority",
        F.col("correlationId").alias("correlation_id"),
        "telemetry.battery_voltage",
        F.col("batchId").alias("batch_id"),
    )


def message_relay_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    transport: Transport | None = None,
    report: Callable[[BatchReport], None] = log.info,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Relay incoming readings and alerts as envelopes, and track delivery totals by message type.

    Rows are not deduplicated; duplicates share a message ID. Executors send each batch through `transport` at least
    once, and append both delivered and failed messages to `outbox`. Totals come from those writes, and count each
    row exactly once across crashes and restarts; `report` receives them as the stream runs. Returns the running totals.
    """
    job = StreamJob(spark, data_dir, "message-relay", stream)
    outbox = CountedTable(spark, job.path("outbox"))
    message_type = F.col("message_type")
    type_filters = {name: message_type == name for name in PAYLOADS} | {
        "other": ~message_type.isin(*PAYLOADS).eqNullSafe(True)
    }
    type_filters["all"] = F.lit(True)
    count_conditions = type_filters | {
        f"{name}_delivered": cond & F.col("delivered")
        for name, cond in type_filters.items()
    }

    def relay_batch(envelopes: DataFrame, batch_id: int) -> None:
        if transport:
            sent = _send_per_partition(
                envelopes, transport, batch_size, f"relay-{batch_id}"
            )
        else:
            sent = envelopes.withColumn("delivered", F.lit(True))
        outbox.append_counted(
            batch_id,
            sent,
            partial(_write_outbox, all_delivered=not transport),
            count_conditions,
        )

    envelopes = build_meter_envelopes(
        job.source("meter_readings"), job.source("meter_alerts"), batch_size=None
    )
    with reported(spark, envelopes, outbox, report) as (observed, query_name):
        job.each_batch(observed, relay_batch, query_name)
    totals = outbox.totals()
    rows = [
        (name, totals.get(name, 0), totals.get(f"{name}_delivered", 0))
        for name in type_filters
    ]
    return _with_success_rate(
        spark.createDataFrame(rows, "message_type string, total long, successful long")
    )
