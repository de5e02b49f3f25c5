"""Deduplicate bus messages, regardless of how often or how late they are redelivered.

Two streaming queries share the work. The first splits the bus into steps by arrival time and passes each step's ids
to the second, which keeps every id in state and returns the new ones. The cost of a step therefore depends on its
size, not on the history. Message bodies are never kept in state, and are shuffled only if there are many duplicates.
"""

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridops.functions.common import evaluate_once
from gridops.functions.lenient_json import parse_object
from gridops.operators.skew import broadcast_if_small
from gridops.session import cached
from gridops.sources.filesystem import numeric_globs_from
from gridops.sources.schemas import LONG, STRING, TIMESTAMP, struct
from gridops.sources.sinks import SnapshotTable
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.steps import SteppedJob
from gridops.timeframe import SECOND

# The message body field that holds the message id, by topic.
MESSAGE_ID_FIELDS = {"meter": "messageId", "vehicle": "EventID"}

_DELIVERY_FIELDS = dict(
    topic=STRING, message_id=STRING, bus_offset=LONG, enqueued_time=TIMESTAMP
)
_FIRST_DELIVERIES_SCHEMA = struct(**_DELIVERY_FIELDS, partition_key=STRING, body=STRING)


def _extract_message_ids(messages: DataFrame) -> DataFrame:
    id_exprs = [
        F.when(
            F.col("topic") == topic,
            parse_object("body", struct(**{field: STRING}))[field],
        )
        for topic, field in MESSAGE_ID_FIELDS.items()
    ]
    return messages.withColumn(
        "message_id", evaluate_once(F.coalesce(*id_exprs))
    ).filter(F.col("message_id") != "")


def _get_first_offsets(deliveries: DataFrame, tolerate_disorder: bool) -> DataFrame:
    """Emit the `bus_offset` of each id's first delivery, in the step where the id first appears.

    Streaming `dropDuplicates` would keep an arbitrary duplicate and shuffle all duplicates to one task. An
    aggregation combines them map-side instead: an id is new if its first and last steps are equal. Unless
    `tolerate_disorder` is set, the query fails if a later step contains an earlier delivery than the one emitted.
    """
    is_out_of_order = (F.col("first.step") > F.col("first_step")) & (
        not tolerate_disorder
    )
    error_message = F.format_string(
        "message %s came out of order; resume with set_aside_disorder to go on",
        "message_id",
    )
    return (
        deliveries.groupBy("message_id", "topic")
        .agg(
            F.min(F.struct("enqueued_time", "bus_offset", "step")).alias("first"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
        .filter(
            F.when(is_out_of_order, F.raise_error(error_message)).otherwise(
                F.col("first_step") == F.col("last_step")
            )
        )
        .select("first.bus_offset")
    )


class _SeenIdsQuery:
    """Stateful query that tracks seen ids. It reads requests from one table and writes responses to another."""

    def __init__(self, job: SteppedJob) -> None:
        self._job = StreamJob(
            job.spark,
            job.tables.data_dir,
            "message-ids",
            StreamOptions(job.folder, SECOND / 10),
        )
        self._tolerate_disorder = job.options.set_aside_disorder
        self._asked, self._answered = (
            SnapshotTable(
                job.spark,
                job.path(f"steps/{name}"),
                struct(**fields),
                retention=timedelta(0),
            )
            for name, fields in (
                ("deliveries", _DELIVERY_FIELDS | {"step": LONG}),
                ("first_offsets", {"bus_offset": LONG}),
            )
        )

    def running(self) -> AbstractContextManager[StreamingQuery]:
        pending_glob = self._asked.folder(
            f"{{{','.join(numeric_globs_from(self._asked.latest() or 0))}}}"
        )
        deliveries = self._job.spark.readStream.schema(self._asked.schema).parquet(
            pending_glob, recursiveFileLookup=True
        )
        return self._job.running(
            _get_first_offsets(deliveries, self._tolerate_disorder),
            self._answer,
            mode="update",
        )

    def repeats(
        self, query: StreamingQuery, messages: DataFrame, step: int
    ) -> DataFrame:
        """Return the `bus_offset` of each duplicate delivery in a step's `messages`."""
        self._asked.replace(
            messages.select(*_DELIVERY_FIELDS, F.lit(step).cast(LONG).alias("step")),
            step,
        )
        while True:
            query.processAllAvailable()
            if self._answered.has(step):
                return (
                    self._asked.read()
                    .select("bus_offset")
                    .join(self._answered.read(), "bus_offset", "left_anti")
                )
            if not query.isActive:
                raise RuntimeError("the query that remembers the ids was stopped")

    def _answer(self, offsets: DataFrame, step: int) -> None:
        if self._answered.has(step):
            # A replayed batch must still be executed, because Spark only commits state for batches that run.
            offsets.write.format("noop").mode("append").save()
        self._answered.replace(offsets, step)


def message_dedup_stream(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append the first delivery of each meter and truck message, with its body, to `first_deliveries`.

    Spark's state store keeps the ids indefinitely, but not the bodies. Messages without an id are dropped. A backlog
    may be stored in any order, and is processed in steps of `files_per_batch`. Returns the table without `body`.
    """
    job = SteppedJob(spark, data_dir, "message-dedup", stream)
    seen_ids = _SeenIdsQuery(job)
    output_table = job.output("first_deliveries", _FIRST_DELIVERIES_SCHEMA)

    def deduplicate_step(batch_df: DataFrame, step: int, _: int) -> None:
        if output_table.has(step):
            return
        batch_df = (
            batch_df if stream.interval else job.tables.spread("bus_messages", batch_df)
        )
        with cached(_extract_message_ids(batch_df)) as messages:
            duplicates = broadcast_if_small(seen_ids.repeats(query, messages, step))
            output_table.append(
                step,
                messages.join(duplicates, "bus_offset", "left_anti").select(
                    _FIRST_DELIVERIES_SCHEMA.names
                ),
            )

    with seen_ids.running() as query:
        job.each_step(
            job.source("bus_messages").filter(F.col("topic").isin(*MESSAGE_ID_FIELDS)),
            deduplicate_step,
        )
    return output_table.rows().drop("body")
