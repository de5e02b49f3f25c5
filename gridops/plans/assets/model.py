"""The meter model: readings and meter context bucketed identically, so that reports join them without a shuffle.

With tens of millions of meters the context is too large to broadcast, and every report would shuffle all readings.
The model shuffles them once, at ingestion. Bucketing by `meter_id` alone would send all readings of a hot meter to
one bucket, so the bucket key is salted with `shard`: a hot meter's readings are distributed across several shards,
and its context row is replicated to each.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridops.operators.skew import join_dimension
from gridops.plans.assets.context import PREFIXES, meter_context
from gridops.plans.assets.hierarchy import meters_with
from gridops.session import checkpoint
from gridops.sources.buckets import BucketSpec
from gridops.sources.days import DATE_PARTITION, BucketedDateTable
from gridops.sources.schemas import INT, METER_READINGS, STRING, struct
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from gridops.timeframe import TimeRange, as_utc

MIN_ROWS_PER_SHARD = 64

# Cap a shard at 1/N of the average bucket size, so that several shards hashing to one bucket cause little skew.
_SHARDS_PER_BUCKET = 8
_KEYS = ("meter_id", "shard")


class MeterModel:
    """The model stored in `folder`, which is also a data directory whose `meter_readings` table is bucketed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = Tables(spark, folder)
        self._batches = self._tables.day_table("meter_readings")
        self._context = SnapshotTable(spark, f"{folder}/bucketed_context")
        self._split_meters = SnapshotTable(
            spark, f"{folder}/split_meters", struct(meter_id=STRING, shards=INT)
        )

    def exists(self) -> bool:
        return self._context.latest() is not None

    def create(self, num_buckets: int) -> None:
        """Initialize the model with a fixed bucket count, unless it is already initialized."""
        self._batches.create(note={"buckets": num_buckets})
        if "buckets" not in self._batches.note(0):
            raise ValueError(f"{self._tables.data_dir} holds another job's readings")

    def refresh_context(self) -> None:
        """Rebuild the context from the directory's asset tables, with one row per meter and shard."""
        shard_ids = F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)
        context_df = meter_context(self._tables).withColumnRenamed(
            "mtr_meter_id", "meter_id"
        )
        sharded_df = context_df.join(
            self._split_meters.read(), "meter_id", "left"
        ).withColumn("shard", F.explode(shard_ids))
        metadata = {
            "schema": sharded_df.schema.jsonValue(),
            "split_meters": self._split_meters.latest(),
        }
        self._context.replace_with(
            lambda folder: self._buckets.write(sharded_df, folder), note=metadata
        )

    def append(self, batch_id: int, readings_df: DataFrame) -> None:
        """Idempotently append a batch (IDs start at 1), first adding any new shards it requires to the context."""
        if self._readings.has(batch_id):
            return
        required_shards_df = checkpoint(self._flooding_meters(readings_df))
        existing_shards_df = self._split_meters.read()
        comparison_df = required_shards_df.join(
            existing_shards_df.withColumnRenamed("shards", "known"), "meter_id", "left"
        )
        if not comparison_df.filter("shards > zeroifnull(known)").isEmpty():
            self._split_meters.replace(
                required_shards_df.union(existing_shards_df)
                .groupBy("meter_id")
                .agg(F.max("shards").alias("shards"))
            )
        if (self._context.note() or {}).get(
            "split_meters"
        ) != self._split_meters.latest():
            self.refresh_context()

        shard = F.pmod(
            F.xxhash64("reading_id", F.spark_partition_id()),
            F.coalesce("shards", F.lit(1)),
        ).cast(INT)
        sharded_df = readings_df.join(
            F.broadcast(required_shards_df), "meter_id", "left"
        ).select(*readings_df.columns, shard.alias("shard"))
        self._readings.append(batch_id, sharded_df)

    def compact(self, min_batches: int = 1) -> DataFrame:
        """Compact to one file per bucket and day if there are at least `min_batches` batches. Shards are preserved."""
        return self._readings.compact(min_batches=min_batches)

    def readings(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the readings in the date partitions from `start` to `end`, including their `shard`.

        Call this before `context` to guarantee that the context covers all of their shards.
        """
        return self._readings.read(
            *(time and as_utc(time).date() for time in (start, end))
        ).drop(DATE_PARTITION)

    def context(self, *columns: str) -> DataFrame:
        """Return one row per meter and `shard`, with `columns` named as in `meters_with`."""
        schema = StructType.fromJson(self._context.note()["schema"]).toNullable()
        df = self._buckets.read(
            self._tables.spark, self._context.current_folder(), schema
        )

        def resolve_column(name: str) -> str:
            return next(
                prefix + name
                for prefix in PREFIXES.values()
                if prefix + name in schema.names
            )

        return df.select(*_KEYS, *map(resolve_column, columns)).toDF(*_KEYS, *columns)

    @cached_property
    def _buckets(self) -> BucketSpec:
        return BucketSpec(_KEYS, self._batches.note(0)["buckets"])

    @cached_property
    def _readings(self) -> BucketedDateTable:
        schema = StructType([*METER_READINGS, *struct(shard=INT)])
        return BucketedDateTable(
            self._tables.spark, self._batches.path, schema, self._buckets
        )

    def _flooding_meters(self, readings_df: DataFrame) -> DataFrame:
        """Return the hot meters that need multiple `shards`: fewer than `_SHARDS_PER_BUCKET` times the bucket count."""
        counts_df = readings_df.groupBy("meter_id").count()
        rows_per_shard = counts_df.agg(F.sum("count")).scalar() / (
            _SHARDS_PER_BUCKET * self._buckets.count
        )
        num_shards = F.ceil(
            F.col("count") / F.greatest(rows_per_shard, F.lit(MIN_ROWS_PER_SHARD))
        ).cast(INT)
        return counts_df.select("meter_id", num_shards.alias("shards")).filter(
            "shards > 1"
        )


def enrich_readings(
    tables: Tables,
    *columns: str,
    period: TimeRange | datetime | None = None,
    meters: Sequence[Column] = (),
    how: str = "inner",
) -> DataFrame:
    """Join readings to `columns` of their meter and its ancestors, filtering meters by the predicates in `meters`.

    The predicates refer to `columns`, and `period` is a time range or a start time. In a meter model directory
    this is a bucketed join with one scan and no shuffle. Otherwise it falls back to `join_dimension`.
    """
    model = MeterModel(tables.spark, tables.data_dir)
    start, end = (
        (period.start, period.end) if isinstance(period, TimeRange) else (period, None)
    )
    if tables.additions or not model.exists():
        readings_df = tables.on_days("meter_readings", start, end)
        context_df = meters_with(tables, *columns)
    else:
        readings_df = model.readings(start, end)
        context_df = model.context(*columns)
    if period:
        readings_df = readings_df.filter(
            period.covers() if end else F.col("event_time") >= as_utc(start)
        )
    filtered_context_df = reduce(DataFrame.where, meters, context_df)
    if "shard" in readings_df.columns:
        return readings_df.join(filtered_context_df, list(_KEYS), how).drop("shard")
    return join_dimension(
        readings_df, filtered_context_df, "meter_id", spread_by="event_time", how=how
    )
