"""Deduplication, ranking and as-of joins that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridops.functions.common import Selection, as_list, sort_prefix_hash
from gridops.operators.skew import join_dimension, with_time_slice
from gridops.session import checkpoint


def latest_per_key(
    df: DataFrame, key: Selection, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_by` values.

    Spark also applies the window limit before the shuffle, so each task emits a single row per key.
    """
    keys = as_list(key)
    latest_first_window = Window.partitionBy(sort_prefix_hash(*keys), *keys).orderBy(
        *map(F.desc, order_by)
    )
    return (
        df.withColumn("recency", F.row_number().over(latest_first_window))
        .filter("recency = 1")
        .drop("recency")
    )


def with_rank(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank by the total ordering `order_by`, globally or `within` groups too large for a window.

    Rows are range-partitioned, sorted and numbered per partition; only the partition sizes need a cumulative sum.
    """
    position_columns = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    numbered = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {"group": F.struct(F.lit(0), *within), **position_columns}
        )
    )
    partition_stats = numbered.groupBy("group", "part").agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy("group").orderBy("part")
    ) - F.col("size")
    offsets = partition_stats.select(
        "group", "part", (rows_before - F.col("first") + 1).alias("shift")
    )
    rank = F.col("position") + F.col("shift")
    return numbered.join(offsets, ["group", "part"]).select(
        *df.columns, rank.alias(name)
    )


def with_next_time(probes: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Forward as-of join: add `next_time` to each probe row, the time of its key's first event strictly after it.

    Both sides have `key` and `event_time`. They are unioned and sorted within time slices rather than joined pairwise.
    A probe with no later event in its own slice falls back to the first event of the later slices.
    """
    probes = checkpoint(probes)
    relevant_events = join_dimension(
        events.select(key, "event_time"),
        probes.select(key).distinct(),
        key,
        "event_time",
        "inner",
    )
    timeline = relevant_events.withColumn("answer", F.col("event_time")).unionByName(
        probes, allowMissingColumns=True
    )
    timeline = with_time_slice(checkpoint(timeline), key)

    def next_event_time(descending_window: WindowSpec) -> Column:
        return F.min("answer").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_window = Window.partitionBy(
        sort_prefix_hash(key, "time_slice"), key, "time_slice"
    ).orderBy(F.desc("event_time"), F.asc_nulls_first("answer"))
    cross_slice_window = Window.partitionBy(key).orderBy(F.desc("time_slice"))
    slices = (
        timeline.groupBy(key, "time_slice")
        .agg(F.min("answer").alias("answer"))
        .select(
            key,
            "time_slice",
            next_event_time(cross_slice_window).alias("in_later_slice"),
        )
    )
    return (
        timeline.withColumn("in_own_slice", next_event_time(slice_window))
        .filter(F.col("answer").isNull())
        .join(slices, [key, "time_slice"])
        .select(
            *probes.columns,
            F.coalesce("in_own_slice", "in_later_slice").alias("next_time")
        )
    )
