"""Mergeable multi-resolution time rollups, and selection of the fewest summaries needed to cover a time range.

A summary row has a key, the `event_time` at which its bin starts, and `count_`, `sum_`, `min_` and `max_` columns
for each measure. The min and max of a single value are stored as null, so a single-event summary is no larger on
disk than the event.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridops.functions.common import validate_selection
from gridops.functions.timestamps import BIN_ORIGIN, bin_start
from gridops.session import cached
from gridops.timeframe import MICROSECOND, TimeRange

# Small enough for a task to aggregate and sort its events in memory.
EVENTS_PER_TASK = 160_000

# Aggregates that can be derived from a summary. Distinct counts are unsupported because they are not additive.
AGGREGATE_SQL = {
    "count": "nullif(count_{0}, 0)",
    "sum": "sum_{0}",
    "avg": "try_divide(sum_{0}, count_{0})",
    "min": "coalesce(min_{0}, sum_{0})",
    "max": "coalesce(max_{0}, sum_{0})",
}

_MIN_EVENTS_PER_TASK = 20_000
_INITIAL_STATE_SQL = {
    "count": "bigint({0} IS NOT NULL)",
    "sum": "{0}",
    "min": "double(NULL)",
    "max": "double(NULL)",
}
_MERGE_STATE_SQL = {
    "count": "sum(count_{0})",
    "sum": "sum(sum_{0})",
    **{
        stat: f"if(sum(count_{{0}}) > 1, {stat}({AGGREGATE_SQL[stat]}), NULL)"
        for stat in ("min", "max")
    },
}


@dataclass(frozen=True)
class PartitionedEvents:
    """Events partitioned by `key` and time bucket (`stretch`) in a single shuffle, for aggregation at every level.

    Summaries are much wider than events and, at short steps, almost as numerous, so they are computed within the
    existing partitions of `rows`. Only oversized buckets are salted (`is_split`), and their few partial summaries
    are merged afterwards.
    """

    rows: DataFrame
    key: str
    is_split: bool

    def summaries(self, measures: Sequence[str], step: timedelta) -> DataFrame:
        """Return one summary per key and `step` bin. `step` must evenly divide the bucket duration."""
        initial_states = self.rows.selectExpr(
            "stretch",
            "piece",
            self.key,
            "event_time",
            *_measure_exprs(measures, _INITIAL_STATE_SQL),
        )
        partials = merged(
            initial_states, self.key, measures, step, within=["stretch", "piece"]
        ).drop("stretch")
        unsalted = partials.filter(F.isnull("piece")).drop("piece")
        salted = partials.filter(F.isnotnull("piece"))
        return (
            unsalted.union(merged(salted, self.key, measures, step))
            if self.is_split
            else unsalted
        )


@contextmanager
def dealt(
    events: DataFrame, key: str, stretch: timedelta
) -> Iterator[PartitionedEvents]:
    """Range-partition `events` by time bucket and key, sized by row count, and cache them until the context exits."""
    bucketed = events.withColumn("stretch", bin_start("event_time", stretch))
    group_hash = F.xxhash64(key, "stretch")
    hot_group_hash = F.when(F.col("count") > EVENTS_PER_TASK // 2, F.col("group"))
    group_sizes = bucketed.groupBy(group_hash.alias("group")).count()
    event_count, hot_groups = group_sizes.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.collect_list(hot_group_hash)
    ).first()
    cores = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(event_count / EVENTS_PER_TASK),
        min(cores, event_count // _MIN_EVENTS_PER_TASK + 1),
    )
    salt = F.when(
        group_hash.isin(hot_groups),
        F.pmod(F.xxhash64("event_time", F.spark_partition_id()), F.lit(num_partitions)),
    )
    # Spark reuses a cache's partitioning only if no partition column is constant and the cache is materialised.
    partition_columns = ["stretch", key, "piece"] if hot_groups else ["stretch", key]
    with cached(
        bucketed.withColumn("piece", salt).repartitionByRange(
            num_partitions, *partition_columns
        )
    ) as partitioned:
        partitioned.count()
        yield PartitionedEvents(partitioned, key, is_split=bool(hot_groups))


def summary_schema(key: str, measures: Sequence[str]) -> StructType:
    fields = (
        f"{stat}_{name} {'long' if stat == 'count' else 'double'}"
        for name in measures
        for stat in _MERGE_STATE_SQL
    )
    return StructType.fromDDL(
        f"{key} string, event_time timestamp, {', '.join(fields)}"
    )


def to_summaries(events: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Convert each event to a single-event summary."""
    return events.selectExpr(
        key, "event_time", *_measure_exprs(measures, _INITIAL_STATE_SQL)
    )


def merged(
    summaries: DataFrame,
    key: str,
    measures: Sequence[str],
    step: timedelta,
    within: Sequence[str] = (),
) -> DataFrame:
    """Merge summaries per key, `step` bin and any `within` columns. Input summaries must not cross bin boundaries."""
    grouped = summaries.groupBy(
        *within, key, bin_start("event_time", step).alias("event_time")
    )
    return grouped.agg(*map(F.expr, _measure_exprs(measures, _MERGE_STATE_SQL)))


def figure(name: str, measure: str) -> Column:
    """Return the aggregate `name` from `AGGREGATE_SQL` for a summary's `measure`, or null if it had no values."""
    validate_selection(name, AGGREGATE_SQL, "aggregation")
    return F.expr(AGGREGATE_SQL[name].format(measure))


def split_range_by_level(
    time_range: TimeRange, step: timedelta, levels: Sequence[timedelta]
) -> dict[timedelta | None, list[TimeRange]]:
    """Split a time range into half-open subranges, each made of whole bins of one of the rollup `levels`.

    Every level must evenly divide the coarser ones. The coarsest level that divides `step` and fits in the range is
    used first, so each level gets at most two subranges. Any remainder is keyed by None and needs the raw events.
    """
    end = time_range.end + MICROSECOND if time_range.include_end else time_range.end
    uncovered, ranges_by_level = [(time_range.start, end)], {}
    for level in sorted((level for level in levels if not step % level), reverse=True):
        remainders = []
        for start, end in uncovered:
            aligned_start = start + (BIN_ORIGIN - start) % level
            aligned_end = end - (end - BIN_ORIGIN) % level
            if aligned_start < aligned_end:
                ranges_by_level.setdefault(level, []).append(
                    (aligned_start, aligned_end)
                )
            remainders += (
                [(start, aligned_start), (aligned_end, end)]
                if aligned_start < aligned_end
                else [(start, end)]
            )
        uncovered = remainders
    if uncovered := [(start, end) for start, end in uncovered if start < end]:
        ranges_by_level[None] = uncovered
    return {
        level: [TimeRange(*bounds, include_end=False) for bounds in ranges]
        for level, ranges in ranges_by_level.items()
    }


def _measure_exprs(measures: Sequence[str], parts: dict[str, str]) -> list[str]:
    return [
        f"{template.format(name)} AS {stat}_{name}"
        for name in measures
        for stat, template in parts.items()
    ]
