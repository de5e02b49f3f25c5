"""Resampling of irregular events into regular time series, and exploding of series back into rows.

Events are first aggregated per key and bin, which shrinks hot keys before any shuffle. Only then
are a key's bins collected into one row, whose size is bounded by the time range and step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridops.functions.common import make_struct, sort_prefix_hash
from gridops.functions.timestamps import BIN_ORIGIN, bin_index, bin_time
from gridops.timeframe import MICROSECOND, TimeRange


@dataclass(frozen=True)
class Axis:
    """A time axis of the `step`-sized bins that overlap a time range, clock-aligned unless another `origin` is given.

    If `common` is set, every series spans all bins; otherwise each runs from its own first value to its last.
    """

    time_range: TimeRange
    step: timedelta
    common: bool = False
    origin: datetime = BIN_ORIGIN

    @classmethod
    def up_to(cls, now: datetime, span: timedelta, step: timedelta) -> "Axis":
        return cls(TimeRange.last(span, now), step)

    @classmethod
    def common_before(cls, now: datetime, span: timedelta, step: timedelta) -> "Axis":
        return cls(TimeRange.last(span, now, include_end=False), step, common=True)

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError("the step must be positive")

    @property
    def ends(self) -> tuple[Column, Column]:
        """The first and last bin index shared by all series, or nulls if the axis is not `common`."""
        if not self.common:
            return F.lit(None).cast("long"), F.lit(None).cast("long")
        start = self.time_range.start
        end = self.time_range.end
        inclusive_end = end if self.time_range.include_end else end - MICROSECOND
        return bin_index(start, self.step, self.origin), bin_index(
            inclusive_end, self.step, self.origin
        )


def aggregate_by_bin(
    events: DataFrame, keys: Sequence[str], axis: Axis, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute the named `aggregates` per key and non-empty `bin` of the axis."""
    return (
        events.filter(axis.time_range.covers())
        .groupBy(*keys, bin_index("event_time", axis.step, axis.origin).alias("bin"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )


def collect_bins(bins: DataFrame, key: str) -> DataFrame:
    """Collect each key's rows into a single row with the array column `bins`."""
    value_columns = [name for name in bins.columns if name != key]
    return (
        bins.repartition(key)
        .groupBy(sort_prefix_hash(key), key)
        .agg(F.collect_list(F.struct(value_columns)).alias("bins"))
    )


def bins_to_points(values: Column, first_bin: Column, last_bin: Column) -> Column:
    """Pack one measure of the `collect_bins` output into the struct that the series functions expect."""
    return make_struct(
        bins=F.col("bins.bin"), values=values, first_bin=first_bin, last_bin=last_bin
    )


def points_by_metric(
    bins: DataFrame, key: str, metrics: Sequence[str], axis: Axis
) -> DataFrame:
    """Return one row of `points` per key and `metric`, skipping series whose values are all null."""
    metric_values = F.arrays_zip(
        F.lit(list(metrics)), F.array(*(f"bins.{name}" for name in metrics))
    )
    return (
        collect_bins(bins, key)
        .select(key, "bins", F.inline(metric_values).alias("metric", "values"))
        .filter(F.array_max("values").isNotNull())
        .select(
            key, "metric", bins_to_points(F.col("values"), *axis.ends).alias("points")
        )
    )


def explode_series(
    df: DataFrame, array_columns: Sequence[str], step: timedelta
) -> DataFrame:
    """Explode the equal-length `array_columns` into one row per bin.

    Each series starts at the index in its `first_bin` column, which is replaced by a `bin_start` timestamp.
    """
    passthrough_columns = [
        name for name in df.columns if name not in (*array_columns, "first_bin")
    ]
    offset = F.col("offset")
    return df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size(array_columns[0]) - 1))
    ).select(
        *passthrough_columns,
        bin_time(F.col("first_bin") + offset, step).alias("bin_start"),
        *(F.col(name)[offset].alias(name) for name in array_columns),
    )


def with_empty_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with null measures for every missing `bin` between a key's first and last bin."""
    next_bin = F.lead("bin").over(
        Window.partitionBy(sort_prefix_hash(*keys), *keys).orderBy("bin")
    )
    measures = [name for name in bins.columns if name not in (*keys, "bin")]
    return (
        bins.withColumn("until", F.coalesce(next_bin - 1, "bin"))
        .withColumn("position", F.explode(F.sequence("bin", "until")))
        .select(
            *keys,
            F.col("position").alias("bin"),
            *(
                F.when(F.col("position") == F.col("bin"), F.col(name)).alias(name)
                for name in measures
            ),
        )
    )
