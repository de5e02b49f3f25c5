"""Temporal (SCD Type 2) tables, where each row is valid from `valid_from` (inclusive) to `valid_to` (exclusive).

A null bound is open-ended, and the periods of a key never overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridops.functions.common import sort_prefix_hash
from gridops.operators.skew import join_dimension

VALIDITY_COLUMNS = ("valid_from", "valid_to")


def valid_at(time: Column) -> Column:
    return ~((time < F.col("valid_from")) | (time >= F.col("valid_to"))).eqNullSafe(
        True
    )


def build_validity_periods(
    changes: DataFrame, key: str, columns: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Build the periods in which each key existed with unchanged `columns`, from an unordered log of `changes`.

    A change takes effect at its `valid_from`, or has always applied if that is null. It is a partial update: null values
    in `columns` and `is_present` are forward-filled. The `ties` columns order changes with the same timestamp.
    """
    running_window = _validity_window(key, *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_columns = (
        F.last(name, ignorenulls=True).over(running_window).alias(name)
        for name in (*columns, "is_present")
    )
    next_change = (
        F.lead(F.struct("valid_from"))
        .over(_validity_window(key, *ties))
        .alias("following")
    )
    is_last_at_timestamp = F.isnull("following") | ~F.col(
        "following.valid_from"
    ).eqNullSafe(F.col("valid_from"))
    states = changes.select(key, *filled_columns, "valid_from", next_change).filter(
        is_last_at_timestamp & F.col("is_present")
    )
    return coalesce_periods(
        states.select(
            key, *columns, "valid_from", F.col("following.valid_from").alias("valid_to")
        ),
        key,
    )


def coalesce_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge each key's contiguous periods that have identical values."""
    columns = periods.drop(key, *VALIDITY_COLUMNS).columns
    window = _validity_window(key)
    is_unchanged = F.lag(F.struct(columns)).over(window) == F.struct(columns)
    previous_end = F.lag("valid_to").over(window)
    last_end = F.last("valid_to").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    extends_previous = (
        is_unchanged & (previous_end == F.col("valid_from"))
    ).eqNullSafe(True)
    run_starts = periods.withColumns(
        {"begins": ~extends_previous, "end_before": previous_end, "last_end": last_end}
    ).filter("begins")
    run_end = F.coalesce(F.lead("end_before").over(window), "last_end")
    return run_starts.withColumn("valid_to", run_end).select(periods.columns)


def fill_period_gaps(periods: DataFrame, key: str) -> DataFrame:
    """Fill the gaps before, between and after each key's periods with null-valued rows, so that they cover all time."""
    columns = periods.drop(key, *VALIDITY_COLUMNS).columns
    window = _validity_window(key)
    boundary_columns = {
        "end_before": F.lag("valid_to").over(window),
        "is_last": F.isnull(F.lead("valid_from").over(window)),
    }
    intervals_sql = """inline(array_compact(array(
        (valid_from AS since, valid_to AS until, true AS is_known),
        if(end_before <=> valid_from, NULL, (end_before AS since, valid_from AS until, false AS is_known)),
        if(is_last AND valid_to IS NOT NULL, (valid_to AS since, timestamp(NULL) AS until, false AS is_known), NULL)
    )))"""
    return (
        periods.withColumns(boundary_columns)
        .selectExpr(key, *columns, intervals_sql)
        .select(
            key,
            *(F.when(F.col("is_known"), F.col(name)) for name in columns),
            "since",
            "until"
        )
        .toDF(key, *columns, *VALIDITY_COLUMNS)
    )


def join_parent_periods(
    children: DataFrame, parents: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Run a temporal left join on `join_key`, splitting each child's period wherever its parent changes.

    The parent's columns are null while no parent exists. Skew from parents with many children is handled.
    """
    parent_timeline = fill_period_gaps(parents, join_key).withColumnsRenamed(
        {"valid_from": "parent_from", "valid_to": "parent_to"}
    )
    overlap = {
        "valid_from": F.greatest("valid_from", "parent_from"),
        "valid_to": F.least("valid_to", "parent_to"),
    }
    joined = join_dimension(children, parent_timeline, join_key, spread_by).withColumns(
        overlap
    )
    return joined.filter("(valid_from < valid_to) IS NOT FALSE").drop(
        "parent_from", "parent_to"
    )


def join_as_of_event_time(events: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Enrich each event with its key's values as of `event_time`, or nulls if there are none. Key skew is handled."""
    joined = join_dimension(
        events, fill_period_gaps(periods, key), key, spread_by="event_time"
    )
    return joined.filter(valid_at(F.col("event_time"))).drop(*VALIDITY_COLUMNS)


def _validity_window(key: str, *ties: str) -> WindowSpec:
    return Window.partitionBy(sort_prefix_hash(key), key).orderBy("valid_from", *ties)
