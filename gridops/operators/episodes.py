"""Detection of episodes: time intervals in which a key's value stays above a threshold.

The operators take samples: rows with the key, `event_time`, a non-null `value` and a `sequence` number.
Samples with the same key and time are deduplicated by keeping the highest sequence number.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridops.functions.common import sort_prefix_hash
from gridops.functions.timestamps import bin_index, shift_time
from gridops.operators.skew import fits_broadcast, with_time_slice
from gridops.session import checkpoint
from gridops.timeframe import MINUTE

_SEARCH_BUCKET = 10 * MINUTE


def threshold_episodes(
    samples: DataFrame, key: str, threshold: float, few: bool = False
) -> DataFrame:
    """Return one row per maximal run of consecutive samples above `threshold`.

    Columns: the key, `episode_start`, `episode_end`, `sample_count`, `peak`, `previous_value` (of the
    sample before the episode) and `cleared_time` (of the sample after it).

    Runs are detected within time slices, in parallel. Only the first and last run of each slice are then
    grouped by key and merged, so no task ever sorts all samples of a hot key. Keys that never exceed
    the threshold are filtered out first, provided that the remaining keys can be broadcast. The samples
    are read twice. Set `few` for small inputs to skip this filter, which would cost more than it saves.
    """
    runs = _runs_within_slices(
        samples if few else _drop_keys_below_threshold(samples, key, threshold),
        key,
        threshold,
    )
    is_interior = (
        F.col("previous_value").isNotNull() & F.col("cleared_time").isNotNull()
    )
    is_above = F.col("peak") > threshold
    time_window = Window.partitionBy(key, "lane").orderBy("episode_start")
    starts_episode = ~(F.col("previous_value") > threshold).eqNullSafe(True)
    return (
        runs.filter(is_above | ~is_interior)
        .withColumn("lane", F.when(is_interior, F.col("time_slice")))
        .withColumns(
            {
                "previous_value": F.coalesce(
                    "previous_value", F.lag("last_value").over(time_window)
                ),
                "cleared_time": F.coalesce(
                    "cleared_time", F.lead("episode_start").over(time_window)
                ),
            }
        )
        .withColumn("episode", F.count_if(starts_episode).over(time_window))
        .filter(is_above)
        .groupBy(key, "lane", "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("sample_count").alias("sample_count"),
            F.max("peak").alias("peak"),
            F.min_by("previous_value", "episode_start").alias("previous_value"),
            F.max_by("cleared_time", "episode_start").alias("cleared_time"),
        )
        .drop("lane", "episode")
    )


def _drop_keys_below_threshold(
    samples: DataFrame, key: str, threshold: float
) -> DataFrame:
    keys_above_threshold = checkpoint(
        samples.filter(F.col("value") > threshold).select(key).distinct()
    )
    if fits_broadcast(keys_above_threshold):
        samples = samples.join(F.broadcast(keys_above_threshold), key, "left_semi")
    return checkpoint(samples)


def _runs_within_slices(samples: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return each slice's runs above the threshold, plus its first and last sample if they are not above it."""
    slice_keys = ["slice_hash", key, "time_slice"]
    time_window = Window.partitionBy(slice_keys).orderBy("event_time")
    is_above = F.col("value") > threshold
    was_above = F.col("previous_value") > threshold
    return (
        with_time_slice(samples, key)
        .groupBy(key, "time_slice", "event_time")
        .agg(F.max_by("value", "sequence").alias("value"))
        .withColumn("slice_hash", sort_prefix_hash(key, "time_slice"))
        .withColumns(
            {
                "previous_value": F.lag("value").over(time_window),
                "next_time": F.lead("event_time").over(time_window),
            }
        )
        .filter(is_above | F.isnull("previous_value") | F.isnull("next_time"))
        .withColumn("run", F.count_if(~(is_above & was_above)).over(time_window))
        .groupBy(*slice_keys, "run")
        .agg(
            F.min("event_time").alias("episode_start"),
            F.max("event_time").alias("episode_end"),
            F.count("*").alias("sample_count"),
            F.max("value").alias("peak"),
            F.max_by("value", "event_time").alias("last_value"),
            F.min_by("previous_value", "event_time").alias("previous_value"),
            F.max_by("next_time", "event_time").alias("cleared_time"),
        )
    )


def sustained_alerts(
    samples: DataFrame, episodes: DataFrame, key: str, duration: timedelta
) -> DataFrame:
    """Return one row per episode lasting at least `duration`: the key, `episode_start`, `alert_time` and `value`.

    The alert is the episode's first sample at least `duration` after its start. Only the samples above the
    threshold are needed. They are joined to episodes on key and time bucket, which limits comparisons per sample.
    """
    earliest_alert_time = shift_time("episode_start", duration)
    time_buckets = F.sequence(
        bin_index(earliest_alert_time, _SEARCH_BUCKET),
        bin_index("episode_end", _SEARCH_BUCKET),
    )
    sustained_episodes = episodes.filter(
        F.col("episode_end") >= earliest_alert_time
    ).select(key, "episode_start", "episode_end", F.explode(time_buckets).alias("slot"))
    return (
        samples.withColumn("slot", bin_index("event_time", _SEARCH_BUCKET))
        .join(sustained_episodes, [key, "slot"])
        .filter(F.col("event_time").between(earliest_alert_time, F.col("episode_end")))
        .groupBy(key, "episode_start")
        .agg(
            F.min("event_time").alias("alert_time"),
            F.min_by("value", F.struct("event_time", F.bitwise_not("sequence"))).alias(
                "value"
            ),
        )
    )
