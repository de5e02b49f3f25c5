"""Cluster meters by their daily load shape."""

import math
from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import array_mean, array_sum, let
from gridops.functions.timestamps import utc_wall_time
from gridops.session import checkpoint, run_concurrently, resolve_output_dir
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from gridops.timeframe import DAY, DEFAULT_NOW, HOUR, TimeRange

HOURS_PER_DAY = 24

_SEEDS = (1, 2, 3)
_SHAPES_PER_PARTITION = 20_000


def load_shapes(readings: DataFrame) -> DataFrame:
    """Return each meter's average power per hour of the day, normalised to a mean absolute value of 1.

    Meters with a missing hour or zero power throughout are excluded.
    """
    power = F.col("active_power_kw")
    hourly_averages = F.col("averages")
    mean_abs_power = array_mean(F.transform(hourly_averages, lambda x: F.abs(x)))
    return (
        readings.filter(power.isNotNull())
        .groupBy("meter_id", F.hour(utc_wall_time(F.col("event_time"))).alias("hour"))
        .agg(F.avg(power).alias("power"))
        .groupBy("meter_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "power")))["power"].alias(
                "averages"
            )
        )
        .filter((F.size(hourly_averages) == HOURS_PER_DAY) & (mean_abs_power > 0))
        .withColumn(
            "load_shape",
            let(
                mean_abs_power,
                lambda scale: F.transform(hourly_averages, lambda x: x / scale),
            ),
        )
        .drop("averages")
    )


def _assign_clusters(shapes_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign a `cluster_id` using the lowest-cost model from several seeded k-means runs.

    K-means initialisation depends on row position within partitions, so rows are first partitioned and
    sorted deterministically. The same input then gives the same assignments on any Spark cluster.
    """
    row_count, has_distinct_shapes = shapes_df.agg(
        F.count("*"), F.min("load_shape") != F.max("load_shape")
    ).first()
    if not has_distinct_shapes:
        return shapes_df.withColumn("cluster_id", F.lit(0))
    features_df = checkpoint(
        shapes_df.repartition(math.ceil(row_count / _SHAPES_PER_PARTITION), "meter_id")
        .sortWithinPartitions("meter_id")
        .withColumn("features", array_to_vector("load_shape"))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        shapes_df.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        model for model in models if math.isclose(model.summary.trainingCost, min_cost)
    )
    return best_model.transform(features_df).drop("features")


def load_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    end: datetime = DEFAULT_NOW - 2 * HOUR,
    span: timedelta = 2 * DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster meters by daily load shape and return each meter's Euclidean distance from its centroid.

    Each cluster's centroid and meter count are written to the `load_patterns` table.
    """
    readings = Tables(spark, data_dir).during(
        "meter_readings", TimeRange.last(span, end, include_end=False)
    )
    shapes_df = checkpoint(load_shapes(readings))
    clustered_df = _assign_clusters(shapes_df, clusters)

    mean_shape = F.array(
        *(F.avg(F.col("load_shape")[hour]) for hour in range(HOURS_PER_DAY))
    )
    patterns_table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'load-shapes')}/load_patterns"
    )
    patterns_table.replace(
        clustered_df.groupBy("cluster_id").agg(
            mean_shape.alias("mean_shape"), F.count("*").alias("meter_count")
        )
    )

    squared_diffs = F.zip_with(
        "load_shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    return clustered_df.join(F.broadcast(patterns_table.read()), "cluster_id").select(
        "meter_id",
        "load_shape",
        "cluster_id",
        F.sqrt(array_sum(squared_diffs)).alias("distance"),
    )
