"""Tag selection and metadata. A tag identifies one metric of one meter and is named ``<meter>-<metric>``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import (
    Selection,
    aggregate,
    as_list,
    validate_selection,
    is_selected,
    make_struct,
)
from gridops.operators.series import Axis, aggregate_by_bin, points_by_metric
from gridops.plans.assets.hierarchy import meters_with
from gridops.session import resolve_output_dir
from gridops.sources.schemas import METRICS
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables


def tag_name(metric: Column | str = "metric") -> Column:
    return F.concat("meter_id", F.lit("-"), metric)


@dataclass(frozen=True)
class TagSelection:
    """A selection of either explicit `tags` or the `metrics` of all meters.

    Spark cannot push a filter on tag names below the unpivot, so the names are parsed here and
    the scan reads only the required meters and metric columns.
    """

    tags: Selection | None = None
    default_metrics: Selection = METRICS

    @property
    def metrics(self) -> Sequence[str]:
        metric_names = (
            self.default_metrics
            if self.tags is None
            else [tag.rpartition("-")[2] for tag in as_list(self.tags)]
        )
        return validate_selection(metric_names, METRICS, "metric")

    def has_meter(self) -> Column:
        """Return a predicate matching rows whose `meter_id` belongs to a selected tag."""
        meter_ids = (
            None
            if self.tags is None
            else [tag.rpartition("-")[0] for tag in as_list(self.tags)]
        )
        return is_selected("meter_id", meter_ids)

    def readings(self, tables: Tables, axis: Axis | None = None) -> DataFrame:
        """Return the selected meters' readings, limited to the time range of `axis` if given."""
        df = (
            tables["meter_readings"]
            if axis is None
            else tables.during("meter_readings", axis.time_range)
        )
        return df.filter(self.has_meter())

    def tagged(self, df: DataFrame) -> DataFrame:
        """Add a `tag` column derived from `meter_id` and `metric`, and filter to the selected tags."""
        return df.withColumn("tag", tag_name()).filter(is_selected("tag", self.tags))

    def values(self, readings: DataFrame) -> DataFrame:
        """Unpivot `readings` to one row per reading and selected tag, dropping rows with a null `tag_value`."""
        metric_structs = F.array(
            *(
                make_struct(metric=F.lit(name), tag_value=F.col(name))
                for name in self.metrics
            )
        )
        unpivoted = readings.select("meter_id", "event_time", F.inline(metric_structs))
        return self.tagged(unpivoted.filter(F.col("tag_value").isNotNull()))

    def points(self, tables: Tables, axis: Axis, aggregation: str = "avg") -> DataFrame:
        """Return one row per selected tag with data on `axis`. Its `points` hold one aggregate per non-empty bin."""
        aggregates = {
            name: aggregate(aggregation, F.col(name)) for name in self.metrics
        }
        bins = aggregate_by_bin(
            self.readings(tables, axis), ["meter_id"], axis, aggregates
        )
        return self.tagged(points_by_metric(bins, "meter_id", self.metrics, axis))


def tag_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = METRICS,
) -> DataFrame:
    """Return the readings in long format, one row per tag and value, for tag-based charting tools."""
    selection = TagSelection(tags, metrics)
    return selection.values(selection.readings(Tables(spark, data_dir))).select(
        "tag", "event_time", "tag_value"
    )


def tag_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tag that has ever had a value, with its meter and metric. Unregistered meters are included."""
    reported_metrics = F.array_compact(
        F.array(*(F.when(F.count(name) > 0, name) for name in METRICS))
    )
    return (
        Tables(spark, data_dir)["meter_readings"]
        .groupBy("meter_id")
        .agg(reported_metrics.alias("metrics"))
        .select("meter_id", F.explode("metrics").alias("metric"))
        .select(tag_name().alias("tag"), F.col("meter_id").alias("meter"), "metric")
    )


def tagged_assets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the `tag_metadata` table and return the registered meters that have tags, with their asset hierarchy."""
    table = OverwriteTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'tags')}/tag_metadata"
    )
    table.replace(tag_metadata(spark, data_dir))
    tags_by_meter = (
        table.read()
        .groupBy(F.col("meter").alias("meter_id"))
        .agg(
            F.count("*").cast("int").alias("tag_count"),
            F.sort_array(F.collect_list("tag")).alias("tag_list"),
        )
    )
    return meters_with(
        Tables(spark, data_dir), "transformer_id", "feeder_id", "substation_id"
    ).join(tags_by_meter, "meter_id")
