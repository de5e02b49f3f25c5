"""Exploration report: consumption by time, location, service class and grid hierarchy."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import (
    Selection,
    validate_selection,
    is_selected,
    make_struct,
)
from gridops.functions.timestamps import minute_start, season, utc_wall_time
from gridops.plans.assets.hierarchy import meters_with
from gridops.plans.assets.model import enrich_readings
from gridops.session import cached, run_concurrently, resolve_output_dir
from gridops.sources.schemas import METRICS
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR, MINUTE

DEFAULT_LOOK_BACK = 12 * HOUR
DRILL_PATH = ("substation_id", "feeder_id", "transformer_id", "meter_id")


@dataclass(frozen=True)
class MeterFilter:
    """Report filters. A meter must match every filter that is set.

    Null attributes, such as those from an unmatched foreign key, pass the `hidden_*` exclusion filters.
    """

    cities: Selection | None = None
    feeder_names: Selection | None = None
    service_classes: Selection | None = None
    substation_ids: Selection | None = None
    feeder_ids: Selection | None = None
    transformer_ids: Selection | None = None
    meter_ids: Selection | None = None
    hidden_cities: Selection | None = None
    hidden_feeder_names: Selection | None = None

    def of(self, tables: Tables, *columns: str) -> DataFrame:
        """Return `meter_id` and `columns` for the registered meters that match the filters."""
        required_cols, predicates = self.conditions(*columns)
        return reduce(
            DataFrame.where, predicates, meters_with(tables, *required_cols)
        ).select("meter_id", *columns)

    def conditions(self, *columns: str) -> tuple[list[str], list[Column]]:
        """Return the required asset columns, including `columns`, and the filter predicates."""
        ids = (
            self.substation_ids,
            self.feeder_ids,
            self.transformer_ids,
            self.meter_ids,
        )
        facets = {
            "city": self.cities,
            "feeder_name": self.feeder_names,
            "service_class": self.service_classes,
        }
        included, excluded = (
            {
                name: selection
                for name, selection in filters.items()
                if selection is not None
            }
            for filters in (
                facets | dict(zip(DRILL_PATH, ids)),
                {"city": self.hidden_cities, "feeder_name": self.hidden_feeder_names},
            )
        )
        predicates = [is_selected(*item) for item in included.items()]
        predicates += [
            ~is_selected(*item).eqNullSafe(True) for item in excluded.items()
        ]
        return sorted({*columns, *included, *excluded} - {"meter_id"}), predicates


# Default metrics and filters for the report.
REPORT_METRICS = ("thd_voltage_percent", "thd_current_percent")
REPORT_FILTER = MeterFilter(
    service_classes=("Residential", "Commercial"),
    hidden_cities=("",),
    hidden_feeder_names=("Circuit A",),
)


def _aggregate_by_meter(
    tables: Tables, now: datetime, look_back: timedelta
) -> DataFrame:
    return (
        tables.since("meter_readings", now - look_back)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("energy_net_kwh").alias("energy_net_kwh"),
            F.min("frequency_hz").alias("min_frequency_hz"),
            F.max("frequency_hz").alias("max_frequency_hz"),
        )
    )


def metric_trend_by_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Selection = METRICS,
    meters: MeterFilter = MeterFilter(),
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    """Return the average of each selected metric per minute and service class.

    Unregistered meters have a null service class and are excluded if any `meters` filter is set.
    Metrics are unpivoted after aggregation, so only the aggregated rows are expanded.
    """
    names, (columns, predicates) = validate_selection(
        metrics, METRICS, "metric"
    ), meters.conditions("service_class")
    stats = [
        make_struct(
            metric=F.lit(name), avg_value=F.avg(name), value_count=F.count(name)
        )
        for name in names
    ]
    how = "left" if meters == MeterFilter() else "inner"
    return (
        enrich_readings(
            Tables(spark, data_dir),
            *columns,
            period=now - look_back,
            meters=predicates,
            how=how,
        )
        .groupBy("service_class", minute_start())
        .agg(F.array(*stats).alias("figures"))
        .select("service_class", "minute_start", F.inline("figures"))
    )


def exploration_facets(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Selection | None = None,
    service_classes: Selection | None = ("Residential", "Commercial"),
    feeder_names: Selection | None = None,
    hidden_feeder_names: Selection = ("Circuit A",),
    drill_path: Sequence[str] = (),
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    """Return the report's summary card metrics for the selected meters and for each facet value.

    Each facet is aggregated with only the other facets' filters applied, so it previews the result of
    selecting a different value. The `all` facet covers the full selection and is always present.
    Meters with no readings in the look-back window are excluded. `drill_path` restricts all results to one
    branch of the grid: a substation id, optionally followed by a feeder, transformer and meter id.
    """
    tables = Tables(spark, data_dir)
    is_hidden = is_selected("feeder_name", hidden_feeder_names).eqNullSafe(True)
    facet_filters = {
        "city": is_selected("city", cities),
        "service_class": is_selected("service_class", service_classes),
        "feeder_name": is_selected("feeder_name", feeder_names) & ~is_hidden,
    }

    def make_facet_key(facet: str, value: Column) -> Column:
        other_filters = [
            predicate for name, predicate in facet_filters.items() if name != facet
        ]
        return F.when(
            reduce(and_, other_filters),
            make_struct(facet=F.lit(facet), facet_value=value),
        )

    meters = meters_with(tables, *facet_filters, *DRILL_PATH[:-1])
    for level, asset_id in zip(DRILL_PATH, drill_path):
        meters = meters.filter(F.col(level) == asset_id)
    facet_keys = [make_facet_key(name, F.col(name)) for name in facet_filters] + [
        make_facet_key("all", F.lit(None))
    ]
    return (
        _aggregate_by_meter(tables, now, look_back)
        .join(meters, "meter_id")
        .select("*", F.inline(F.array_compact(F.array(*facet_keys))))
        .unionByName(spark.sql("SELECT 'all' AS facet"), allowMissingColumns=True)
        .groupBy("facet", "facet_value")
        .agg(
            F.count("meter_id").alias("meter_count"),
            F.sum("energy_net_kwh").alias("energy_net_kwh"),
            F.min("min_frequency_hz").alias("min_frequency_hz"),
            F.max("max_frequency_hz").alias("max_frequency_hz"),
        )
    )


def energy_map_points(
    spark: SparkSession,
    data_dir: str,
    *,
    meters: MeterFilter = MeterFilter(),
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    """Return net energy and meter count per location for the registered meters that match `meters`."""
    tables = Tables(spark, data_dir)
    return (
        meters.of(tables, "longitude", "latitude")
        .join(_aggregate_by_meter(tables, now, look_back), "meter_id", "left")
        .groupBy("longitude", "latitude")
        .agg(
            F.count("*").alias("meter_count"),
            F.sum("energy_net_kwh").alias("energy_net_kwh"),
        )
    )


def exploration_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    meters: MeterFilter = REPORT_FILTER,
    metrics: Selection = REPORT_METRICS,
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the `card`, `trend` and `map` tables of `exploration_report` from the same meters and readings.

    Each table contains meter counts, net energy, the frequency range and the average of each of the `metrics`.
    Readings are scanned once and pre-aggregated by meter and minute. Returns the union of the three tables.
    """
    report = OverwriteTable(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'exploration')}/exploration_report",
    )
    return replace_exploration_report(
        report, Tables(spark, data_dir), meters, metrics, now - look_back
    )


def replace_exploration_report(
    report: OverwriteTable,
    tables: Tables,
    meters: MeterFilter,
    metrics: Selection,
    start: datetime,
) -> DataFrame:
    """Publish the three report tables for readings since `start` as a single version and return their union."""
    spark = tables.spark
    metric_names = validate_selection(metrics, METRICS, "metric")
    minute_stats = (
        tables.since("meter_readings", start)
        .groupBy("meter_id", minute_start())
        .agg(
            F.sum("energy_net_kwh").alias("energy"),
            F.min("frequency_hz").alias("lowest"),
            F.max("frequency_hz").alias("highest"),
            *(F.sum(name).alias(f"sum_{name}") for name in metric_names),
            *(F.count(name).alias(f"count_{name}") for name in metric_names),
        )
    )
    agg_exprs = [
        F.count_distinct("meter_id").alias("meter_count"),
        F.sum("energy").alias("energy_net_kwh"),
        F.min("lowest").alias("min_frequency_hz"),
        F.max("highest").alias("max_frequency_hz"),
        *(
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                f"avg_{name}"
            )
            for name in metric_names
        ),
    ]
    with cached(
        meters.of(tables, "longitude", "latitude").join(
            minute_stats, "meter_id", "left"
        )
    ) as selected:
        visuals = {
            "trend": selected.filter(F.isnotnull("minute_start"))
            .groupBy("minute_start")
            .agg(*agg_exprs),
            "map": selected.groupBy("longitude", "latitude").agg(*agg_exprs),
            "card": selected.agg(*agg_exprs),
        }
        report.replace_with(
            lambda path: run_concurrently(
                spark, lambda v: visuals[v].write.parquet(f"{path}/{v}"), visuals
            )
        )
    visual_dfs = (
        spark.read.parquet(f"{report.path}/{name}").withColumn("visual", F.lit(name))
        for name in visuals
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), visual_dfs
    )
    return combined.select(
        "visual", "minute_start", "longitude", "latitude", *visuals["card"].columns
    )


def hierarchy_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
) -> DataFrame:
    """Roll up meter counts and net energy at every depth, from the whole grid (0) to individual meters (4).

    `depth` distinguishes null ids in subtotal rows from nulls caused by unmatched foreign keys.
    """
    tables = Tables(spark, data_dir)
    return (
        meters_with(tables, *DRILL_PATH[:-1])
        .join(_aggregate_by_meter(tables, now, look_back), "meter_id", "left")
        .rollup(*map(F.col, DRILL_PATH))
        .agg(
            (len(DRILL_PATH) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("meter_count"),
            F.count("reading_count").alias("reporting_meters"),
            F.sum("energy_net_kwh").alias("energy_net_kwh"),
        )
        .select(
            "depth", *DRILL_PATH, "meter_count", "reporting_meters", "energy_net_kwh"
        )
    )


def meter_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter type's percentage of registered meters and of the total energy delivered to them."""
    tables = Tables(spark, data_dir)
    meter_energy = (
        tables["meter_readings"]
        .groupBy("meter_id")
        .agg(F.sum("energy_delivered_kwh").alias("energy"))
    )
    by_type = (
        meters_with(tables, "meter_type")
        .join(meter_energy, "meter_id", "left")
        .groupBy("meter_type")
        .agg(
            F.count("*").alias("meters"),
            F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy"),
        )
    )
    total = by_type.agg(
        make_struct(meters=F.sum("meters"), energy=F.sum("energy"))
    ).scalar()
    return by_type.withColumn("total", total).select(
        "meter_type",
        F.col("meters").alias("meter_count"),
        (100 * F.col("meters") / F.col("total.meters")).alias("meter_percent"),
        F.col("energy").alias("energy_delivered_kwh"),
        F.try_divide(100 * F.col("energy"), F.col("total.energy")).alias(
            "energy_percent"
        ),
    )


def calendar_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and peak power by meter type, season, weekday/weekend and hour of day, in UTC.

    The average is a mean of per-meter means, so meters are weighted equally regardless of reporting frequency.
    """
    tables = Tables(spark, data_dir)
    utc_time = F.col("clock")
    calendar_cols = {
        "season": season(utc_time),
        "is_weekday": F.weekday(utc_time) < 5,
        "hour_of_day": F.hour(utc_time),
    }
    return (
        tables["meter_readings"]
        .select(
            "meter_id",
            utc_wall_time(F.col("event_time")).alias("clock"),
            F.col("active_power_kw").alias("power"),
        )
        .filter(F.col("power").isNotNull())
        .withColumns(calendar_cols)
        .groupBy("meter_id", *calendar_cols)
        .agg(
            F.count("*").alias("readings"),
            F.avg("power").alias("average"),
            F.max("power").alias("peak"),
        )
        .join(meters_with(tables, "meter_type"), "meter_id")
        .groupBy("meter_type", *calendar_cols)
        .agg(
            F.count("*").alias("meter_count"),
            F.sum("readings").alias("reading_count"),
            F.avg("average").alias("avg_power_kw"),
            F.max("peak").alias("peak_power_kw"),
        )
    )


def avg_power_by_feeder_class(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Return the average power across all recent readings, by feeder and service class."""
    tables = Tables(spark, data_dir)
    power = F.col("active_power_kw")
    return (
        tables.recent("meter_readings", span, now)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum(power).alias("power_sum"),
            F.count(power).alias("power_count"),
        )
        .join(meters_with(tables, "feeder_id", "service_class"), "meter_id")
        .groupBy("feeder_id", "service_class")
        .agg(
            F.try_divide(F.sum("power_sum"), F.sum("power_count")).alias(
                "avg_power_kw"
            ),
            F.sum("readings").alias("reading_count"),
            F.count("*").alias("meter_count"),
        )
    )
