"""Map layers not shared with other reports: service-area cells and transmission lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.geo import path_length_m
from gridops.functions.hexgrid import FINE_LEVEL, cell_id, point_to_cell, cell_outline
from gridops.plans.assets.hierarchy import meters_with
from gridops.plans.outages.signals import meters_without_power, power_statements
from gridops.session import cached, resolve_output_dir
from gridops.sources.geo_files import line_parts, parse_line_files, rejected_files
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables, read_text_files
from gridops.timeframe import DEFAULT_NOW, up_to


def status_cells(
    power_events: DataFrame, tables: Tables, now: datetime, level: int = FINE_LEVEL
) -> DataFrame:
    """Count meters per service-area cell and outage status, using `power_statements` rows up to `now`."""
    outage_meters = meters_without_power(power_events.filter(up_to(now))).select(
        "meter_id", F.lit("outage").alias("cell_status")
    )
    return (
        meters_with(tables, "longitude", "latitude")
        .join(outage_meters, "meter_id", "left")
        .fillna({"cell_status": "healthy"})
        .withColumn("cell", point_to_cell("longitude", "latitude", level))
        .groupBy("cell", "cell_status")
        .agg(F.count("*").alias("meter_count"))
        .withColumns(
            {"cell_id": cell_id("cell", level), "polygon": cell_outline("cell", level)}
        )
        .select("cell_id", "cell_status", "meter_count", "polygon")
    )


def service_area_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    level: int = FINE_LEVEL,
) -> DataFrame:
    """Count healthy meters and meters in outage per map cell, and include the cell's polygon.

    A meter is in outage from any outage signal until a strictly later reading reports no outage. Meters
    that have never reported count as healthy.
    """
    tables = Tables(spark, data_dir)
    return status_cells(
        power_statements(tables["meter_readings"], tables["meter_alerts"]),
        tables,
        now,
        level,
    )


def lines_with_length(parsed_files: DataFrame) -> DataFrame:
    """Extract the line parts from parsed line files and add their great-circle `length_m`."""
    return line_parts(parsed_files).withColumn(
        "length_m", F.expr(path_length_m("points"))
    )


def transmission_lines_load(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load GeoJSON files into the `transmission_lines` table and record unparseable ones in `rejected_line_files`.

    Files are read from `files_dir` if given, otherwise from the `line_files` table.
    """
    files_df = (
        read_text_files(spark, files_dir)
        if files_dir
        else Tables(spark, data_dir).spread("line_files")
    )
    output_path = resolve_output_dir(spark, output_dir, "lines")
    lines_table = OverwriteTable(spark, f"{output_path}/transmission_lines")
    with cached(parse_line_files(files_df)) as parsed_df:
        lines_table.replace(lines_with_length(parsed_df))
        OverwriteTable(spark, f"{output_path}/rejected_line_files").replace(
            rejected_files(parsed_df)
        )
    return lines_table.read()
