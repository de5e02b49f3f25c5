"""The meter context: a denormalized table with the attributes of each meter and its ancestor assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, is_selected
from gridops.functions.hexgrid import CELL_SPACING, cell_id, point_to_cell
from gridops.plans.assets.hierarchy import PARENTS, join_parent_assets
from gridops.session import resolve_output_dir
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables

PREFIXES = {
    "meters": "mtr_",
    "transformers": "trnsf_",
    "feeders": "fdr_",
    "substations": "sub_",
}


def flatten_hierarchy(tables: Tables) -> DataFrame:
    """Return one row per meter with the prefixed columns of all four levels, null from the first missing parent up."""

    def read_with_prefix(name: str) -> DataFrame:
        df = tables[name]
        return df.toDF(*(PREFIXES[name] + column for column in df.columns))

    context_df = read_with_prefix("meters")
    columns = list(context_df.columns)
    for child, (parent, foreign_key) in PARENTS.items():
        join_key = PREFIXES[child] + foreign_key
        parent_df = read_with_prefix(parent).withColumnRenamed(
            PREFIXES[parent] + foreign_key, join_key
        )
        context_df = join_parent_assets(
            tables, context_df, "mtr_meter_id", parent_df, join_key
        )
        columns += [name for name in parent_df.columns if name != join_key]
    return context_df.select(columns)


def meter_context(tables: Tables) -> DataFrame:
    """Return the flattened hierarchy with each meter's hex cell ID at every grid level."""
    cell_levels = {f"mtr_cell_{level}": level for level in CELL_SPACING}
    return (
        flatten_hierarchy(tables)
        .withColumns(
            {
                name: point_to_cell("mtr_longitude", "mtr_latitude", level)
                for name, level in cell_levels.items()
            }
        )
        .withColumns(
            {name: cell_id(name, level) for name, level in cell_levels.items()}
        )
    )


def context_table(spark: SparkSession, output_dir: str) -> OverwriteTable:
    return OverwriteTable(spark, f"{output_dir}/meter_context")


def meter_context_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the `meter_context` table, which has one denormalized row per meter with its hex cells.

    Reporting tools read this table instead of joining four. If a refresh fails, the previous table stays current.
    """
    table = context_table(spark, resolve_output_dir(spark, output_dir, "context"))
    table.replace(meter_context(Tables(spark, data_dir)))
    return table.read()


def meter_context_card(
    spark: SparkSession, data_dir: str, *, meters: Selection | None = None
) -> DataFrame:
    """Unpivot each meter's context into attribute/value rows for display, formatting doubles to six decimals."""
    context_df = flatten_hierarchy(Tables(spark, data_dir)).filter(
        is_selected("mtr_meter_id", meters)
    )
    values = [
        F.col(name).cast("decimal(38,6)") if dtype == "double" else F.col(name)
        for name, dtype in context_df.dtypes
    ]
    attributes = F.arrays_zip(
        F.lit(context_df.columns), F.array(*(value.cast("string") for value in values))
    )
    return context_df.select(
        F.col("mtr_meter_id").alias("meter_id"),
        F.inline(attributes).alias("attribute_name", "attribute_value"),
    )
