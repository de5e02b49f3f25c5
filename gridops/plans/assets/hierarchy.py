"""Joins along the asset hierarchy: meter, transformer, feeder and substation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.operators.skew import join_dimension
from gridops.sources.tables import Tables

# Maps each asset table to its parent table and join key, ordered from the bottom up.
PARENTS = {
    "meters": ("transformers", "transformer_id"),
    "transformers": ("feeders", "feeder_id"),
    "feeders": ("substations", "substation_id"),
}


def join_parent_assets(
    tables: Tables,
    meters_df: DataFrame,
    meter_id_col: str,
    parent_df: DataFrame,
    join_key: str,
) -> DataFrame:
    """Left join `meters_df`, which has one row per meter, to `parent_df` on `join_key`.

    One asset may serve a large share of all meters, so a skew-aware join is used unless the meters fit in one task.
    """
    if tables.fits_one_task("meters"):
        return meters_df.join(parent_df, join_key, "left")
    return join_dimension(meters_df, parent_df, join_key, spread_by=meter_id_col)


def meters_with(tables: Tables, *columns: str) -> DataFrame:
    """Return `meter_id` and `columns` for each registered meter, taking each column from the lowest level that has it.

    Only the required levels are joined. Columns from a missing parent or its ancestors are null.
    """
    df = tables["meters"]
    required_columns = {*columns, *(join_key for _, join_key in PARENTS.values())}
    for parent, join_key in PARENTS.values():
        available_columns = set(df.columns)
        if available_columns.issuperset(columns):
            break
        parent_df = tables[parent]
        projected_df = parent_df.select(
            join_key,
            *(
                name
                for name in parent_df.columns
                if name in required_columns - available_columns
            )
        )
        df = join_parent_assets(tables, df, "meter_id", projected_df, join_key)
    return df.select("meter_id", *columns)


def explode_transformer_and_feeder() -> Column:
    """Unpivot a row's transformer and feeder IDs into two (`asset_type`, `asset_id`) rows."""
    return F.expr(
        "stack(2, 'transformer', transformer_id, 'feeder', feeder_id) AS (asset_type, asset_id)"
    )


def count_served_meters(tables: Tables) -> DataFrame:
    """Count `served_meters` per transformer and feeder, omitting assets with no meters."""
    return (
        tables["meters"]
        .groupBy("transformer_id")
        .count()
        .join(tables["transformers"], "transformer_id", "left")
        .select(explode_transformer_and_feeder(), "count")
        .groupBy("asset_type", "asset_id")
        .agg(F.sum("count").alias("served_meters"))
    )
