"""Load the four asset tables into a store and register them for SQL queries."""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, validate_selection
from gridops.plans.assets.hierarchy import PARENTS
from gridops.session import run_concurrently, resolve_output_dir
from gridops.sources.schemas import SCHEMAS
from gridops.sources.sinks import SnapshotTable, register_external_table
from gridops.sources.tables import Tables

ASSET_TABLES = ("substations", "feeders", "transformers", "meters")


class SchemaViolation(ValueError):
    """Raised when an input table does not match its expected schema."""


def _read_validated_input(tables: Tables, name: str) -> DataFrame:
    """Read an input table, validating that it has exactly the expected columns and types, and no nulls."""
    df = tables.spark.read.option("mergeSchema", True).parquet(tables.path(name))
    expected = {(field.name, field.dataType.simpleString()) for field in SCHEMAS[name]}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaViolation(
            f"{name} lacks {sorted(expected - actual)} and has unexpected {sorted(actual - expected)}"
        )
    null_counts = df.selectExpr(
        *(f"count_if({column} IS NULL) AS {column}" for column in df.columns)
    ).first()
    if any(null_counts):
        raise SchemaViolation(
            f"{name} has nulls in {[column for column, count in null_counts.asDict().items() if count]}"
        )
    return df.select(SCHEMAS[name].names)


def _count_rows_and_orphans(store: dict[str, SnapshotTable], name: str) -> DataFrame:
    """Count a stored table's rows and its orphans (rows whose parent is not in the store)."""
    df = store[name].read()
    if name not in PARENTS:
        return df.selectExpr("count(*) AS row_count", "0L AS orphan_count")
    parent, join_key = PARENTS[name]
    counts_df = (
        df.groupBy(join_key)
        .count()
        .join(
            store[parent].read().selectExpr(join_key, "true AS found"), join_key, "left"
        )
    )
    return counts_df.selectExpr(
        "zeroifnull(sum(count)) AS row_count",
        "zeroifnull(sum(if(found, 0, count))) AS orphan_count",
    )


def load_reference_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    tables: Selection = ASSET_TABLES,
    overwrite: bool = False,
) -> DataFrame:
    """Save the selected asset tables, skipping existing ones unless `overwrite` is set, and return a load report.

    All inputs are validated before anything is written. The tables are registered as external tables in
    `database`, whose default name is derived from a hash of the store's path.
    """
    table_names = validate_selection(tables, ASSET_TABLES, "table")
    store_dir = resolve_output_dir(spark, output_dir, "assets")
    database = (
        database or f"assets_{hashlib.sha256(store_dir.encode()).hexdigest()[:12]}"
    )
    store = {
        name: SnapshotTable(spark, f"{store_dir}/{name}", SCHEMAS[name])
        for name in ASSET_TABLES
    }

    to_save = [
        name for name in table_names if overwrite or store[name].latest() is None
    ]
    source = Tables(spark, data_dir)
    inputs = dict(
        zip(
            to_save,
            run_concurrently(
                spark, lambda name: _read_validated_input(source, name), to_save
            ),
        )
    )
    run_concurrently(spark, lambda name: store[name].replace(inputs[name]), to_save)

    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": store_dir},
    )
    for name in table_names:
        register_external_table(
            spark, f"{database}.{name}", store[name].current_folder(), SCHEMAS[name]
        )

    def build_report(name: str) -> DataFrame:
        outcome = "saved" if name in to_save else "skipped"
        return _count_rows_and_orphans(store, name).select(
            F.lit(name).alias("table_name"), F.lit(outcome).alias("outcome"), "*"
        )

    return reduce(DataFrame.union, map(build_report, table_names))


def reference_tables_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the asset load three times on a new store: a partial load, a resumed load and a full reload.

    The report shows that the load is idempotent: reruns skip or overwrite tables and never append rows.
    """
    store_dir = resolve_output_dir(spark, output_dir, "assets")

    def run_load(run_number: int, tables: Sequence[str], overwrite: bool) -> DataFrame:
        report_df = load_reference_tables(
            spark,
            data_dir,
            output_dir=store_dir,
            database=database,
            tables=tables,
            overwrite=overwrite,
        )
        return report_df.select(F.lit(run_number).alias("run_number"), "*")

    reports = [
        run_load(1, ASSET_TABLES[:2], False),
        run_load(2, ASSET_TABLES, False),
        run_load(3, ASSET_TABLES, True),
    ]
    return reduce(DataFrame.union, reports)
