"""Parquet directories bucketed by key, so that two tables with the same bucketing join without a shuffle.

Spark reads bucketing metadata only from its catalog. Each reader therefore registers the directory as an external
table, so no persistent metastore is required.
"""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gridops.functions.common import text_literal
from gridops.session import default_settings
from gridops.sources.filesystem import FileSystem

# By default, Spark uses a bucketed scan only for joins and aggregations.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hashed and sorted by `keys`. Tables with equal specs join without a shuffle."""

    keys: Sequence[str]
    count: int

    def write(
        self, df: DataFrame, path: str, partition_cols: Sequence[str] = ()
    ) -> None:
        """Write `df` to a new directory. Each task handles one bucket, producing one file per bucket and partition."""
        self._save(df.repartition(self.count, *self.keys), path, partition_cols)

    def rewrite(
        self, df: DataFrame, path: str, partition_cols: Sequence[str] = ()
    ) -> None:
        """Like `write`, but without the shuffle. `df` must be read from a table with the same bucketing."""
        with default_settings(df.sparkSession, _BUCKETED_SCAN_CONF):
            self._save(df, path, partition_cols)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read an unpartitioned directory as a bucketed table."""
        return spark.table(
            self._table(spark, FileSystem(spark, path).qualified(path), schema)
        )

    def read_parts(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_field: StructField,
        parts: Mapping[str, str | None],
    ) -> DataFrame:
        """Read only the given `parts`, a mapping from subdirectories of `path` to their `partition_field` value."""
        root = FileSystem(spark, path).qualified(path)
        table_name = self._table(
            spark, root, schema, [partition_field, StructField("part", StringType())]
        )
        if not parts:
            return spark.table(table_name).filter("false")

        def partition_clause(part: str) -> str:
            value = "NULL" if parts[part] is None else text_literal(parts[part])
            location = text_literal(f"{root}/{part}")
            return f"PARTITION ({partition_field.name} = {value}, part = {text_literal(part)}) LOCATION {location}"

        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(partition_clause, parts))}"
        )
        return spark.table(table_name).filter(
            f"part IN ({', '.join(map(text_literal, parts))})"
        )

    def _save(self, df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
        spark = df.sparkSession
        table_name = f"buckets_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        writer.partitionBy(*partition_cols).saveAsTable(
            table_name, "parquet", path=FileSystem(spark, path).qualified(path)
        )
        # The table is external, so dropping it keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")

    def _table(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_fields: Sequence[StructField] = (),
    ) -> str:
        """Register the directory `root` as an external table if needed, and return the table name."""
        bucket_keys = ", ".join(self.keys)
        partition_names = ", ".join(field.name for field in partition_fields)
        partitioned_by = (
            f"PARTITIONED BY ({partition_names})" if partition_fields else ""
        )
        ddl = f"""({StructType([*schema, *partition_fields]).toDDL()}) USING parquet {partitioned_by}
            CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {self.count:d} BUCKETS LOCATION {text_literal(root)}"""
        table_name = f"buckets_{hashlib.sha256(ddl.encode()).hexdigest()[:32]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return table_name
