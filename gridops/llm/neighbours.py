"""Pair each document with the next one, for comparing consecutive versions or pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridops.session import shuffle_partitions


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `next_text`, the next row's text by ascending id. The last row wraps to the first.

    Texts are shuffled only once: each range partition also receives a copy of the next partition's first row.
    Duplicate ids are ordered by text hash, and null ids sort last. Null texts become empty strings,
    other columns are dropped, and empty input returns no rows.
    """
    key_parts = (
        F.isnull("doc_id"),
        F.coalesce("doc_id", F.lit(0)),
        F.xxhash64("text"),
        F.spark_partition_id(),
    )
    sort_key = F.array(*(part.cast("long") for part in key_parts)).alias("key")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), sort_key)

    partitioned_keys = keyed.select("key").repartitionByRange(
        shuffle_partitions(docs.sparkSession), "key"
    )
    min_keys = sorted(
        row[1]
        for row in partitioned_keys.groupBy(F.spark_partition_id())
        .agg(F.min("key"))
        .collect()
    ) or [[0]]
    lower_bounds = F.from_json(F.lit(str(min_keys)), "array<array<long>>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(len(min_keys).bit_length()))])
    assigned = keyed.withColumn(
        "home", F.aggregate(steps, F.lit(0), binary_search_step)
    )
    replica_flags = F.when(
        F.get(lower_bounds, F.col("home")) == F.col("key"), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    replicated = assigned.withColumn("guest", F.explode(replica_flags))
    replicated = replicated.withColumn(
        "range", F.pmod(F.col("home") - F.col("guest"), F.lit(len(min_keys)))
    )
    next_text = F.lead("text").over(Window.partitionBy("range").orderBy("guest", "key"))
    repartitioned = replicated.repartitionById(len(min_keys), "range")
    return (
        repartitioned.withColumn("next_text", next_text)
        .filter("guest = 0")
        .select("doc_id", "text", "next_text")
    )
