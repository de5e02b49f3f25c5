"""Row-level joins and ordered scans that stay parallel under key skew.

Most jobs do not need these: they aggregate by key first, which shrinks a hot key before any shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.timestamps import bin_start, micros
from gridops.session import checkpoint, shuffle_partitions
from gridops.timeframe import HOUR, MICROSECOND, SECOND

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_GROUPS = 50_000
ROWS_PER_PIECE = 20_000
SIEVE_WORDS = 2**21
ROW_COUNT_COLUMN = "rows_tallied"


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame:
    """Return the largest groups, each with its number of salt buckets (`pieces`). A row counts `row_weight` times.

    The result is small enough to broadcast. A group cut off by the limit is not split, and holds less than
    1 / `MAX_HOT_GROUPS` of the rows. Pre-aggregated input supplies its counts in `ROW_COUNT_COLUMN`.
    """
    group_counts = df.groupBy(*keys).agg(
        (
            F.sum(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else F.count("*")
        ).alias("count")
    )
    weighted_size = F.col("count") * row_weight
    hot_groups = (
        group_counts.filter(weighted_size > ROWS_PER_PIECE)
        .orderBy(weighted_size.desc(), *keys)
        .limit(MAX_HOT_GROUPS)
    )
    num_salts = F.least(
        F.ceil(weighted_size / ROWS_PER_PIECE),
        F.lit(8 * shuffle_partitions(df.sparkSession)),
    )
    return hot_groups.select(*keys, num_salts.alias("pieces"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_salts: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join that splits each key's `left` rows into `num_salts` salt buckets.

    Matching `right` rows are replicated once per bucket. The salt hashes `spread_by` with the row's partition
    id, which also separates exact duplicates and is stable across task retries. Rows with a null join key
    never match, and are distributed across all tasks.
    """
    num_salts = F.lit(num_salts).cast("long")
    row_hash = F.xxhash64(spread_by, F.spark_partition_id())
    has_null_key = reduce(or_, map(F.isnull, keys))
    left = left.withColumn(
        "salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    right = right.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_keys = [*keys, "salt"]
    if not left.isStreaming:
        # A small input can fan out into many rows, so fix the partition count to stop AQE from coalescing it.
        left, right = (
            side.repartition(shuffle_partitions(left.sparkSession), *salted_keys)
            for side in (left, right)
        )
    if not right.isStreaming:
        # Force a sort-merge join; Spark would otherwise broadcast a side based on its size before replication.
        right = right.hint("merge")
    return left.join(right, salted_keys, how).drop("salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    history: DataFrame | None = None,
    partners: int = 1,
) -> DataFrame:
    """Run a `salted_join` that salts only the hot keys of `left`, each in proportion to its size.

    `partners` is the typical number of matches per row; the higher it is, the smaller the groups that count as hot.
    Keys are counted in `history` if given: either a stream's rows so far, or a narrow projection that avoids a
    second scan of `left`.
    """
    hot_keys = (
        find_hot_groups(left, keys, partners)
        if history is None
        else checkpoint(find_hot_groups(history, keys, partners))
    )
    left, right = (
        side.join(F.broadcast(hot_keys), list(keys), "left") for side in (left, right)
    )
    return salted_join(
        left, right, keys, spread_by, F.coalesce("pieces", F.lit(1)), how
    ).drop("pieces")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast, using its JSON size as a rough estimate of its size in memory."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its measured size is within the limit."""
    df = checkpoint(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    history: DataFrame | None = None,
) -> DataFrame:
    """Enrich `facts` by joining `dimension` on `key`.

    The dimension is broadcast if its measured size is small enough; otherwise this falls back to `skew_join`. For
    streaming facts it is computed once rather than for every micro-batch.
    """
    if facts.isStreaming:
        dimension = checkpoint(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return skew_join(facts, dimension, [key], spread_by, how, history)


def join_sparse_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str,
    history: DataFrame,
) -> DataFrame:
    """Join like `join_dimension`, for bulky facts with a low match rate, given a narrow `history` of their keys.

    If the dimension is too large to broadcast, a Bloom filter of its keys is broadcast instead. The filter has at most
    `SIEVE_WORDS` words, and each key sets three bits in one word. Only facts that pass it are shuffled. The
    false-positive rate is about 10% at twenty million keys and rises beyond that.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    word_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS)).alias("sieve_word")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = F.broadcast(
        dimension.groupBy(word_index).agg(F.bit_or(bit_mask).alias("sieve_bits"))
    )
    probed_facts = facts.select("*", word_index).join(
        bloom_filter, "sieve_word", "left"
    )
    might_match = F.zeroifnull("sieve_bits").bitwiseAND(bit_mask) == bit_mask
    candidates, unmatched = (
        probed_facts.filter(condition).drop("sieve_word", "sieve_bits")
        for condition in (might_match, ~might_match)
    )
    joined = skew_join(candidates, dimension, [key], spread_by, how, history)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, spread_by: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows`, which are safe to collect, and larger groups (None if there are none).

    Null keys are grouped like any other value.
    """
    keyed = df.withColumn("group_key", F.struct(*keys))
    large_group_sizes = keyed.groupBy(*keys).count().filter(F.col("count") > max_rows)
    large_groups = checkpoint(
        large_group_sizes.select(
            F.struct(*keys).alias("group_key"), F.lit(True).alias("is_large")
        )
    )
    if large_groups.isEmpty():
        return df, None
    flagged = join_dimension(keyed, large_groups, "group_key", spread_by)
    return flagged.filter(F.isnull("is_large")).select(df.columns), flagged.filter(
        "is_large"
    ).select(df.columns)


def pre_deduplicate(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by id within each Arrow batch, without a shuffle. Use this before a streaming `dropDuplicates`.

    Unlike the batch version, streaming `dropDuplicates` has no map-side step and sends all copies of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def with_time_slice(df: DataFrame, key: str) -> DataFrame:
    """Add `time_slice`, which buckets each key's event times into contiguous intervals.

    A slice is one hour by default. In a key's hot hours it is one second, and hot seconds are further divided into
    equal parts, so short bursts are split as well as sustained load.
    """
    bucketed = df.withColumns(
        {
            "hour": bin_start("event_time", HOUR),
            "second": bin_start("event_time", SECOND),
        }
    )
    hot_hours = F.broadcast(
        checkpoint(
            find_hot_groups(bucketed, [key, "hour"]).withColumnRenamed(
                "pieces", "hour_pieces"
            )
        )
    )
    if hot_hours.isEmpty():
        return bucketed.select(*df.columns, micros("hour").alias("time_slice"))
    hot_seconds = F.broadcast(
        find_hot_groups(bucketed.join(hot_hours, [key, "hour"]), [key, "second"])
    )
    slice_width = F.ceil((SECOND // MICROSECOND) / F.coalesce("pieces", F.lit(1)))
    offset_in_slice = (micros("event_time") - micros("second")) % slice_width
    time_slice = F.when(F.isnull("hour_pieces"), micros("hour")).otherwise(
        micros("event_time") - offset_in_slice
    )
    return (
        bucketed.join(hot_hours, [key, "hour"], "left")
        .join(hot_seconds, [key, "second"], "left")
        .select(*df.columns, time_slice.alias("time_slice"))
    )
