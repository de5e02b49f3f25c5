"""Pearson correlation between the series of a group. The `points` of all series must share the same axis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.matrices import TOLERANCE, points_to_matrix, rows_per_block
from gridops.session import register_pickle_by_value

register_pickle_by_value(__name__)

SERIES_PER_BLOCK = 256

_MAX_CELLS_PER_CHUNK = 2**18
_PAIR_FIELDS = {
    "group": "string",
    "a": "string",
    "b": "string",
    "shared_bins": "int",
    "coefficient": "double",
}


def correlate_small_groups(series: DataFrame, group: str, member: str) -> DataFrame:
    """Correlate each series with itself and the later members of its group, treating empty bins as 0.

    Each group is collected into one row, so use this only for small, fixed-size groups, such as a meter's metrics.
    The result has `group`, `member`, `other` and `coefficient`, which is null for a constant series.
    """
    upper_triangle = F.arrow_udf(_upper_triangles, "array<array<double>>")(
        "members.points"
    )
    return (
        series.groupBy(group)
        .agg(F.sort_array(F.collect_list(F.struct(member, "points"))).alias("members"))
        .select(
            group,
            F.col("members")[member].alias("names"),
            upper_triangle.alias("triangle"),
        )
        .selectExpr(group, "names", "posexplode_outer(triangle) AS (row, coefficients)")
        .selectExpr(
            group, "names", "row", "posexplode(coefficients) AS (offset, coefficient)"
        )
        .selectExpr(
            group,
            f"names[row] AS {member}",
            "names[row + offset] AS other",
            "coefficient",
        )
    )


def correlate_pairwise(
    series: DataFrame,
    group: str,
    member: str,
    group_size: str,
    empty_as: float = np.nan,
) -> DataFrame:
    """Correlate each pair of series in a group over the bins where both have a value, or all bins if `empty_as` is set.

    The result has `group`, the members `a` and `b`, `shared_bins` and `coefficient`, for pairs that share
    a bin. Pairs are never joined or shuffled. Each group is hash-partitioned into blocks, using the upper bound
    on its size in the `group_size` column. Each tile (a pair of blocks) is correlated independently, which
    distributes a large group across the cluster.
    """
    num_blocks = F.ceil(F.col(group_size) / SERIES_PER_BLOCK)
    has_pairs = (F.size("tile") > 1) & (
        F.array_min("tile.side") == -F.array_max("tile.side")
    )
    return (
        series.withColumn("block", F.pmod(F.xxhash64(member), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("side", F.signum(F.col("block") - F.col("partner")))
        .groupBy(
            F.col(group).alias("group"),
            F.least("block", "partner"),
            F.greatest("block", "partner"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col(member).alias("name"), "side", "points"))
            ).alias("tile")
        )
        .select("group", "tile")
        .where(has_pairs)
        .mapInArrow(
            lambda batches: _correlate_tiles(batches, empty_as),
            ", ".join(map(" ".join, _PAIR_FIELDS.items())),
        )
        .where(F.col("shared_bins") > 0)
    )


def self_correlation(points: Column) -> Column:
    """Return 1 for a non-constant series and null for a constant one, treating empty bins as 0."""
    values = F.array_compact(points["values"])
    empty_bin_value = F.when(
        F.size(values) <= points["last_bin"] - points["first_bin"], 0.0
    )
    return F.when(
        F.greatest(F.array_max(values), empty_bin_value)
        - F.least(F.array_min(values), empty_bin_value)
        > TOLERANCE,
        1.0,
    )


def _chunk_slices(groups: pa.ListArray, points: pa.StructArray) -> Iterator[slice]:
    """Split a batch of groups into slices whose `points` each fill about one matrix block."""
    sizes = groups.value_lengths().to_numpy()
    _, starts = np.unique(
        (sizes.cumsum() - sizes) // rows_per_block(points), return_index=True
    )
    return map(slice, starts, [*starts[1:], len(groups)])


def _upper_triangles(groups: pa.Array) -> pa.Array:
    """Return the upper triangle of each group's correlation matrix, including the diagonal, as a list of rows."""
    sizes = groups.value_lengths().to_numpy()
    upper_indices = {size: np.triu_indices(size) for size in set(sizes)}
    triangles = []
    for chunk in _chunk_slices(groups, groups.flatten()):
        matrix, lengths, _ = points_to_matrix(groups[chunk].flatten())
        matrix = np.nan_to_num(matrix[:, : lengths.max()])
        centred = matrix - matrix.mean(axis=1, keepdims=True)
        norms = np.where(
            np.ptp(matrix, axis=1) > TOLERANCE, np.linalg.norm(centred, axis=1), np.nan
        )
        for normalized in np.split(
            centred / norms[:, None], sizes[chunk].cumsum()[:-1]
        ):
            corr_matrix = normalized @ normalized.T
            np.fill_diagonal(corr_matrix, corr_matrix.diagonal().round())
            triangles.append(corr_matrix[upper_indices[len(normalized)]])
    coefficients = pa.array(np.concatenate(triangles).clip(-1, 1), from_pandas=True)
    row_lengths = np.repeat(sizes.cumsum(), sizes) - np.arange(sizes.sum())
    rows = pa.ListArray.from_arrays(np.append(0, row_lengths.cumsum()), coefficients)
    return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), rows)


def _correlate_tiles(
    batches: Iterator[pa.RecordBatch], empty_as: float
) -> Iterator[pa.RecordBatch]:
    def split_batch(batch: pa.RecordBatch) -> Iterator[slice]:
        return _chunk_slices(batch["tile"], batch["tile"].flatten().field("points"))

    for tiles in (batch[chunk] for batch in batches for chunk in split_batch(batch)):
        members, sizes = (
            tiles["tile"].flatten(),
            tiles["tile"].value_lengths().to_numpy(),
        )
        groups = tiles["group"].take(np.repeat(np.arange(len(tiles)), sizes))
        matrix, lengths, _ = points_to_matrix(members.field("points"))
        matrix = np.where(np.isnan(matrix), empty_as, matrix)[
            :, : lengths.max(initial=1)
        ]
        pairs = np.hstack(
            [
                end - size + np.array(np.triu_indices(size, 1))
                for size, end in zip(sizes, sizes.cumsum())
            ]
        )
        # Keep pairs that span a tile's two blocks (sides -1 and 1), or all pairs of a single-block tile (side 0).
        pairs = pairs[:, members.field("side").to_numpy()[pairs].sum(axis=0) == 0]
        for a, b in np.array_split(
            pairs, pairs.shape[1] * matrix.shape[1] // _MAX_CELLS_PER_CHUNK + 1, axis=1
        ):
            labels = [
                groups.take(a),
                members.field("name").take(a),
                members.field("name").take(b),
            ]
            yield pa.record_batch(
                [*labels, *_pairwise_complete_correlation(matrix[a], matrix[b])],
                names=list(_PAIR_FIELDS),
            )


def _pairwise_complete_correlation(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return, for each row, the number of bins where neither matrix is NaN and the correlation over those bins."""
    is_shared = ~np.isnan(x + y)
    shared_count = is_shared.sum(axis=1, dtype=np.int32)
    first_shared = is_shared.argmax(axis=1, keepdims=True)

    def normalize(values: np.ndarray) -> np.ndarray:
        # Subtract the first shared value so that zero-filling the unshared bins does not widen the range.
        values = np.where(
            is_shared, values - np.take_along_axis(values, first_shared, axis=1), 0
        )
        centred = is_shared * (
            values - (values.sum(axis=1) / np.maximum(shared_count, 1))[:, None]
        )
        norms = np.where(
            np.ptp(values, axis=1) > TOLERANCE,
            np.sqrt(np.vecdot(centred, centred)),
            np.nan,
        )
        return centred / norms[:, None]

    return shared_count, pa.array(
        np.vecdot(normalize(x), normalize(y)).clip(-1, 1), from_pandas=True
    )
