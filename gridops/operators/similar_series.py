"""Similarity self-join that finds all pairs of series correlated beyond a threshold, without a cross join.

After centring and scaling to unit length, two series have an absolute correlation of at least r if and only if one
lies within sqrt(2 - 2r) of the other or of its negation. The Fourier transform preserves distances, so the distance
over a few coefficients is a lower bound on the full distance (Agrawal, Faloutsos and Swami, 1993; Zhu and Shasha, 2002).

The series are sorted along a Z-order curve over their strongest coefficients and split into fixed-size blocks,
regardless of skew. The blocks' bounding boxes form a tree, which Spark self-joins one level at a time.
Only blocks with close enough boxes are paired, and only their series pairs that pass the lower bound are correlated.
Consecutive blocks form a band, and one task handles the block pairs of two bands, so a block is shuffled at most once
per band.

The result is exact for any input, but pruning depends on the data: noise has no dominant coefficients, so its boxes
all overlap.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.matrices import TOLERANCE
from gridops.functions.spectra import (
    PAIRS_SCHEMA,
    SPECTRA_SCHEMA,
    pairs_in_tile,
    unit_spectra,
)
from gridops.operators.ordering import with_rank
from gridops.session import checkpoint, shuffle_partitions

FAN_OUT = 16

_BOX_COEFFICIENTS = 16
_CURVE_BITS = 40
# The curve spans this multiple of a coefficient's RMS on either side of 0. Outliers are clamped to the outermost cells.
_Z_ORDER_RANGE = 2.5
_MAX_CELLS_PER_BLOCK = 2**19
_MOST_CELLS_PER_BAND = 2**24


def correlated_pairs(
    series: DataFrame, id_column: str, threshold: float, block_size: int | None = None
) -> DataFrame:
    """Return the id pairs `a` < `b` whose Pearson `coefficient` is at least `threshold` in absolute value.

    The `points` of all series must share one axis, and empty bins count as 0. Constant series match nothing. By
    default the block size grows with the square root of the series count, up to 4 MB. A task reads two bands of up
    to 128 MB and holds one in memory.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spectra = checkpoint(
        series.select(F.col(id_column).alias("name"), "points").mapInArrow(
            unit_spectra, SPECTRA_SCHEMA
        )
    )
    rms_by_index, series_count = _coefficient_rms(spectra)
    if not series_count:
        return series.sparkSession.createDataFrame([], PAIRS_SCHEMA)
    size = block_size or min(
        4 * math.isqrt(series_count), _MAX_CELLS_PER_BLOCK // len(rms_by_index) + 1
    )
    blocks = checkpoint(_build_blocks(spectra, rms_by_index, size))

    block_count = math.ceil(series_count / size)
    # Use enough bands to get about two tiles per core.
    min_bands = math.isqrt(4 * series.sparkSession.sparkContext.defaultParallelism)
    blocks_per_band = max(
        min(
            math.ceil(block_count / min_bands),
            _MOST_CELLS_PER_BAND // (size * len(rms_by_index)),
        ),
        1,
    )
    tiles = _partition_into_tiles(
        blocks,
        near_blocks(blocks, block_count, threshold),
        block_count,
        blocks_per_band,
    )
    pairs = tiles.mapInArrow(
        lambda batches: pairs_in_tile(batches, threshold), PAIRS_SCHEMA
    )
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "coefficient"
    )


def near_blocks(blocks: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return the block pairs `a` <= `b` whose bounding boxes are close enough to contain a correlated pair.

    In the bounding-box tree, every `FAN_OUT` consecutive nodes share a parent.
    """
    spark = blocks.sparkSession
    levels = [checkpoint(blocks.select("block", "box"))]
    while FAN_OUT ** len(levels) < count:
        levels.append(checkpoint(_build_parent_nodes(levels[-1])))
    pairs = spark.sql("SELECT 0L AS a, 0L AS b")
    while levels:
        nodes = levels.pop()
        for side in "ab":
            children = F.explode(
                F.sequence(FAN_OUT * F.col(side), FAN_OUT * F.col(side) + FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                nodes.toDF(side, f"box_{side}"), side
            )
        pairs = (
            pairs.filter("a <= b")
            .filter(_min_squared_distance() <= 2 - 2 * threshold + TOLERANCE)
            .select("a", "b")
        )
        if levels:
            pairs = checkpoint(pairs.repartition(shuffle_partitions(spark), "a", "b"))
    return pairs


def _partition_into_tiles(
    blocks: DataFrame, block_pairs: DataFrame, count: int, blocks_per_band: int
) -> DataFrame:
    """Create one partition per `tile` (a pair of bands), holding each of its paired blocks once, in sorted order.

    `partners` lists the blocks with an equal or lower id that a block is paired with, and `is_partner` flags the
    blocks that appear in any such list.
    """
    band_count, band_a, band_b = math.ceil(count / blocks_per_band), *(
        f"({side} DIV {blocks_per_band:d})" for side in "ab"
    )
    tile_sql = f"int({band_b} * ({band_b} + 1) DIV 2 + {band_a}) AS tile"
    assignments = (
        block_pairs.selectExpr(tile_sql, "explode(array(a, b)) AS block", "a", "b")
        .groupBy("tile", "block")
        .agg(
            F.expr("collect_set(if(block = b, a, NULL)) AS partners"),
            F.expr("any(block = a) AS is_partner"),
        )
    )
    tile_blocks = assignments.join(
        blocks.select("block", "members").hint("merge"), "block"
    )
    return tile_blocks.repartitionById(
        band_count * (band_count + 1) // 2, "tile"
    ).sortWithinPartitions("block")


def _coefficient_rms(spectra: DataFrame) -> tuple[dict[int, float], int]:
    """Return each coefficient's root mean square keyed by index, largest first, and the number of series."""
    by_index = spectra.select(F.posexplode("spectrum").alias("place", "value")).groupBy(
        "place"
    )
    rows = by_index.agg(
        F.expr("sqrt(avg(value * value)) AS spread"), F.count("*").alias("series")
    ).collect()
    rows.sort(key=lambda row: (-row.spread, row.place))
    return {row.place: row.spread for row in rows}, rows[0].series if rows else 0


def _build_blocks(
    spectra: DataFrame, rms_by_index: dict[int, float], size: int
) -> DataFrame:
    """Return the `members` and bounding `box` of each `block`, with coefficients reordered by descending RMS.

    A series is equivalent to its negation, so each is multiplied by the `sign` that makes its leading coefficient positive.
    """
    indices = list(rms_by_index)
    box_rms = list(rms_by_index.values())[:_BOX_COEFFICIENTS]
    reorder_sql = f"transform(array({', '.join(map(str, indices))}), place -> sign * spectrum[place])"
    indexed_spectra = (
        spectra.withColumn("sign", F.expr(f"if(spectrum[{indices[0]}] < 0, -1, 1)"))
        .withColumn("spectrum", F.expr(reorder_sql))
        .withColumn("curve", _z_order_index(box_rms))
    )
    extents = (
        f"(min(spectrum[{dim}]) AS low, max(spectrum[{dim}]) AS high)"
        for dim in range(len(box_rms))
    )
    members = F.collect_list(F.struct("name", "sign", "spectrum"))
    box = F.expr(f"array({', '.join(extents)})")
    ranked = with_rank(indexed_spectra, "rank", ["curve", "name"])
    return ranked.groupBy(F.expr(f"(rank - 1) DIV {size:d} AS block")).agg(
        members.alias("members"), box.alias("box")
    )


def _z_order_index(rms_values: Sequence[float]) -> Column:
    """Return the Z-order index of `spectrum`, where each bit bisects the dimension that has the widest cells."""
    highs = [_Z_ORDER_RANGE * max(rms, TOLERANCE) for rms in rms_values]
    lows = [0.0, *(-high for high in highs[1:])]
    cell_counts = [1] * len(rms_values)
    bit_exprs = []
    for bit_position in reversed(range(_CURVE_BITS)):
        split_dim = max(
            range(len(cell_counts)),
            key=lambda dim: (highs[dim] - lows[dim]) / cell_counts[dim],
        )
        cell_counts[split_dim] *= 2
        scaled_sql = f"(spectrum[{split_dim}] - ({lows[split_dim]}D)) / {highs[split_dim] - lows[split_dim]}D"
        cell_sql = f"least(greatest(floor({scaled_sql} * {cell_counts[split_dim]}), 0), {cell_counts[split_dim] - 1})"
        bit_exprs.append(f"shiftleft({cell_sql} & 1, {bit_position})")
    return F.expr(" + ".join(bit_exprs))


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    child_boxes = nodes.groupBy(F.expr(f"block DIV {FAN_OUT} AS block")).agg(
        F.collect_list("box").alias("boxes")
    )
    merge_boxes_sql = "zip_with(so_far, box, (x, y) -> (least(x.low, y.low) AS low, greatest(x.high, y.high) AS high))"
    return child_boxes.selectExpr(
        "block",
        f"aggregate(boxes, boxes[0], (so_far, box) -> {merge_boxes_sql}) AS box",
    )


def _min_squared_distance() -> Column:
    """Return the minimum squared distance from `box_a` to either `box_b` or its negation."""

    def squared_distance_sql(low: str, high: str) -> str:
        gaps = f"zip_with(box_a, box_b, (x, y) -> greatest(x.low - ({high}), {low} - x.high, 0))"
        return f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap)"

    return F.expr(
        f"least({squared_distance_sql('y.low', 'y.high')}, {squared_distance_sql('-y.high', '-y.low')})"
    )
