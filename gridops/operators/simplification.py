"""Simplification of polylines of any length, with every dropped point within a tolerance of the simplified line.

A line of up to `PIECE_POINTS` points needs one shuffle and keeps the minimum possible number of points. A longer line
is split into chunks of that size, which are simplified in parallel. The remaining points are re-chunked and simplified
again to remove chunk-boundary artefacts, until the line fits in one chunk or a round fails to halve it. No task
processes more than one chunk at a time.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.common import evaluate_once
from gridops.functions.polylines import simplify_polyline
from gridops.operators.ordering import with_rank
from gridops.operators.skew import join_dimension, split_large_groups
from gridops.session import checkpoint, shuffle_partitions

PIECE_POINTS = 1024


def simplify_lines(
    points: DataFrame, keys: Sequence[str], order: Sequence[str], tolerance: float
) -> DataFrame:
    """Simplify each line in `points` (`lon`, `lat`) to one row with its `keys`, `point_count` and `kept` points.

    The `order` columns must uniquely identify a point within its line; duplicate rows count once. Each kept point has
    those columns plus `lon` and `lat`. Every dropped point lies within `tolerance`, in unprojected degrees, of the
    segment between the kept points on either side of it.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    point = F.struct(
        *order, "lon", "lat", F.array().cast("array<double>").alias("shadow")
    ).alias("point")
    lines = checkpoint(points.select(F.struct(*keys).alias("line"), point))
    short_lines, long_lines = split_large_groups(
        lines, ["line"], PIECE_POINTS, spread_by="point"
    )
    simplified = _simplify_segments(
        short_lines, ["line"], tolerance, cast_shadows=False
    )
    if long_lines is not None:
        chunks = reduce(
            DataFrame.union,
            _simplify_in_rounds(long_lines.distinct(), order, tolerance),
        )
        kept_points = F.flatten(
            F.sort_array(F.collect_list(F.struct("piece", "kept")))["kept"]
        )
        simplified = simplified.union(
            chunks.groupBy("line").agg(
                F.sum("dropped") + F.sum(F.size("kept")), kept_points
            )
        )
    return simplified.select(
        "line.*",
        "point_count",
        F.transform("kept", lambda p: p.dropFields("shadow")).alias("kept"),
    )


def _simplify_segments(
    points: DataFrame, piece: Sequence[str], tolerance: float, cast_shadows: bool
) -> DataFrame:
    def to_kept_point(selection: Column) -> Column:
        return F.col("points")[selection["place"]].withField(
            "shadow", selection["shadow"]
        )

    coordinates = F.transform(
        "points",
        lambda point: F.concat(F.array(point["lon"], point["lat"]), point["shadow"]),
    )
    return (
        # This stage is CPU-heavy for its input size, so fix the partition count to stop AQE from coalescing it.
        points.repartition(shuffle_partitions(points.sparkSession), *piece)
        .groupBy(*piece)
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
        .withColumn(
            "choices",
            evaluate_once(simplify_polyline(coordinates, tolerance, cast_shadows)),
        )
        .withColumns(
            {
                "point_count": F.size("points").cast("long"),
                "kept": F.transform("choices", to_kept_point),
            }
        )
        .drop("points", "choices")
    )


def _simplify_in_rounds(
    points: DataFrame, order: Sequence[str], tolerance: float
) -> Iterator[DataFrame]:
    """Yield, per round, the `dropped` count of each chunk (`piece`) and, if its line is finished, its `kept` points."""
    while True:
        ranked = with_rank(
            points, "rank", [f"point.{name}" for name in order], within=["line"]
        )
        chunked = ranked.withColumn("piece", F.expr(f"(rank - 1) DIV {PIECE_POINTS}"))
        chunks = checkpoint(
            _simplify_segments(chunked, ["line", "piece"], tolerance, cast_shadows=True)
        )
        needs_another_round = (F.count("*") > 1) & (
            2 * F.sum(F.size("kept")) <= F.sum("point_count")
        )
        unfinished_lines = checkpoint(
            chunks.groupBy("line")
            .agg(needs_another_round.alias("goes_on"))
            .filter("goes_on")
        )
        chunks = join_dimension(chunks, unfinished_lines, "line", spread_by="piece")
        output_exprs = (
            "point_count - size(kept) AS dropped",
            "if(goes_on, array(), kept) AS kept",
        )
        yield chunks.selectExpr("line", "piece", *output_exprs)
        if unfinished_lines.isEmpty():
            return
        points = chunks.filter("goes_on").select(
            "line", F.explode("kept").alias("point")
        )
