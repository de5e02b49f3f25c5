"""Functions of regular series, each held in one row.

`points` is a struct of parallel arrays `bins` and `values`, in any order and with nulls, and the axis
`first_bin` and `last_bin`. A null axis runs from the first to the last value. Filling turns points
into a `series`: a struct of `first_bin` and `values`, one per bin.

These are Arrow UDFs that treat many series at once; Spark's array lambdas are interpreted and many
times slower. Nested calls, such as ``statistics(fill_linear(points))``, run in one trip to Python.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridops.functions.cycles import autocorrelation_peak, dominant_period
from gridops.functions.matrices import (
    TOLERANCE,
    detrend,
    points_to_matrix,
    percentiles,
    seasonal_means,
    rows_per_block,
    to_lists,
    to_matrix,
    length_mask,
    clip_outliers,
)

# How far beyond the 10th and 90th percentile a residual may lie, in units of their distance.
IQR_MULTIPLIER = 1.5

_SERIES_FIELDS = {"first_bin": "bigint", "values": "array<double>"}
_DECOMPOSITION_FIELDS = {
    "series_value": "double",
    "trend": "double",
    "baseline": "double",
    "anomaly_flag": "int",
}


def _make_batched_udf(
    function: Callable[[pa.StructArray], dict], fields: dict[str, str]
) -> Callable[[Column], Column]:
    """A function that runs `function` on blocks of rows, which bounds the matrices, and gives a struct of `fields`."""

    def in_blocks(rows: pa.Array) -> pa.Array:
        blocks, size = [], rows_per_block(rows)
        for start in range(0, len(rows), size):
            result = function(rows.slice(start, size))
            blocks.append(
                pa.StructArray.from_arrays(
                    [result[name] for name in fields], list(fields)
                )
            )
        return pa.concat_arrays(blocks)

    in_blocks.__name__ = function.__name__
    return F.arrow_udf(
        in_blocks, ", ".join(f"{name} {kind}" for name, kind in fields.items())
    )


def fill_constant(points: Column, constant: float) -> Column:
    """The series with `constant` in every empty bin."""

    def fill(rows: pa.StructArray) -> dict:
        matrix, lengths, first = points_to_matrix(rows)
        return {
            "first_bin": first,
            "values": to_lists(np.where(np.isnan(matrix), constant, matrix), lengths),
        }

    return _make_batched_udf(fill, _SERIES_FIELDS)(points)


def fill_linear(points: Column) -> Column:
    """The series with gaps on the line between their neighbours, and edges at the nearest value.

    The array `is_filled` tells those bins from the known ones. A series without any value stays null.
    """
    return make_fill_linear_udf()(points)


def make_fill_linear_udf() -> Callable[[Column], Column]:
    """The function behind `fill_linear`, which can be registered for SQL."""

    def interpolate(rows: pa.StructArray) -> dict:
        matrix, lengths, first = points_to_matrix(rows)
        empty = np.isnan(matrix)
        cell = np.arange(matrix.size).reshape(matrix.shape)
        start = np.where(empty, matrix.size, cell).min(axis=1)
        end = np.where(empty, -1, cell).max(axis=1)
        row, column = np.nonzero(empty & length_mask(lengths) & (end >= 0)[:, None])
        if len(row):
            matrix[row, column] = np.interp(
                cell[row, column].clip(start[row], end[row]),
                cell[~empty],
                matrix[~empty],
            )
        return {
            "first_bin": first,
            "values": to_lists(matrix, lengths),
            "is_filled": to_lists(empty, lengths),
        }

    return _make_batched_udf(
        interpolate, _SERIES_FIELDS | {"is_filled": "array<boolean>"}
    )


def statistics(series: Column) -> Column:
    """A struct of the length, the extremes and where they first occur, the mean and the sample spread."""

    def describe(rows: pa.StructArray) -> dict:
        matrix, lengths = to_matrix(rows.field("values"))
        inside = length_mask(lengths)
        count = lengths[:, 0]
        mean = matrix.sum(axis=1) / count
        variance = np.square(matrix - mean[:, None]).sum(
            axis=1, where=inside
        ) / np.maximum(count - 1, 1)
        result = {
            "bin_count": count.astype(np.int32),
            "min_value": matrix.min(axis=1, where=inside, initial=np.inf),
            "max_value": matrix.max(axis=1, where=inside, initial=-np.inf),
            "avg_value": mean,
            "stdev_value": pa.array(np.sqrt(variance), mask=count < 2),
            "variance_value": pa.array(variance, mask=count < 2),
        }
        for end in ("min", "max"):
            reached = np.abs(matrix - result[f"{end}_value"][:, None]) <= TOLERANCE
            result[f"{end}_idx"] = reached.argmax(axis=1).astype(np.int32)
        return result

    names = [
        "bin_count",
        "min_value",
        "min_idx",
        "max_value",
        "max_idx",
        "avg_value",
        "stdev_value",
        "variance_value",
    ]
    return _make_batched_udf(
        describe,
        {name: "double" if name.endswith("value") else "int" for name in names},
    )(series)


def autocorrelation_cycle(series: Column) -> Column:
    """A struct of `bin_count`, and the lag (`period`) and height (`score`) of the highest autocorrelation peak.

    The trend line is taken out first. Without a peak, the period is 0 and the score null.
    """

    def find_peak(rows: pa.StructArray) -> dict:
        matrix, lengths = to_matrix(rows.field("values"))
        period, score = autocorrelation_peak(detrend(matrix, lengths), lengths)
        counts = {
            "bin_count": lengths[:, 0].astype(np.int32),
            "period": period.astype(np.int32),
        }
        return counts | {"score": pa.array(score, mask=period == 0)}

    return _make_batched_udf(
        find_peak, {"bin_count": "int", "period": "int", "score": "double"}
    )(series)


def decompose(
    series: Column,
    period: int | None,
    parts: Sequence[str] = tuple(_DECOMPOSITION_FIELDS),
) -> Column:
    """A struct of `first_bin`, `period` and the chosen `parts` of the series, as arrays.

    `trend` is the least-squares line. `baseline` adds the mean remainder at the same phase of a cycle of
    `period` bins: 0 for no cycle, None to detect it. `anomaly_flag` is 1 or -1 where `series_value` is
    far above or below the baseline, by Tukey's fences on the residuals' outer deciles, and else 0.
    """
    return make_decompose_udf(period, parts)(series)


def make_decompose_udf(
    period: int | None, parts: Sequence[str]
) -> Callable[[Column], Column]:
    """The function behind `decompose`, which can be registered for SQL."""

    def split(rows: pa.StructArray) -> dict:
        matrix, lengths = to_matrix(rows.field("values"))
        rest = detrend(np.nan_to_num(matrix), lengths)
        if period is None:
            periods = dominant_period(clip_outliers(rest, lengths), lengths)
        else:
            periods = np.full(len(rows), period)
        residual = (
            rest - seasonal_means(rest, lengths, periods) if periods.any() else rest
        )
        low, high = percentiles(residual, lengths, 0.1, 0.9)
        margin = IQR_MULTIPLIER * (high - low) + TOLERANCE
        arrays = {
            "series_value": matrix,
            "trend": matrix - rest,
            "baseline": matrix - residual,
            "anomaly_flag": (residual > high + margin).astype(np.int32)
            - (residual < low - margin),
        }
        header = {
            "first_bin": rows.field("first_bin"),
            "period": periods.astype(np.int32),
        }
        return header | {name: to_lists(arrays[name], lengths) for name in parts}

    fields = {"first_bin": "bigint", "period": "int"} | {
        name: f"array<{_DECOMPOSITION_FIELDS[name]}>" for name in parts
    }
    return _make_batched_udf(split, fields)
