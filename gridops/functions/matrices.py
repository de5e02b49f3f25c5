"""Helpers for batches of series stored as a padded NumPy matrix (one series per row) and a column vector of lengths."""

import numpy as np
import pyarrow as pa

from gridops.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Differences below this are treated as floating-point error.
TOLERANCE = 1e-9
# Approximate number of matrix cells processed at a time, regardless of series length.
CELLS_PER_BLOCK = 2**17


def rows_per_block(rows: pa.StructArray) -> int:
    """Return how many rows of points or series fit in a matrix of `CELLS_PER_BLOCK` cells (at least one)."""
    if "bins" in rows.type.names:
        bins = (
            rows.field("bins").flatten(),
            rows.field("first_bin").drop_null(),
            rows.field("last_bin").drop_null(),
        )
        width = np.ptp(np.concatenate(bins)) + 1
    else:
        width = rows.field("values").value_lengths().to_numpy().max()
    return max(CELLS_PER_BLOCK // max(int(width), 1), 1)


def length_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-padding cells, given a column vector of series lengths."""
    return np.arange(lengths.max(initial=4)) < lengths


def to_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow lists to a zero-padded matrix, with nulls as NaN, and a column vector of lengths."""
    lengths = lists.value_lengths().to_numpy()[:, None].astype(np.int64)
    matrix = np.zeros(length_mask(lengths).shape)
    matrix[length_mask(lengths)] = np.asarray(lists.flatten())
    return matrix, lengths


def to_lists(matrix: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert a padded matrix back to Arrow lists. Inverse of `to_matrix`."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()),
        pa.array(matrix[length_mask(lengths)], from_pandas=True),
    )


def points_to_matrix(
    points: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scatter `points` into a matrix by bin. Return the matrix (NaN in empty bins), the lengths and the first bins."""
    values = np.asarray(points.field("values").flatten())
    has_value = ~np.isnan(values)
    row_idx = np.repeat(np.arange(len(points)), points.field("bins").value_lengths())[
        has_value
    ]
    bins = np.asarray(points.field("bins").flatten())[has_value].astype(float)
    first_bins, last_bins = (
        np.array(points.field(name), dtype=float) for name in ("first_bin", "last_bin")
    )
    np.fmin.at(first_bins, row_idx, bins)
    np.fmax.at(last_bins, row_idx, bins)
    lengths = (last_bins - first_bins + 1).astype(np.int64)[:, None]
    matrix = np.full(length_mask(lengths).shape, np.nan)
    matrix[row_idx, (bins - first_bins[row_idx]).astype(np.int64)] = values[has_value]
    return matrix, lengths, first_bins.astype(np.int64)


def detrend(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Subtract the least-squares linear trend from each series."""
    mask = length_mask(lengths)
    time = mask * (np.arange(matrix.shape[1]) - (lengths - 1) / 2)
    shifted = mask * (matrix - matrix[:, :1])
    slope = np.vecdot(time, shifted) / np.maximum(np.vecdot(time, time), TOLERANCE)
    return (
        shifted
        - mask * shifted.sum(axis=1, keepdims=True) / lengths
        - slope[:, None] * time
    )


def seasonal_means(
    matrix: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return, for each cell, the mean of its series at the same phase of the period, or 0 where the period is 0."""
    row_idx, col_idx = np.indices(matrix.shape)
    phase = row_idx * matrix.shape[1] + col_idx % np.maximum(periods, 1)[:, None]
    sums, counts = (
        np.bincount(phase.ravel(), weights.ravel())
        for weights in (matrix, length_mask(lengths))
    )
    return (sums / np.maximum(counts, 1))[phase] * (periods > 0)[:, None]


def percentiles(
    matrix: np.ndarray, lengths: np.ndarray, *quantiles: float
) -> np.ndarray:
    """Return the linearly interpolated percentiles of each series, as one column vector per quantile."""
    ordered = np.sort(np.where(length_mask(lengths), matrix, np.inf))
    rank = (lengths - 1) * np.array(quantiles)
    lower, upper = (
        np.take_along_axis(ordered, round_fn(rank).astype(int), axis=1)
        for round_fn in (np.floor, np.ceil)
    )
    return (lower + (upper - lower) * (rank % 1)).T[..., None]


def clip_outliers(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Clip extreme values and detrend the result, so that a single outlier cannot mask a cycle."""
    low, high = percentiles(matrix, lengths, 0.03, 0.97)
    return detrend(matrix.clip(2 * low - high, 2 * high - low), lengths)
