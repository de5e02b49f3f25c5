"""Represent time series as unit vectors of Fourier coefficients, whose dot product is their Pearson correlation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridops.functions.matrices import (
    CELLS_PER_BLOCK,
    TOLERANCE,
    points_to_matrix,
    rows_per_block,
)
from gridops.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPECTRA_SCHEMA = "name string, spectrum array<double>"
PAIRS_SCHEMA = "a string, b string, coefficient double"


def unit_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the normalized spectrum of each non-constant series (`name`, `points`), filling empty bins with 0."""
    for batch in filter(len, batches):
        block_size = rows_per_block(batch["points"])
        for block in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            matrix, lengths, _ = points_to_matrix(block["points"])
            matrix = np.nan_to_num(matrix[:, : lengths.max()])
            if (is_varying := np.ptp(matrix, axis=1) > TOLERANCE).any():
                spectra = _normalized_spectra(matrix[is_varying])
                list_array = pa.ListArray.from_arrays(
                    np.arange(0, spectra.size + 1, spectra.shape[1]), spectra.ravel()
                )
                yield pa.record_batch(
                    {"name": block["name"].filter(is_varying), "spectrum": list_array}
                )


def _normalized_spectra(matrix: np.ndarray) -> np.ndarray:
    """Return each row's real Fourier coefficients, excluding the DC component and scaled to unit norm."""
    coefficients = np.fft.rfft(matrix - matrix[:, :1])[:, 1:]
    # Every coefficient except the Nyquist term of an even-length series also accounts for its complex conjugate.
    paired = np.sqrt(2) * coefficients[:, : (matrix.shape[1] - 1) // 2]
    spectra = np.hstack(
        [paired.real, paired.imag, coefficients[:, paired.shape[1] :].real]
    )
    return spectra / np.linalg.norm(spectra, axis=1, keepdims=True)


def pairs_in_tile(
    tile: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs between each `block` and its `partners` whose absolute correlation reaches `threshold`.

    A partner must not come after the block that references it. Each of a block's `members` has a `name` and a
    `spectrum` that was multiplied by its `sign`. Only blocks flagged `is_partner` are cached in memory.
    """
    partner_cache = {}
    for batch in tile:
        for row, members in zip(
            batch.drop_columns("members").to_pylist(), batch["members"]
        ):
            names_y, y = _unpack_spectra(members.values)
            if row["is_partner"]:
                # Copy the names, since a view would keep the whole batch in memory.
                partner_cache[row["block"]] = pa.concat_arrays([names_y]), y
            for partner in row["partners"]:
                names_x, x = partner_cache[partner]
                for i, j in iter_candidate_pairs(
                    x, y, threshold, within_block=partner == row["block"]
                ):
                    coefficients = np.vecdot(x[i], y[j]).clip(-1, 1)
                    is_match = np.abs(coefficients) >= threshold - TOLERANCE
                    names = {
                        "a": names_x.take(i[is_match]),
                        "b": names_y.take(j[is_match]),
                    }
                    yield pa.record_batch(
                        names | {"coefficient": coefficients[is_match]}
                    )


def _unpack_spectra(members: pa.StructArray) -> tuple[pa.Array, np.ndarray]:
    names, signs, spectra = members.flatten()
    return (
        names,
        spectra.flatten().to_numpy().reshape(len(members), -1)
        * signs.to_numpy()[:, None],
    )


def iter_candidate_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, within_block: bool
) -> Iterator[np.ndarray]:
    """Yield chunks of row index pairs from `x` and `y` whose absolute correlation may reach `threshold`.

    The dot product is exact over the first quarter of the coefficients. The rest is bounded by Cauchy-Schwarz.
    """
    head_size, rows_per_chunk, pairs_per_chunk = x.shape[1] // 4 + 1, *(
        CELLS_PER_BLOCK // size + 1 for size in y.shape
    )
    tail_norms_x, tail_norms_y = (
        np.linalg.norm(spectra[:, head_size:], axis=1) for spectra in (x, y)
    )
    for start in range(0, len(x), rows_per_chunk):
        rows = slice(start, start + rows_per_chunk)
        upper_bound = np.abs(x[rows, :head_size] @ y[:, :head_size].T) + np.outer(
            tail_norms_x[rows], tail_norms_y
        )
        is_candidate = upper_bound >= threshold - 2 * TOLERANCE
        pairs = np.argwhere(
            np.triu(is_candidate, start + 1) if within_block else is_candidate
        ) + (start, 0)
        yield from (
            pairs[offset : offset + pairs_per_chunk].T
            for offset in range(0, len(pairs), pairs_per_chunk)
        )
