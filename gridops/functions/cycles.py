"""Period detection for detrended series, given as a zero-padded matrix and a column vector of lengths."""

import numpy as np

from gridops.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum autocorrelation, or explained variance ratio, required to report a cycle.
MIN_CYCLE_SCORE = 0.4
# Acceptable probability of detecting a sinusoid in pure noise.
FALSE_POSITIVE_RATE = 0.001

_MIN_ENERGY = 1e-12
_HARMONIC_MARGIN = 0.2


def autocorrelation_peak(
    matrix: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lag and score of the highest strict local maximum of the autocorrelation, or lag 0 if there is none."""
    width = matrix.shape[1]
    spectrum = np.fft.rfft(matrix, 1 << (2 * width).bit_length())
    autocovariance = np.fft.irfft(spectrum * spectrum.conj())[:, 1 : width // 2 + 2]
    # Round away FFT floating-point error so that ties compare equal.
    scores = _energy_ratio(autocovariance, matrix).round(13)
    peaks = np.where(
        scores[:, 1:-1] > np.maximum(scores[:, :-2], scores[:, 2:]), scores[:, 1:-1], 0
    )
    return _best_period(peaks, lengths)


def dominant_period(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the dominant period of each series in bins, or 0 if there is none.

    A sinusoidal fit gives the exact period of a smooth cycle, even with only two repetitions, where the
    autocorrelation underestimates it. The autocorrelation detects pulse trains that no sinusoid fits, and
    cycles for which the best-fitting sinusoid is only a harmonic.
    """
    sine_period, sine_score = _best_period(
        _periodogram_scores(matrix, lengths), lengths
    )
    acf_period, acf_score = autocorrelation_peak(matrix, lengths)
    is_harmonic = (acf_period % np.maximum(sine_period, 1) == 0) & (
        acf_score > sine_score + _HARMONIC_MARGIN
    )
    return np.where((sine_period == 0) | is_harmonic, acf_period, sine_period)


def _best_period(
    scores: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given scores for periods 2, 3, ..., return the best period up to half the series length, and its score."""
    periods = 2 + np.arange(scores.shape[1])
    scores = np.where((2 * periods <= lengths) & (scores >= MIN_CYCLE_SCORE), scores, 0)
    return np.where(scores.any(axis=1), periods[scores.argmax(axis=1)], 0), scores.max(
        axis=1
    )


def _energy_ratio(numerator: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    energy = np.square(matrix).sum(axis=1, keepdims=True)
    return numerator / np.where(energy < _MIN_ENERGY, np.inf, energy)


def _periodogram_scores(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the fraction of variance explained by a sinusoid for periods 2, 3, ..., or 0 where not significant.

    This is a least-squares periodogram. The basis functions are also detrended, using cumulative sums
    evaluated at each series length.
    """
    time = np.arange(matrix.shape[1])[:, None]
    phase = 2 * np.pi * time / np.arange(2, len(time) // 2 + 1)
    cosine = np.cos(phase)
    sine = np.sin(phase)
    n = np.maximum(lengths, 4)

    def prefix_sum(values: np.ndarray) -> np.ndarray:
        return values.cumsum(axis=0)[n[:, 0] - 1]

    def detrended_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        trend_a, trend_b = (
            prefix_sum(basis * time) - prefix_sum(basis) * (n - 1) / 2
            for basis in (a, b)
        )
        return (
            prefix_sum(a * b)
            - prefix_sum(a) * prefix_sum(b) / n
            - 12 * trend_a * trend_b / (n**3 - n)
        )

    cc = detrended_dot(cosine, cosine)
    cs = detrended_dot(cosine, sine)
    ss = detrended_dot(sine, sine)
    cos_proj = matrix @ cosine
    explained = cos_proj**2 / cc + (
        matrix @ sine - cos_proj * cs / cc
    ) ** 2 / np.maximum(ss - cs**2 / cc, 1e-9)
    r_squared = _energy_ratio(explained, matrix)
    false_alarm_prob = (
        np.maximum(1 - r_squared, 0) ** (np.maximum(n - 4, 1) / 2) * n / 2
    )
    return np.where(false_alarm_prob < FALSE_POSITIVE_RATE, r_squared, 0)
