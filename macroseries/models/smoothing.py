"""Vectorized Hodrick-Prescott filter for a batch of series. This module runs on the executors."""

import numpy as np
import pandas as pd


def fit_trends(years: pd.Series, values: pd.Series, penalty: float) -> pd.Series:
    """Return each series' trend at its observed years, which must be ascending and may have gaps.

    Series that span the same number of years are solved as one batch.
    """
    offsets = [row - row[0] for row in years]
    spans = np.array([row[-1] + 1 for row in offsets], dtype=int)
    series = values.tolist()
    trends = [None] * len(offsets)
    for span in np.unique(spans):
        batch_indices = np.flatnonzero(spans == span)
        mask, observed = np.zeros((2, span, len(batch_indices)))
        for column, series_idx in enumerate(batch_indices):
            mask[offsets[series_idx], column] = 1
            observed[offsets[series_idx], column] = series[series_idx]
        solution = _solve_banded_system(mask, observed, penalty)
        for column, series_idx in enumerate(batch_indices):
            trends[series_idx] = solution[offsets[series_idx], column]
    return pd.Series(trends, dtype=object)


def _solve_banded_system(
    mask: np.ndarray, observed: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ``(diag(mask) + penalty * D'D) t = observed`` for every column.

    D is the second-difference operator, so the matrix is symmetric and pentadiagonal, and Gaussian
    elimination takes linear time.
    """
    span = len(mask)
    diagonal, off_diag1, off_diag2, trend = np.zeros((4, span + 2, mask.shape[1]))
    penalty_weights = np.full(span - 2, penalty, dtype=float)
    diagonal[:span] = mask + np.convolve(penalty_weights, [1, 4, 1])[:, None]
    off_diag1[: span - 1] = np.convolve(penalty_weights, [-2, -2])[:, None]
    off_diag2[: span - 2] = penalty
    trend[:span] = observed

    for row in range(span):
        factor1 = off_diag1[row] / diagonal[row]
        factor2 = off_diag2[row] / diagonal[row]
        diagonal[row + 1] -= factor1 * off_diag1[row]
        off_diag1[row + 1] -= factor1 * off_diag2[row]
        diagonal[row + 2] -= factor2 * off_diag2[row]
        trend[row + 1] -= factor1 * trend[row]
        trend[row + 2] -= factor2 * trend[row]
    for row in reversed(range(span)):
        trend[row] -= off_diag1[row] * trend[row + 1] + off_diag2[row] * trend[row + 2]
        trend[row] /= diagonal[row]
    return trend[:span]
