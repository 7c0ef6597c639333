"""Isotonic calibration: fit a non-decreasing mapping from raw scores to observed frequencies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CalibrationCurve:
    """A piecewise-linear curve through (``scores``, ``chances``), constant outside that range."""

    scores: tuple[float, ...]
    chances: tuple[float, ...]

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> CalibrationCurve:
    """Fit a curve by pooling adjacent violators, given ``positives`` of ``counts`` per score."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    totals = np.bincount(inverse, positives), np.bincount(inverse, counts)
    for max_score, n_pos, n_total in zip(unique_scores, *totals, strict=True):
        min_score = max_score
        while pools and pools[-1][2] * n_total >= n_pos * pools[-1][3]:
            min_score, _, prev_pos, prev_total = pools.pop()
            n_pos, n_total = n_pos + prev_pos, n_total + prev_total
        pools.append((min_score, max_score, n_pos, n_total))
    curve = {
        score: n_pos / n_total for *bounds, n_pos, n_total in pools for score in bounds
    }
    return CalibrationCurve(tuple(curve), tuple(curve.values()))
