"""Exact p-values of the two-sample Kolmogorov-Smirnov distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Cells of the tables that are worked on together: few enough for a processor's cache.
_CELLS = 1 << 15


def _exact_group(n: np.ndarray, m: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """p-values of samples of ``n <= m`` values whose distance is ``reached / (n * m)``, followed side by side."""
    first = np.arange(n.max() + 2)
    steps = np.arange((n + m).max() + 1)[:, None]
    # Walks within the distance after a step have between ``low`` and ``high`` values of the first sample.
    low = np.clip((steps * n - reached) // (n + m), 0, len(first) - 1).min(axis=1)
    high = np.clip((steps * n + reached) // (n + m) + 2, 1, len(first)).max(axis=1)
    n, m, reached = n[:, None], m[:, None], reached[:, None]
    inside = np.zeros((len(n), len(first)))
    inside[:, 0] = 1.0
    total = np.zeros(len(n))
    for step in range(1, len(steps)):
        # After ``step`` values, column i holds the walks with i values of the first sample.
        band = slice(low[step - 1], high[step])
        i, now = first[band], inside[:, band]
        left = np.maximum(n + m - step + 1, 1)
        moved = now * ((n - i) / left)
        now *= np.maximum(m - (step - 1 - i), 0) / left
        now[:, 1:] += moved[:, :-1]
        out = np.where(np.abs(i * (n + m) - step * n) >= reached, now, 0.0)
        total += out.sum(axis=1)
        now -= out
    return np.minimum(total, 1.0)


def exact_p_value_of_each(n: np.ndarray, m: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Probability that samples of ``n`` and ``m`` values from one continuous distribution lie ``distance`` or more apart.

    Merging the samples in order of value is a walk from (0, 0) to (n, m), all orders being equally likely. The walk
    is followed step by step; what reaches the distance leaves it and is added up. Only positive terms are
    added, so very small probabilities keep their digits. Samples of similar sizes are followed together.
    """
    n, m = np.minimum(n, m).astype(np.int64), np.maximum(n, m).astype(np.int64)
    reached = np.rint(distance * n * m).astype(np.int64)
    values = np.ones(len(n))
    order = np.lexsort((reached, m, n))
    order = order[reached[order] > 0]
    while len(order):
        # The last ones are the longest, so they say how many fit.
        count = max(1, _CELLS // (int(n[order[-1]]) + 2))
        group, order = order[-count:], order[:-count]
        values[group] = _exact_group(n[group], m[group], reached[group])
    return values


def exact_p_value(n: int, m: int, distance: float) -> float:
    """``exact_p_value_of_each`` for one pair of samples."""
    return float(exact_p_value_of_each(np.array([n]), np.array([m]), np.array([distance]))[0])


@F.pandas_udf(DoubleType())
def exact_p_values(n: pd.Series, m: pd.Series, distance: pd.Series) -> pd.Series:
    return pd.Series(exact_p_value_of_each(n.to_numpy(), m.to_numpy(), distance.to_numpy()), dtype=float)
