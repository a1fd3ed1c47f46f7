"""How far a correlation of few observations can be trusted: percentile intervals from resamples.

A resample draws as many pairs as there are, each equally likely and with replacement. The draws depend only on the
number of pairs, which are put in order first, so a repeated run gives the same bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RESAMPLES = 10_000
DRAWS_AT_ONCE = 1_000_000


def resampled_correlations(x: np.ndarray, y: np.ndarray, resamples: int = RESAMPLES) -> np.ndarray:
    """Pearson's r of each resample of the pairs in which both sides vary, in ascending order."""
    n, draws, out = len(x), np.random.default_rng(len(x)), []
    x, y = ((v - v.mean()) / (np.abs(v - v.mean()).max() or 1.0) for v in (x, y))
    for begin in range(0, resamples, max(1, DRAWS_AT_ONCE // n)):
        chosen = draws.integers(0, n, (min(max(1, DRAWS_AT_ONCE // n), resamples - begin), n))
        a, b = x[chosen], y[chosen]
        varies = (np.ptp(a, axis=1) > 0) & (np.ptp(b, axis=1) > 0)
        a, b = (v[varies] - v[varies].mean(axis=1, keepdims=True) for v in (a, b))
        out.append((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)))
    return np.clip(np.sort(np.concatenate(out)), -1, 1)


def interval(pairs: Column, share: float = 0.95) -> Column:
    """``lower`` and ``upper`` bound of the correlation of an array of (x, y) pairs, as a struct.

    The pairs of a series are held by one task, so they should be periods, not raw lines. Both bounds are NULL where a
    side does not vary.
    """
    @F.pandas_udf("lower double, upper double")
    def bounds(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for xs, ys in batches:
            rows = []
            for x, y in zip(xs, ys):
                varies = len(x) and np.ptp(x) > 0 and np.ptp(y) > 0
                r = resampled_correlations(np.asarray(x, float), np.asarray(y, float)) if varies else np.zeros(0)
                rows.append(np.quantile(r, [(1 - share) / 2, (1 + share) / 2], method="inverted_cdf") if len(r) else (None, None))
            yield pd.DataFrame(rows, columns=["lower", "upper"], dtype=float)

    ordered = F.sort_array(pairs)
    return bounds(F.transform(ordered, lambda p: p["x"]), F.transform(ordered, lambda p: p["y"]))
