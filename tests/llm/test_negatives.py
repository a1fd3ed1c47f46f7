"""Hard negatives against brute force, with odd vectors among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dailyseries.llm.hard_negatives import hard_negatives, segment_summaries

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _brute(rows, positives=5, negatives=5):
    usable = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, (anchor, vector, own) in enumerate(usable):
        if anchor % 10:
            continue
        ranked = sorted(((-int(v @ vector), i, b) for b, (i, v, _) in enumerate(usable) if b != a and len(v) == len(vector)))
        for p, positive, _ in [x for x in ranked if usable[x[2]][2] == own][:positives]:
            fit = [(n, i) for n, i, b in ranked if usable[b][2] != own and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, start=1)]
    return sorted(out)


def test_equal_to_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 24))
    rows = [(i, (centres[i % 4] + rng.normal(size=24) * 0.8).tolist(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2, "x") for i in range(12)]  # ties
    rows += [(10, rows[3][1], 1, "x"), (10, rows[3][1], 1, "x"), (None, rows[1][1], 1, "x"), (400, None, 1, "x"), (401, rows[1][1], None, "x"),
             (402, [None] * 24, 1, "x"), (403, [float("nan")] * 24, 1, "x"), (410, [1.0, 2.0], 1, "x"), (411, [2.0, 1.0], 1, "x"), (412, [1.0, 1.0], 2, "x"),
             (420, [0.0] * 24, 2, "x"), (430, [], 0, "x"), (431, [], 0, "x"), (432, [], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    for sent_bytes in (8 << 20, 4000):
        got = hard_negatives(table, F.col("vec_id") % 10 == 0, sent_bytes=sent_bytes).collect()
        assert sorted(map(tuple, got)) == _brute(rows)
    assert hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_summaries_bound_inner_products():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 30)), rng.normal(size=(50, 30)) + 0.5
    (means_a, spread_a), (means_b, spread_b) = segment_summaries(a), segment_summaries(b)
    for level in (slice(0, 4), slice(4, 20)):
        centre, reach = means_a[:, level] @ means_b[:, level].T, spread_a[:, level] @ spread_b[:, level].T
        assert (np.abs(a @ b.T - centre) <= reach + 1e-9).all()
