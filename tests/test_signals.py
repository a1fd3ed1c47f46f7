"""Intervals, turning points, nowcasts, nearest snapshots, distinct units over spans, and whole-table numbering."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailyseries.operators import ordering, spans, waves
from dailyseries.operators.asof import best_so_far
from dailyseries.operators.bootstrap import resampled_correlations
from dailyseries.plans import signals
from tests.conftest import assert_same_rows

D, T = dt.date, dt.datetime


@pytest.mark.parametrize("name", ["turning_points_by_state", "nowcast_by_state", "nearest_available_snapshot"])
def test_job_matches_sql(spark, sf_tiny, name):
    assert_same_rows(getattr(signals, name)(spark, sf_tiny), sf_tiny, getattr(signals, f"{name.upper()}_SQL"))


def test_bounds_are_quantiles_of_all_resamples():
    x, y = np.array([1.0, 2, 4, 7, 11]), np.array([2.0, 1, 5, 4, 9])
    every = []
    for chosen in itertools.product(range(5), repeat=5):
        a, b = x[list(chosen)], y[list(chosen)]
        if np.ptp(a) and np.ptp(b):
            every.append(np.corrcoef(a, b)[0, 1])
    every, found = np.sort(every), resampled_correlations(x, y)
    for share in (0.025, 0.975):
        bound = np.quantile(found, share, method="inverted_cdf")
        low, high = np.quantile(every, [share - 0.01, share + 0.01], method="inverted_cdf")
        assert low - 1e-9 <= bound <= high + 1e-9


def test_turns_of_a_made_up_wave(spark):
    # Cases rise to a peak on day 50 and fall again; deaths never change; days without a row count as zero.
    start = D(2021, 1, 1)
    rows = [("QA", start + dt.timedelta(i), 100 - abs(i - 50), 2, 0) for i in range(100)]
    turns = waves.turning_points(spark.createDataFrame(rows, "uf string, day date, new_cases long, new_deaths long, total_doses long")).collect()
    assert [(r["measure"], r["day"], r["turn"], r["value"]) for r in turns] == [("new_cases", start + dt.timedelta(53), "peak", 688)]


def test_best_so_far_over_periods(spark):
    rows = [(i % 3, T(2021, 1 + i % 11, 1 + i % 5), (i * 37) % 101 if i % 4 else None) for i in range(200)]
    got = best_so_far(spark.createDataFrame(rows, "s int, at timestamp_ntz, v int"), ["s"], "at", "v", "best").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["best"] == max((v for s, at, v in rows if s == r["s"] and at <= r["at"] and v is not None), default=None)


def test_units_count_once_over_a_span(spark):
    rows = [("QA", D(2021, m, 1), f"{u}") for m in (1, 2, 4) for u in range(m * 1000, m * 1000 + 3000)]
    doses = spark.createDataFrame(rows * 2 + [(None, D(2021, 1, 1), "1"), ("QA", None, "x")], "uf string, day date, unit_code string")
    got = {(r["from_month"][-2:], r["to_month"][-2:]): r["units_estimate"] for r in spans.units_over_spans(spans.monthly_unit_summaries(doses)).collect()}
    want = {("01", "01"): 3000, ("01", "02"): 4000, ("01", "04"): 6000, ("02", "02"): 3000, ("02", "04"): 5000, ("04", "04"): 3000}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_a_whole_table_is_numbered(spark):
    rows = [((i * 7919) % 1000, i) for i in range(3000)]
    numbered = ordering.chronological(spark.createDataFrame(rows, "k long, i long").repartition(7), "k", then=["i"])
    assert [tuple(r) for r in numbered.orderBy("position").collect()] == [(n, *r) for n, r in enumerate(sorted(rows), start=1)]
    assert ordering.chronological(numbered.select("k", "i").where(F.lit(False)), "k").count() == 0
