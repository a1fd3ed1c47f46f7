"""State series and the refresh from files, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dailyseries.operators import regions

DAILY = "uf string, day date, new_cases bigint, new_deaths bigint, total_doses bigint"


def day(n: int, month: int = 1) -> dt.date:
    return dt.date(2021, month, n)


def test_incidence_sums_seven_calendar_days(spark):
    daily = spark.createDataFrame([("A", day(1), 10, 1, 0), ("A", day(7), 20, 0, 4), ("A", day(8), -5, 0, 0),
                                   ("B", day(8), 1, 1, 1), ("C", day(8), 1, 1, 1)], DAILY)
    people = spark.createDataFrame([("A", 1000), ("B", 0)], "uf string, inhabitants bigint")
    got = {(r.uf, r.day): tuple(r)[2:] for r in regions.incidence(daily, people).collect()}
    assert got == {("A", day(1)): (1000.0, 100.0, 0.0), ("A", day(7)): (3000.0, 100.0, 400.0), ("A", day(8)): (1500.0, 0.0, 400.0),
                   ("B", day(8)): (None, None, None), ("C", day(8)): (None, None, None)}


def test_lagged_correlation_finds_the_delay(spark):
    cases = [3, 1, 4, 1, 5, 9, 2, 6]
    deaths = [0, 0, *cases]  # deaths follow cases after two days
    daily = spark.createDataFrame([("A", day(i + 1), c, d, 7) for i, (c, d) in enumerate(zip(cases, deaths))], DAILY)
    got = {(r.x, r.y, r.lag): (r.n, r.r) for r in regions.lagged_correlations(daily, "2021-01", lags=8).collect()}
    assert len(got) == 27
    assert got["new_cases", "new_deaths", 2] == (6, pytest.approx(1.0))
    assert got["new_cases", "new_deaths", 0][1] < 0.9
    assert got["new_cases", "new_deaths", 7] == (1, None) and got["new_cases", "new_deaths", 8] == (0, None)
    assert got["total_doses", "new_cases", 0] == (8, None)  # doses are constant
