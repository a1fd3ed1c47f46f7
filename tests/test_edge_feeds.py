"""Hand-written feeds with every kind of flaw, and the daily, monthly and per-type rows they give."""

from __future__ import annotations

import datetime as dt

import pytest

from dailyseries import schemas
from dailyseries.functions.text import render_breakdown
from dailyseries.operators import cleaning, consolidate, rollups

D = dt.date

# Made-up case lines: a missing measure, an unpadded day, a duplicated day with two versions,
# an impossible date and a blank line.
CASE_LINES = [
    ("30/nov/2020", "100", "10", "1"), ("31/dez/2020", "120", "20", None), ("16/jan/2021", "150", "30", "3"),
    ("17/jan/2021", "190", "40", "4"), ("5/fev/2021", "240", "50", "2"), ("05/mar/2021", "265", "25", "6"),
    ("05/mar/2021", "260", "20", "6"), ("31/fev/2021", "270", "5", "0"), (None, None, None, None),
]

# Made-up dose lines: both day styles, a day with no case line, a missing type,
# two invalid counts and a footer line.
DOSE_LINES = [
    ("1/17/2021", "1º DOSE", "100"), ("17 de janeiro de 2021", "ÚNICA", "5"), ("2/5/2021", "1º DOSE", "200"),
    ("2/5/2021", "2º DOSE", "50"), ("2/6/2021", "1º DOSE", "999"), ("5 de março de 2021", "1º DOSE", "300"),
    ("3/5/2021", "2º DOSE", "150"), ("3/5/2021", "ÚNICA", "7"), ("3/5/2021", None, "3"),
    ("3/6/2021", "1º DOSE", "1.234"), ("3/7/2021", "1º DOSE", None), ("Total", None, "1814"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    cases = spark.createDataFrame(
        [(1, i + 2, "QA", "U1", d, t, n, x, None) for i, (d, t, n, x) in enumerate(CASE_LINES)], schemas.CASE_FEED)
    doses = spark.createDataFrame(
        [(2, i + 2, "QA", "U1", d, lab, q) for i, (d, lab, q) in enumerate(DOSE_LINES)], schemas.DOSE_FEED)
    return cleaning.clean_cases(cases), cleaning.clean_doses(doses)


def test_cleaning_keeps_lines(feeds):
    cases, doses = feeds
    assert cases.count() == 9 and cases.where("day IS NULL").count() == 2
    assert doses.count() == 10 and doses.where("day IS NULL").count() == 1


def test_daily_rows(feeds):
    daily = consolidate.consolidate_daily(*feeds)
    rows = [tuple(r) for r in daily.select("day", "new_cases", "new_deaths", "total_doses",
                                           render_breakdown("breakdown")).orderBy("day").collect()]
    assert rows == [
        (D(2020, 11, 30), 10, 1, 0, "[[, 0]]"),
        (D(2020, 12, 31), 20, 0, 0, "[[, 0]]"),
        (D(2021, 1, 16), 30, 3, 0, "[[, 0]]"),
        (D(2021, 1, 17), 40, 4, 105, "[[1º DOSE, 100], [ÚNICA, 5]]"),
        (D(2021, 2, 5), 50, 2, 250, "[[1º DOSE, 200], [2º DOSE, 50]]"),
        (D(2021, 3, 5), 25, 6, 460, "[[, 3], [1º DOSE, 300], [2º DOSE, 150], [ÚNICA, 7]]"),
    ]


def test_monthly_list_adds_up(feeds):
    monthly = rollups.monthly_view(consolidate.consolidate_daily(*feeds))
    for r in monthly.collect():
        assert sum(e["doses"] for e in r["breakdown"]) == r["total_doses"]


def test_flat_days_roll_up_like_daily_rows(feeds):
    flat = consolidate.dose_type_days(*feeds)
    from_lists = rollups.monthly_view(consolidate.consolidate_daily(*feeds))
    assert sorted(map(tuple, rollups.monthly_types_view(flat).collect())) == sorted(map(tuple, from_lists.collect()))
    per_day = flat.groupBy("unit_code", "day").agg({"days": "sum"}).collect()
    assert per_day and all(r[2] == 1 for r in per_day)
