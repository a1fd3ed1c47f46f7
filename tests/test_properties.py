"""Properties of the consolidation on generated feeds.

Lines are generated from known unit codes, days and counts, rendered in the
feeds' formats (with random letter case and padding), mixed with lines whose
day or count is unreadable. The expected daily table is computed from the
generating values, not by parsing, and the result must not depend on how the
input is partitioned.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailyseries import schemas
from dailyseries.functions.dates import LONG_MONTHS, SHORT_MONTHS
from dailyseries.operators import cleaning, consolidate, rollups

UNITS = ["U1", "U2", "IGNORADO"]
DAYS = [dt.date(2021, 1, 30) + dt.timedelta(days=i) for i in range(5)]
TYPES = ["1º DOSE", "2º DOSE", "ÚNICA", None]
BAD_DAYS = ["Data", "31/fev/2021", "15/mar/21", "", None]
BAD_COUNTS = ["n/d", "-", "1.234", "", None]


def _case_day(d: dt.date, upper: bool, pad: bool) -> str:
    month = SHORT_MONTHS[d.month - 1].upper() if upper else SHORT_MONTHS[d.month - 1]
    text = f"{d.day:02d}/{month}/{d.year}" if pad else f"{d.day}/{month}/{d.year}"
    return f" {text} " if pad else text


def _dose_day(d: dt.date, spelled: bool, upper: bool) -> str:
    if spelled:
        name = LONG_MONTHS[d.month - 1]
        return f"{d.day} de {name.capitalize() if upper else name} de {d.year}"
    return f"{d.month}/{d.day}/{d.year}"


case_line = st.tuples(st.sampled_from(UNITS), st.one_of(st.sampled_from(DAYS), st.none()),
                      st.integers(-5, 50), st.one_of(st.integers(-3, 20), st.sampled_from(BAD_COUNTS)),
                      st.integers(0, 5), st.booleans(), st.booleans(), st.sampled_from(BAD_DAYS))
dose_line = st.tuples(st.sampled_from(UNITS), st.one_of(st.sampled_from(DAYS), st.none()),
                      st.sampled_from(TYPES), st.one_of(st.integers(-2, 300), st.sampled_from(BAD_COUNTS)),
                      st.booleans(), st.booleans(), st.sampled_from(BAD_DAYS))


def _expected(cases, doses):
    best = {}
    for unit, day, total, new, deaths, *_ in cases:
        if day is None:
            continue
        new_value = new if isinstance(new, int) else 0
        key = (unit, day)
        best[key] = max(best.get(key, (total, new_value, deaths)), (total, new_value, deaths))
    entries = defaultdict(list)
    for unit, day, dose_type, qty, *_ in doses:
        if day is not None and isinstance(qty, int):
            entries[(unit, day)].append(("" if dose_type is None else dose_type, qty))
    out = {}
    for key, (_, new, deaths) in best.items():
        items = sorted(entries.get(key, [])) or [("", 0)]
        total = sum(q for t, q in entries.get(key, []))
        out[key] = (new, deaths, total, tuple(items))
    return out


def _frames(spark, cases, doses):
    case_rows = [(1, i + 2, "QA", unit, _case_day(day, upper, pad) if day else bad, str(total),
                  str(new) if isinstance(new, int) else new, str(deaths), None)
                 for i, (unit, day, total, new, deaths, upper, pad, bad) in enumerate(cases)]
    dose_rows = [(2, i + 2, "QA", unit, _dose_day(day, spelled, upper) if day else bad, dose_type,
                  f" {qty} " if isinstance(qty, int) and spelled else (str(qty) if isinstance(qty, int) else qty))
                 for i, (unit, day, dose_type, qty, spelled, upper, bad) in enumerate(doses)]
    return (spark.createDataFrame(case_rows, schemas.CASE_FEED), spark.createDataFrame(dose_rows, schemas.DOSE_FEED))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=st.lists(case_line, max_size=25), doses=st.lists(dose_line, max_size=40))
def test_daily_matches_generating_values(spark, cases, doses):
    case_raw, dose_raw = _frames(spark, cases, doses)
    want = _expected(cases, doses)
    for parts in (1, 3):
        daily = consolidate.consolidate_daily(cleaning.clean_cases(case_raw.repartition(parts)),
                                              cleaning.clean_doses(dose_raw.repartition(parts)))
        got = {(r["unit_code"], r["day"]): (r["new_cases"], r["new_deaths"], r["total_doses"],
                                            tuple((e["dose_type"], e["doses"]) for e in r["breakdown"]))
               for r in daily.collect()}
        assert got == want
        monthly = rollups.monthly_view(daily).collect()
        assert sum(r["total_doses"] for r in monthly) == sum(v[2] for v in want.values())
        assert sum(r["new_cases"] for r in monthly) == sum(v[0] for v in want.values())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1,
                     max_size=200),
       style=st.lists(st.tuples(st.booleans(), st.booleans(), st.booleans()), min_size=200, max_size=200),
       impossible=st.lists(st.tuples(st.integers(1900, 2100), st.sampled_from([2, 4, 6, 9, 11]),
                                     st.integers(30, 40)), max_size=20))
def test_day_parsing_round_trip(spark, days, style, impossible):
    from dailyseries.functions.dates import parse_case_day, parse_dose_day

    rows = []
    for d, (upper, pad, spelled) in zip(days, style):
        rows.append((_case_day(d, upper, pad), _dose_day(d, spelled, upper), d))
    for year, month, day in impossible:
        if day > 29 or month != 2:
            leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
            if (month == 2 and day > (29 if leap else 28)) or (month != 2 and day > 30):
                rows.append((f"{day}/{SHORT_MONTHS[month - 1]}/{year}", f"{month}/{day}/{year}", None))
    df = spark.createDataFrame(rows, "c string, d string, want date")
    got = df.select(parse_case_day("c").alias("c"), parse_dose_day("d").alias("d"), "want").collect()
    assert all(r["c"] == r["want"] and r["d"] == r["want"] for r in got)
