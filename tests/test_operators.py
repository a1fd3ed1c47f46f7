"""Row-level and join operators on small built tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from dailyseries.operators import cleaning, consolidate, nested, ordering, rollups

D = dt.date


def test_rename_drop_constant_and_defaults(spark):
    df = spark.createDataFrame([("a", None, 1, None), (None, 2, None, "x")], "h1 string, h2 int, h3 int, h4 string")
    renamed = cleaning.rename_by_position(df, ["day_text", "total"])
    assert renamed.columns == ["day_text", "total", "h3", "h4"]
    assert cleaning.drop_columns(renamed, [2, "h4"]).columns == ["day_text", "total"]
    assert cleaning.keep_first_columns(renamed, 3).columns == ["day_text", "total", "h3"]
    filled = cleaning.fill_defaults(cleaning.with_constant(renamed, "tag", "cov"))
    assert [tuple(r) for r in filled.collect()] == [("a", 0, 1, "", "cov"), ("", 2, 0, "x", "cov")]


def test_period_and_category_filters(spark):
    df = spark.createDataFrame([("2020-11", "1º DOSE"), ("2020-12", "1º DOSE "), ("2021-01", "1º DOSE")],
                               "month string, dose_type string")
    assert cleaning.since_period(df, "month", "2020-12").count() == 2
    assert cleaning.only_category(df, "dose_type", "1º DOSE").count() == 2
    raw = spark.createDataFrame([("1",), ("1.234",), (" -2 ",), (None,)], "q string")
    assert cleaning.keep_valid_counts(raw, "q").count() == 2


def test_one_row_per_key_keeps_greatest(spark):
    df = spark.createDataFrame([("U1", D(2021, 3, 5), 265, 25, 6, "a"), ("U1", D(2021, 3, 5), 260, 20, 6, "b"),
                                ("U2", D(2021, 3, 5), 1, 1, 0, "c")],
                               "unit_code string, day date, total_cases long, new_cases long, new_deaths long, note string")
    out = cleaning.one_row_per_key(df, ["unit_code", "day"], ["total_cases", "new_cases", "new_deaths"])
    got = {r["unit_code"]: (r["new_cases"], r["note"]) for r in out.collect()}
    assert got == {"U1": (25, "a"), "U2": (1, "c")}


def test_nesting_round_trip(spark):
    rows = spark.createDataFrame([("U1", "ÚNICA", 5), ("U1", "1º DOSE", 100), ("U1", "1º DOSE", 100)],
                                 "unit_code string, dose_type string, doses long")
    nested_rows = nested.nest_breakdown(rows, ["unit_code"])
    assert [tuple(e) for e in nested_rows.first()["breakdown"]] == [("1º DOSE", 100), ("1º DOSE", 100), ("ÚNICA", 5)]
    assert nested.unnest_breakdown(nested_rows).count() == 3
    resummed = nested.resum_breakdown(nested_rows, ["unit_code"]).first()["breakdown"]
    assert [tuple(e) for e in resummed] == [("1º DOSE", 200), ("ÚNICA", 5)]


def test_counts_and_sums_once(spark):
    fanned = spark.createDataFrame([("U1", D(2021, 1, 1), 10), ("U1", D(2021, 1, 1), 10), ("U1", D(2021, 1, 2), 10)],
                                   "unit_code string, day date, total_doses long")
    assert rollups.sum_once_per_key(fanned, ["unit_code", "day"], "total_doses", ["unit_code"]).first()[1] == 20
    counts = rollups.key_counts(fanned, ["day", "total_doses"])
    assert sorted((r["day"], r["rows"]) for r in counts.collect()) == [(D(2021, 1, 1), 2), (D(2021, 1, 2), 1)]
    doses = spark.createDataFrame([(D(2021, 1, 1), "A", 1), (D(2021, 1, 1), "B", 2), (D(2021, 1, 2), "A", 4)],
                                  "day date, dose_type string, doses long")
    assert sorted(tuple(r) for r in rollups.daily_totals(doses).collect()) == [(D(2021, 1, 1), 3), (D(2021, 1, 2), 4)]
    assert rollups.latest_date(doses).first()[0] == D(2021, 1, 2)
    totals = rollups.grand_totals(spark.createDataFrame([], "new_cases long, new_deaths long, total_doses long"))
    assert tuple(totals.first()) == (0, 0, 0, "0", "0", "0")


def test_ordering_and_top_n(spark):
    df = spark.createDataFrame([(f"U{i % 4}", D(2021, 1, 1 + i % 7), i) for i in range(40)],
                               "unit_code string, day date, v long")
    first = ordering.chronological(df, "day", 5, then=["unit_code", "v"]).collect()
    assert [r["position"] for r in first] == [1, 2, 3, 4, 5]
    latest = ordering.most_recent(df, "day", 3, then=["unit_code", "v"]).collect()
    assert all(r["day"] == D(2021, 1, 7) for r in latest)
    ranked = ordering.top_n_per_group(df, ["unit_code"], [F.col("v").desc()], 2, salt_on="v", buckets=3)
    got = sorted((r["unit_code"], r["rank"], r["v"]) for r in ranked.collect())
    assert got == [("U0", 1, 36), ("U0", 2, 32), ("U1", 1, 37), ("U1", 2, 33), ("U2", 1, 38), ("U2", 2, 34),
                   ("U3", 1, 39), ("U3", 2, 35)]


def test_repeated_unit_code_does_not_multiply_state_rows(spark):
    from dailyseries.operators import regions

    # Made-up register where one code is listed twice, in two states.
    units = spark.createDataFrame([(2, "C1", "Unit two", "Town B", 2), (1, "C1", "Unit one", "Town A", 1)],
                                  "unit_id long, unit_code string, unit_name string, municipality string, state_id long")
    states = spark.createDataFrame([(1, "QA", "A"), (2, "QB", "B")], "state_id long, uf string, state_name string")
    daily = spark.createDataFrame([("C1", D(2021, 1, 1), 3, 1, 10, [("1º DOSE", 10)])],
                                  "unit_code string, day date, new_cases long, new_deaths long, total_doses long, "
                                  "breakdown array<struct<dose_type:string,doses:long>>")
    rows = regions.daily_by_state(daily, units, states).collect()
    assert [(r["uf"], r["new_cases"], r["units"]) for r in rows] == [("QA", 3, 1)]


def test_dose_days_and_case_days(spark):
    doses = spark.createDataFrame([("U1", D(2021, 1, 1), None, 3), ("U1", D(2021, 1, 1), "A", 2),
                                   ("U1", None, "A", 9), (None, D(2021, 1, 1), "A", 9)],
                                  "unit_code string, day date, dose_type string, doses long")
    row = consolidate.dose_days(doses).collect()
    assert [(r["total_doses"], [tuple(e) for e in r["breakdown"]]) for r in row] == [(5, [("", 3), ("A", 2)])]
    cases = spark.createDataFrame([("U1", D(2021, 1, 1), 5, 1, 0), ("U1", D(2021, 1, 1), 5, 2, 0)],
                                  "unit_code string, day date, total_cases long, new_cases long, new_deaths long")
    assert consolidate.case_days(cases).first()["new_cases"] == 2
