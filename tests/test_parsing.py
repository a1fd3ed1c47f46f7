"""Day and count parsing on hand-written values, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyseries.functions import counts, dates, text

D = dt.date

CASE_DAYS = [
    ("17/jan/2021", D(2021, 1, 17)), ("5/fev/2021", D(2021, 2, 5)), (" 10/fev/2021 ", D(2021, 2, 10)),
    ("01/MAR/2022", D(2022, 3, 1)), ("01/Dez/2021", D(2021, 12, 1)), ("31/fev/2021", None),
    ("15/mar/21", None), ("Data", None), ("", None), (None, None), ("00/jan/2021", None),
    ("15/13/2021", None), ("29/fev/2024", D(2024, 2, 29)), ("29/fev/2023", None), ("1/xyz/2021", None),
    ("1/jan/0000", None),
]

DOSE_DAYS = [
    ("1/17/2021", D(2021, 1, 17)), ("17 de janeiro de 2021", D(2021, 1, 17)),
    ("5 de março de 2021", D(2021, 3, 5)), ("10 de Março de 2021", D(2021, 3, 10)),
    ("3/5/2021", D(2021, 3, 5)), (" 1/10/2022", D(2022, 1, 10)), ("1/17/21", None), ("2/30/2021", None),
    ("31 de fevereiro de 2022", None), ("Total", None), ("TOTAL GERAL", None), ("", None), (None, None),
    ("0/0/0000", None), ("13/1/2021", None), ("1 de maio de 2021", D(2021, 5, 1)),
]

COUNTS = [
    ("10", 10), (" 10 ", 10), ("-10", -10), ("0", 0), ("007", 7), ("1.234", None), ("12,0", None),
    ("n/d", None), ("-", None), ("", None), (None, None), ("99999999999999999999", None),
    ("9223372036854775807", 9223372036854775807), ("+5", None),
]


@pytest.mark.parametrize("raw,want", CASE_DAYS)
def test_case_day(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(dates.parse_case_day("t")).first()[0]
    assert got == want


@pytest.mark.parametrize("raw,want", DOSE_DAYS)
def test_dose_day(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(dates.parse_dose_day("t")).first()[0]
    assert got == want


@pytest.mark.parametrize("raw,want", COUNTS)
def test_valid_count(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "t string").select(counts.valid_count("t")).first()[0]
    assert got == want


def test_normalisers(spark):
    row = spark.createDataFrame([("5/fev/2021", "5 de março de 2021", "3/5/2021")], "a string, b string, c string") \
        .select(dates.normalize_short_months("a"), dates.normalize_long_dates("b"), dates.reorder_month_first("c"),
                dates.to_day(dates.reorder_month_first("c"))).first()
    assert tuple(row) == ("05/02/2021", "05/03/2021", "05/03/2021", D(2021, 3, 5))


def test_render_and_format(spark):
    df = spark.createDataFrame(
        [([("1º DOSE", 100), ("ÚNICA", 5)], -1204), ([("", 0)], 1234567)],
        "b array<struct<dose_type:string,doses:bigint>>, n bigint")
    rows = df.select(text.render_breakdown("b"), text.format_count("n")).collect()
    assert [tuple(r) for r in rows] == [("[[1º DOSE, 100], [ÚNICA, 5]]", "-1,204"), ("[[, 0]]", "1,234,567")]


def test_period_key(spark):
    row = spark.createDataFrame([(D(2021, 3, 5),)], "d date").select(
        dates.period_key("d", "month"), dates.period_key("d", "year"), dates.period_key(F.col("d"), "day")).first()
    assert tuple(row) == ("2021-03", "2021", "2021-03-05")
