"""Consolidation of cleaned case and dose rows into one row per series and day.

The consolidation is a single aggregation per ``(series keys, day)`` over
both feeds together; the dose list is built in the same aggregation as the
day's total. Join-based building blocks (one-to-many alignment, attaching
totals and lists by left joins) are kept for callers that need them on other
tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.dates import period_key
from dailyseries.operators.cleaning import group_placed, placed
from dailyseries.operators.nested import placeholder_breakdown, sorted_entries
from dailyseries.functions.text import breakdown_entry
from dailyseries.schemas import BREAKDOWN, NO_DOSES_TYPE

CASE_MEASURES = ("total_cases", "new_cases", "new_deaths")
CASE_VALUE_TYPE = "struct<total_cases:bigint,new_cases:bigint,new_deaths:bigint>"


def case_days(cases: DataFrame, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """One case row per series and day: the greatest (total_cases, new_cases, new_deaths)."""
    best = F.max(F.struct(*[F.col(c) for c in CASE_MEASURES])).alias("_best")
    return (group_placed(cases, by, best)
            .select(*by, "day", *[F.col(f"_best.{c}").alias(c) for c in CASE_MEASURES]))


def dose_days(doses: DataFrame, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """Per series and day: the doses' sum and the sorted list of every dose row.

    A NULL dose type is written as ''. Repeated rows stay separate entries, so
    the entries always add up to the total.
    """
    dose_type = F.coalesce(F.col("dose_type"), F.lit(NO_DOSES_TYPE))
    return (placed(doses, by).groupBy(*by, "day")
            .agg(F.sum("doses").alias("total_doses"), sorted_entries(dose_type, "doses").alias("breakdown")))


def _placed_condition(by: Sequence[str]):
    cond = F.col("day").isNotNull()
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return cond


def tagged_rows(cases: DataFrame, doses: DataFrame, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """Case and dose rows in one shape: (keys, day, _case, _entry), NULL where a row does not count."""
    placed = _placed_condition(by)
    case_value = F.struct(*[F.col(c) for c in CASE_MEASURES])
    entry = breakdown_entry(F.coalesce(F.col("dose_type"), F.lit(NO_DOSES_TYPE)), F.col("doses"))
    case_rows = cases.select(*by, "day", F.when(placed, case_value).alias("_case"),
                             F.lit(None).cast(BREAKDOWN.elementType).alias("_entry"))
    dose_rows = doses.select(*by, "day", F.lit(None).cast(CASE_VALUE_TYPE).alias("_case"),
                             F.when(placed, entry).alias("_entry"))
    return case_rows.unionByName(dose_rows)


def day_aggregates() -> list:
    """The per-day aggregates over tagged rows: best case figures, dose total and every dose entry."""
    return [F.max("_case").alias("_case"), F.sum("_entry.doses").alias("total_doses"),
            F.collect_list("_entry").alias("_entries")]


def consolidate_daily(cases: DataFrame, doses: DataFrame, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """One row per series and case day with cases, deaths, total doses and the dose list.

    Days with doses but no case row are not in the result; a day without doses
    gets a total of 0 and the list ``[('', 0)]``.

    Case and dose rows are unioned and reduced by a single aggregation per
    series and day, so both feeds share one shuffle and no join is needed. The
    rows are dealt out before anything is collected: the lines of a day stand
    in different files, so lists built ahead of the shuffle would hold single
    lines and only make it larger. Rows without a day or series key carry
    NULL values, which the aggregates skip; filtering them out before the
    aggregation instead would make Spark evaluate the day parsing twice.
    """
    per_day = tagged_rows(cases, doses, by).repartition(*by, "day").groupBy(*by, "day").agg(*day_aggregates())
    return per_day.where(F.col("_case").isNotNull()).select(
        *by, "day", F.col("_case.new_cases").alias("new_cases"), F.col("_case.new_deaths").alias("new_deaths"),
        F.coalesce("total_doses", F.lit(0).cast("bigint")).alias("total_doses"),
        F.when(F.size("_entries") > 0, F.sort_array("_entries")).otherwise(placeholder_breakdown()).alias("breakdown"))


def dose_type_days(cases: DataFrame, doses: DataFrame, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """The consolidated days as flat rows, for rollups by dose type.

    Every case day has one row with its measures and ``days`` = 1, and one row
    for each dose type with the sum of its doses; a day without doses carries
    type '' and 0 doses on its first row. No list is built, so a series that
    reports many lines a day holds no more than its number of dose types.

    All rows of a series' ``month`` are dealt to one task in a single shuffle.
    Rollups that group by the series and ``month`` need no other.
    """
    cases, doses = [df.where(" AND ".join(f"{k} IS NOT NULL" for k in by)) for df in (cases, doses)]
    case_rows = cases.select(*by, "day", F.struct(*CASE_MEASURES).alias("_case"))
    dose_rows = doses.select(*by, "day", F.coalesce("dose_type", F.lit(NO_DOSES_TYPE)).alias("dose_type"), "doses")
    keys = [*by, "month", "day"]
    summed = (case_rows.unionByName(dose_rows, allowMissingColumns=True).withColumn("month", period_key("day", "month"))
              .repartition(*by, "month").groupBy(*keys, "dose_type").agg(F.max("_case").alias("_case"), F.sum("doses").alias("doses")))
    day = Window.partitionBy(*keys)
    # The row of the case figures is the one without a type. Rows without a day go here, as its parsing would run twice for an earlier test.
    rows = (summed.withColumns({"_cases": F.count("_case").over(day), "_doses": F.count("doses").over(day)})
            .where("_cases > 0 AND month IS NOT NULL"))
    bare = F.col("_doses") == 0
    return rows.select(*keys, "_case.new_cases", "_case.new_deaths", F.when(F.col("_case").isNotNull(), F.lit(1).cast("bigint")).alias("days"),
                       F.when(bare, NO_DOSES_TYPE).otherwise(F.col("dose_type")).alias("dose_type"),
                       F.when(bare, F.lit(0)).otherwise(F.col("doses")).alias("doses"))


def align_series(spine: DataFrame, detail: DataFrame, on: Sequence[str],
                 defaults: dict | None = None) -> DataFrame:
    """Left join of a spine to its detail rows, one-to-many, with defaults for unmatched rows."""
    joined = spine.join(detail, list(on), "left")
    return joined.fillna(defaults) if defaults else joined


def attach_total(df: DataFrame, detail: DataFrame, on: Sequence[str], value: str,
                 name: str | None = None) -> DataFrame:
    """Each row gets the sum of ``value`` over its key's detail rows, or 0."""
    name = name or f"total_{value}"
    totals = detail.groupBy(*on).agg(F.sum(value).alias(name))
    joined = df.join(totals, list(on), "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def attach_breakdown(df: DataFrame, detail: DataFrame, on: Sequence[str],
                     category: str = "dose_type", value: str = "doses", name: str = "breakdown") -> DataFrame:
    """Each row gets its key's sorted list of (type, quantity) entries, or the placeholder list."""
    lists = detail.groupBy(*on).agg(
        sorted_entries(F.coalesce(F.col(category), F.lit(NO_DOSES_TYPE)), value).alias(name))
    joined = df.join(lists, list(on), "left")
    return joined.withColumn(name, F.coalesce(F.col(name), placeholder_breakdown()))
