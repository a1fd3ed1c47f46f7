"""Totals over days, months, years, dose types and the whole table.

Every rollup is one ``groupBy().agg()``, which Spark combines map-side before
the shuffle, so a hot series or state ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.functions.dates import period_key
from dailyseries.functions.text import breakdown_entry, format_count

DAILY_MEASURES = ("new_cases", "new_deaths", "total_doses")


def key_totals(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key: doses per day, or per dose type over all time."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def daily_totals(df: DataFrame, day: str = "day", value: str = "doses", by: Sequence[str] = ()) -> DataFrame:
    """Doses of all types per day (and series)."""
    return key_totals(df, [*by, day], value, "total_doses")


def category_totals(df: DataFrame, category: str = "dose_type", value: str = "doses") -> DataFrame:
    """Doses per dose type over all time; the type is compared exactly, NULL is its own group."""
    return key_totals(df, [category], value)


def grand_totals(df: DataFrame, measures: dict[str, str] | None = None) -> DataFrame:
    """Exactly one row of overall sums (0 over no rows), as numbers and as text with thousands commas."""
    measures = measures or {"total_cases": "new_cases", "total_deaths": "new_deaths",
                            "total_doses": "total_doses"}
    sums = df.agg(*[F.coalesce(F.sum(src), F.lit(0).cast("bigint")).alias(name)
                    for name, src in measures.items()])
    return sums.select(*measures, *[format_count(name).alias(f"{name}_text") for name in measures])


def latest_date(df: DataFrame, col: str = "day", by: Sequence[str] = (), name: str = "latest_day") -> DataFrame:
    """Freshness: the greatest date per series (or overall)."""
    return df.groupBy(*by).agg(F.max(col).alias(name))


def latest_rows(df: DataFrame, col: str = "day") -> DataFrame:
    """All rows at the greatest value of ``col``: a semi join with the one-row maximum."""
    top = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(top), [col], "left_semi").select(*df.columns)


def period_totals(df: DataFrame, grain: str, day: str = "day",
                  measures: Sequence[str] = DAILY_MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """Sums per series and calendar month (``yyyy-MM``) or year (``yyyy``)."""
    return (df.groupBy(*by, period_key(day, grain).alias(grain))
              .agg(*[F.sum(m).alias(m) for m in measures]))


def yearly_totals(df: DataFrame, day: str = "day", measures: Sequence[str] = DAILY_MEASURES,
                  by: Sequence[str] = ()) -> DataFrame:
    return period_totals(df, "year", day, measures, by)


def monthly_totals(df: DataFrame, day: str = "day", measures: Sequence[str] = DAILY_MEASURES,
                   by: Sequence[str] = ()) -> DataFrame:
    return period_totals(df, "month", day, measures, by)


def monthly_category_totals(df: DataFrame, day: str = "day", breakdown: str = "breakdown",
                            by: Sequence[str] = ()) -> DataFrame:
    """Nested quantities summed per series, month and dose type."""
    return (df.select(*by, period_key(day, "month").alias("month"), F.inline(breakdown))
              .groupBy(*by, "month", "dose_type").agg(F.sum("doses").alias("doses")))


def rollup_with_breakdown(df: DataFrame, keys: Sequence[str], period,
                          measures: Sequence[str] = ("new_cases", "new_deaths"),
                          breakdown: str = "breakdown", row_count: str | None = None) -> DataFrame:
    """Rolls rows carrying a dose list up to ``keys`` plus a period column (``_period``).

    Measures are summed, the dose lists are re-summed per type, and
    ``total_doses`` is the sum of the entries. It runs as two map-side-combined
    aggregations and no join: every row is exploded into its entries, and its
    measures ride on its first entry so they are counted once. ``row_count``
    names an optional column counting the source rows.
    """
    first = F.col("_pos") == 0
    entries = (df.select(*keys, period.alias("_period"), *measures, F.posexplode(breakdown).alias("_pos", "_entry"))
               .select(*keys, "_period", *[F.when(first, F.col(m)).alias(m) for m in measures],
                       F.when(first, F.lit(1).cast("bigint")).alias("days"), "_entry.*"))
    return rollup_types(entries, keys, F.col("_period"), measures, breakdown, row_count)


def rollup_types(rows: DataFrame, keys: Sequence[str], period,
                 measures: Sequence[str] = ("new_cases", "new_deaths"),
                 breakdown: str = "breakdown", row_count: str | None = None) -> DataFrame:
    """``rollup_with_breakdown`` for flat rows of measures, ``days``, ``dose_type`` and ``doses``.

    Measures and ``days`` stand on one row of each day and are NULL on its
    others. Rows without a dose type add nothing to the list.
    """
    counted = [*measures, "days"] if row_count else list(measures)
    per_type = (rows.groupBy(*keys, period.alias("_period"), "dose_type")
                .agg(*[F.sum(m).alias(m) for m in ("doses", *counted)]))
    zero = F.lit(0).cast("bigint")
    entry = F.when(F.col("dose_type").isNotNull(), breakdown_entry("dose_type", "doses"))
    out = (per_type.groupBy(*keys, "_period")
           .agg(*[F.coalesce(F.sum(m), zero).alias(m) for m in counted],
                F.sum("doses").alias("total_doses"),
                F.sort_array(F.collect_list(entry)).alias(breakdown)))
    return out.withColumnRenamed("days", row_count) if row_count else out


def monthly_types_view(type_days: DataFrame, by: Sequence[str] = ("unit_code",)) -> DataFrame:
    """``monthly_view`` from flat rows by dose type."""
    out = rollup_types(type_days, by, F.col("month"))
    return out.select(*by, F.col("_period").alias("month"), "new_cases", "new_deaths", "total_doses", "breakdown")


def monthly_view(daily: DataFrame, by: Sequence[str] = ("unit_code",), day: str = "day") -> DataFrame:
    """One row per series and month with summed measures and the dose list re-summed by type."""
    out = rollup_with_breakdown(daily, by, period_key(day, "month"))
    return out.select(*by, F.col("_period").alias("month"), "new_cases", "new_deaths", "total_doses", "breakdown")


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; dropping the count leaves the distinct keys."""
    return df.groupBy(*keys).count().withColumnRenamed("count", "rows")


def sum_once_per_key(df: DataFrame, keys: Sequence[str], value: str, by: Sequence[str] = ()) -> DataFrame:
    """Sums a value a join has repeated, counting each key once (not ``sum(DISTINCT value)``)."""
    once = df.groupBy(*keys).agg(F.first(value, ignorenulls=True).alias(value))
    return once.groupBy(*by).agg(F.sum(value).alias(value))


def weekly_totals(daily: DataFrame, by: Sequence[str] = ("unit_code",),
                  measures: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """Sums per series and ISO week (weeks start on Monday), with the number of daily rows."""
    week = F.date_trunc("week", F.col("day")).cast("date").alias("week_start")
    return daily.groupBy(*by, week).agg(*[F.sum(m).alias(m) for m in measures],
                                        F.count(F.lit(1)).alias("days"))


def type_shares(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each dose type's share of its period's doses; NULL when the period has no doses."""
    entries = monthly.select(*by, "month", "total_doses", F.inline("breakdown"))
    return entries.select(*by, "month", "dose_type", "doses",
                          F.try_divide(F.col("doses").cast("double"), F.col("total_doses").cast("double"))
                          .alias("share"))
