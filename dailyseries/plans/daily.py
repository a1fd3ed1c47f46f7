"""Jobs over the cleaned feeds and the consolidated daily table.

``daily_rows`` is the heart: clean both feeds, keep one case row per unit and
day, and attach each day's dose total and list. Every report here derives
from it or from its monthly rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries import schemas
from dailyseries.functions.text import render_breakdown
from dailyseries.operators import cleaning, consolidate, nested, ordering, rollups, study
from dailyseries.plans.reference_sql import correlation_sql, with_feeds
from dailyseries.session import computed_once
from dailyseries.sources import tables
from dailyseries.sources.collections import Store, overwrite_collection, read_collection, run_store

START_MONTH = "2020-12"


def cleaned_cases(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_cases(tables.case_feed(spark, folder))


def cleaned_doses(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_doses(tables.dose_feed(spark, folder))


def daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per unit and case day: cases, deaths, total doses and the sorted dose list."""
    return consolidate.consolidate_daily(cleaned_cases(spark, folder), cleaned_doses(spark, folder))


def dose_type_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rows flat, with doses summed by type: what rollups by dose type start from."""
    return consolidate.dose_type_days(cleaned_cases(spark, folder), cleaned_doses(spark, folder))


def monthly_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.monthly_types_view(dose_type_days(spark, folder))


def _stored(spark: SparkSession, df: DataFrame, store: Store | None, name: str, schema) -> DataFrame:
    store = store or run_store(spark)
    overwrite_collection(df, store, name)
    return read_collection(spark, store, name, schema)


def clean_cases(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Typed case rows, one per raw line; stored as the ``cases`` collection and read back."""
    return _stored(spark, cleaned_cases(spark, folder), store, "cases", schemas.CASES)


def clean_doses(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Typed dose rows with a valid count; stored as the ``doses`` collection and read back."""
    return _stored(spark, cleaned_doses(spark, folder), store, "doses", schemas.DOSES)


def consolidate_daily(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """The daily table, stored as the ``daily`` collection and read back."""
    return _stored(spark, daily_rows(spark, folder), store, "daily", schemas.DAILY)


def monthly_view(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_rows(spark, folder)


def cumulative_view(spark: SparkSession, folder: str, start: str = START_MONTH) -> DataFrame:
    return study.cumulative_view(monthly_rows(spark, folder), start)


def monthly_type_running_totals(spark: SparkSession, folder: str, start: str = START_MONTH) -> DataFrame:
    return (study.type_running_totals(monthly_rows(spark, folder), start)
            .select("unit_code", "month", "dose_type", "doses", "cum_type_doses"))


def correlation_study(spark: SparkSession, folder: str, start: str = START_MONTH,
                      types: list[str] | None = None) -> DataFrame:
    monthly = computed_once(monthly_rows(spark, folder))
    return study.correlation_study(monthly, start, types or study.STUDY_TYPES)


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    daily = computed_once(daily_rows(spark, folder).select(*_DAILY_FLAT))
    return study.trend_series(daily, rollups.monthly_totals(daily, by=["unit_code"]))


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.yearly_totals(daily_rows(spark, folder), by=["unit_code"])


def grand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.grand_totals(daily_rows(spark, folder))


def latest_day(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.latest_date(daily_rows(spark, folder), "day", by=["unit_code"])


def latest_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.latest_rows(computed_once(daily_rows(spark, folder)), "day")


_DAILY_FLAT = ["unit_code", "day", "new_cases", "new_deaths", "total_doses"]


def first_days(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return ordering.chronological(daily_rows(spark, folder).select(*_DAILY_FLAT), "day", n, then=["unit_code"])


def days_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """All daily rows with their place in time, for readers that page through the whole table."""
    return ordering.chronological(daily_rows(spark, folder).select(*_DAILY_FLAT), "day", then=["unit_code"])


def most_recent_days(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return ordering.most_recent(daily_rows(spark, folder).select(*_DAILY_FLAT), "day", n, then=["unit_code"])


def most_recent_months(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    monthly = rollups.monthly_totals(daily_rows(spark, folder).select(*_DAILY_FLAT), by=["unit_code"])
    return ordering.most_recent(monthly, "month", n, then=["unit_code"])


def most_recent_dose_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    doses = cleaned_doses(spark, folder).where(F.col("day").isNotNull()).select("day", "dose_type", "unit_code", "doses")
    return ordering.most_recent_detail(doses, "day", "dose_type", n, then=["unit_code", "doses"])


def unnest_daily_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return nested.unnest_breakdown(daily_rows(spark, folder).select("unit_code", "day", "breakdown"))


def render_breakdown_text(spark: SparkSession, folder: str) -> DataFrame:
    daily = daily_rows(spark, folder)
    return daily.select("unit_code", "day", render_breakdown("breakdown").alias("breakdown_text"))


def dose_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.category_totals(cleaned_doses(spark, folder))


def dose_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.group_placed(cleaned_doses(spark, folder), ["unit_code"],
                                 F.sum("doses").alias("total_doses"), F.count(F.lit(1)).alias("rows"))


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths and doses per unit and ISO week, with the number of reported days."""
    return rollups.weekly_totals(daily_rows(spark, folder))


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing averages of new cases and doses for every unit and case day."""
    return study.moving_average(daily_rows(spark, folder))


def total_doses_once_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sums day totals that a one-to-many join repeats on each dose row, counting each day once."""
    daily = daily_rows(spark, folder).select("unit_code", "day", "total_doses", "breakdown")
    fanned = daily.select("unit_code", "day", "total_doses", F.explode("breakdown").alias("_entry"))
    return rollups.sum_once_per_key(fanned, ["unit_code", "day"], "total_doses", by=["unit_code"])


# Reference SQL (DuckDB) for the jobs above.

CLEAN_CASES_SQL = with_feeds("SELECT * FROM clean_cases")
CLEAN_DOSES_SQL = with_feeds("SELECT * FROM clean_doses")
CONSOLIDATE_DAILY_SQL = with_feeds("SELECT * FROM daily")
MONTHLY_VIEW_SQL = with_feeds("SELECT * FROM monthly")
CUMULATIVE_VIEW_SQL = with_feeds(f"""
SELECT *, sum(total_doses) OVER w AS cum_doses, sum(new_cases) OVER w AS cum_cases,
       sum(new_deaths) OVER w AS cum_deaths
FROM monthly WHERE month >= '{START_MONTH}'
WINDOW w AS (PARTITION BY unit_code ORDER BY month)""")
MONTHLY_TYPE_RUNNING_TOTALS_SQL = with_feeds(f"""
SELECT unit_code, month, dose_type, doses,
       sum(doses) OVER (PARTITION BY unit_code, dose_type ORDER BY month) AS cum_type_doses
FROM monthly_entries WHERE month >= '{START_MONTH}'""")
YEARLY_TOTALS_SQL = with_feeds("""
SELECT unit_code, strftime(day, '%Y') AS year, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
       sum(total_doses) AS total_doses FROM daily GROUP BY ALL""")
GRAND_TOTALS_SQL = with_feeds("""
WITH t AS (SELECT COALESCE(sum(new_cases), 0)::BIGINT AS total_cases, COALESCE(sum(new_deaths), 0)::BIGINT AS total_deaths,
                  COALESCE(sum(total_doses), 0)::BIGINT AS total_doses FROM daily)
SELECT *, format('{:,}', total_cases) AS total_cases_text, format('{:,}', total_deaths) AS total_deaths_text,
       format('{:,}', total_doses) AS total_doses_text FROM t""")
LATEST_DAY_SQL = with_feeds("SELECT unit_code, max(day) AS latest_day FROM daily GROUP BY unit_code")
LATEST_DAY_ROWS_SQL = with_feeds("SELECT * FROM daily WHERE day = (SELECT max(day) FROM daily)")
DAYS_IN_ORDER_SQL = with_feeds("""
SELECT row_number() OVER (ORDER BY day, unit_code) AS position, unit_code, day, new_cases, new_deaths, total_doses FROM daily""")
FIRST_DAYS_SQL = with_feeds("""
SELECT CAST(row_number() OVER (ORDER BY day, unit_code) AS INTEGER) AS position, unit_code, day, new_cases,
       new_deaths, total_doses FROM daily ORDER BY day, unit_code LIMIT 30""")
MOST_RECENT_DAYS_SQL = with_feeds("""
SELECT CAST(row_number() OVER (ORDER BY day DESC, unit_code) AS INTEGER) AS position, unit_code, day, new_cases,
       new_deaths, total_doses FROM daily ORDER BY day DESC, unit_code LIMIT 20""")
MOST_RECENT_MONTHS_SQL = with_feeds("""
SELECT CAST(row_number() OVER (ORDER BY month DESC, unit_code) AS INTEGER) AS position, unit_code, month,
       new_cases, new_deaths, total_doses FROM monthly ORDER BY month DESC, unit_code LIMIT 20""")
MOST_RECENT_DOSE_ROWS_SQL = with_feeds("""
SELECT CAST(row_number() OVER (ORDER BY day DESC, dose_type ASC NULLS LAST, unit_code ASC NULLS LAST, doses)
            AS INTEGER) AS position, day, dose_type, unit_code, doses
FROM clean_doses WHERE day IS NOT NULL
ORDER BY day DESC, dose_type ASC NULLS LAST, unit_code ASC NULLS LAST, doses LIMIT 10""")
UNNEST_DAILY_BREAKDOWN_SQL = with_feeds("""
SELECT unit_code, day, e.dose_type AS dose_type, e.doses AS doses
FROM (SELECT unit_code, day, unnest(breakdown) AS e FROM daily)""")
RENDER_BREAKDOWN_TEXT_SQL = with_feeds("""
SELECT unit_code, day,
       '[' || array_to_string(list_transform(breakdown, lambda e: '[' || e.dose_type || ', ' || CAST(e.doses AS VARCHAR) || ']'), ', ')
       || ']' AS breakdown_text FROM daily""")
DOSE_TYPE_TOTALS_SQL = with_feeds("SELECT dose_type, sum(doses)::BIGINT AS doses FROM clean_doses GROUP BY dose_type")
DOSE_ROWS_PER_DAY_SQL = with_feeds("""
SELECT unit_code, day, sum(doses)::BIGINT AS total_doses, count(*) AS rows FROM clean_doses
WHERE day IS NOT NULL AND unit_code IS NOT NULL GROUP BY unit_code, day""")
TOTAL_DOSES_ONCE_PER_DAY_SQL = with_feeds("SELECT unit_code, sum(total_doses)::BIGINT AS total_doses FROM daily GROUP BY unit_code")
TREND_SERIES_SQL = with_feeds("""
SELECT unit_code, 'day' AS grain, strftime(day, '%Y-%m-%d') AS period, m.measure, m.value FROM daily,
  LATERAL (VALUES ('new_cases', new_cases), ('new_deaths', new_deaths), ('total_doses', total_doses)) m(measure, value)
UNION ALL
SELECT unit_code, 'month', month, m.measure, m.value FROM monthly,
  LATERAL (VALUES ('new_cases', new_cases), ('new_deaths', new_deaths), ('total_doses', total_doses)) m(measure, value)""")
CORRELATION_STUDY_SQL = with_feeds(correlation_sql("unit_code", "monthly", "monthly_entries", START_MONTH)
                                   .replace("\n, cum AS", "WITH cum AS", 1))
WEEKLY_TOTALS_SQL = with_feeds("""
SELECT unit_code, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(new_cases)::BIGINT AS new_cases,
       sum(new_deaths)::BIGINT AS new_deaths, sum(total_doses)::BIGINT AS total_doses, count(*) AS days
FROM daily GROUP BY ALL""")
MOVING_AVERAGE_7D_SQL = with_feeds("""
SELECT a.unit_code, a.day, sum(b.new_cases) / 7.0 AS new_cases_7d, sum(b.total_doses) / 7.0 AS total_doses_7d
FROM daily a JOIN daily b ON b.unit_code = a.unit_code AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.unit_code, a.day""")
