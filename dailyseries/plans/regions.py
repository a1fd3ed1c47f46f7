"""Jobs over state and municipality series, and the approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators import regions, rollups, study
from dailyseries.plans.daily import START_MONTH, cleaned_doses, daily_rows, dose_type_days
from dailyseries.plans.reference_sql import correlation_sql, with_feeds
from dailyseries.session import computed_once
from dailyseries.sources import tables


def state_daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    return regions.daily_types_by_state(dose_type_days(spark, folder), tables.units(spark, folder),
                                        tables.states(spark, folder))


def state_monthly_rows(spark: SparkSession, folder: str) -> DataFrame:
    return regions.monthly_types_by_state(dose_type_days(spark, folder), tables.units(spark, folder),
                                          tables.states(spark, folder))


def daily_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return state_daily_rows(spark, folder)


def monthly_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return state_monthly_rows(spark, folder)


def state_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's daily figures without the doses by type."""
    daily = daily_rows(spark, folder).select("unit_code", "day", *rollups.DAILY_MEASURES)
    placed = regions.with_state(daily, tables.units(spark, folder), tables.states(spark, folder))
    return placed.groupBy("uf", "day").agg(*[F.sum(m).alias(m) for m in rollups.DAILY_MEASURES])


def cumulative_by_state(spark: SparkSession, folder: str, start: str = START_MONTH) -> DataFrame:
    return study.cumulative_view(rollups.monthly_totals(state_daily_totals(spark, folder), by=["uf"]), start, by=["uf"])


def monthly_doses_by_type_state(spark: SparkSession, folder: str, start: str = START_MONTH) -> DataFrame:
    return (study.type_running_totals(state_monthly_rows(spark, folder), start, by=["uf"])
            .select("uf", "month", "dose_type", "doses", "cum_type_doses"))


def correlation_by_state(spark: SparkSession, folder: str, start: str = START_MONTH) -> DataFrame:
    monthly = computed_once(state_monthly_rows(spark, folder))
    return study.correlation_study(monthly, start, study.STUDY_TYPES, by=["uf"])


def trend_series_by_state(spark: SparkSession, folder: str) -> DataFrame:
    state_daily = computed_once(state_daily_totals(spark, folder))
    return study.trend_series(state_daily, rollups.monthly_totals(state_daily, by=["uf"]), by=["uf"])


def dose_type_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each dose type's share of a state's monthly doses."""
    return rollups.type_shares(state_monthly_rows(spark, folder), ["uf"]).select(
        "uf", "month", "dose_type", "doses", "share")


def municipality_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return regions.municipality_monthly_totals(daily_rows(spark, folder), tables.units(spark, folder))


def top_units_by_doses(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return regions.top_units_by_doses(daily_rows(spark, folder), tables.units(spark, folder),
                                      tables.states(spark, folder), n)


def dose_type_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return regions.dose_type_first_seen(cleaned_doses(spark, folder), tables.units(spark, folder),
                                        tables.states(spark, folder))


def approx_units_reporting_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return regions.approx_units_reporting(cleaned_doses(spark, folder))


def approx_daily_dose_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return regions.approx_daily_dose_quantiles(daily_rows(spark, folder), tables.units(spark, folder))


def incidence_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day cases, deaths and doses per 100,000 inhabitants of each state."""
    inhabitants = regions.state_inhabitants(tables.read_table(spark, folder, "state_population"), tables.states(spark, folder))
    return regions.incidence(state_daily_totals(spark, folder), inhabitants)


def lagged_correlation_by_state(spark: SparkSession, folder: str, start: str = START_MONTH, lags: int = 60) -> DataFrame:
    """After how many days deaths follow cases, and both respond to vaccination, in each state."""
    return regions.lagged_correlations(computed_once(state_daily_totals(spark, folder)), start, lags)


# Reference SQL (DuckDB) for the jobs above.

_STATE_CTES = """
, register AS (SELECT unit_code, arg_min(struct_pack(state_id := state_id, unit_name := unit_name,
                                                     municipality := municipality), unit_id) AS u
               FROM units GROUP BY unit_code),
ds_rows AS (SELECT s.uf, d.* FROM daily d JOIN register r ON r.unit_code = d.unit_code JOIN states s ON s.state_id = r.u.state_id),
ds_types AS (SELECT uf, day, e.dose_type AS dose_type, sum(e.doses)::BIGINT AS doses
             FROM (SELECT uf, day, unnest(breakdown) AS e FROM ds_rows) GROUP BY ALL),
daily_state AS (
  SELECT m.*, b.breakdown, m2.units FROM
    (SELECT uf, day, sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
            sum(total_doses)::BIGINT AS total_doses FROM ds_rows GROUP BY ALL) m
    JOIN (SELECT uf, day, list_sort(list(struct_pack(dose_type := dose_type, doses := doses))) AS breakdown
          FROM ds_types GROUP BY ALL) b USING (uf, day)
    JOIN (SELECT uf, day, count(*) AS units FROM ds_rows GROUP BY ALL) m2 USING (uf, day)),
ms_types AS (SELECT uf, strftime(day, '%Y-%m') AS month, dose_type, sum(doses)::BIGINT AS doses FROM ds_types GROUP BY ALL),
monthly_state AS (
  SELECT m.*, b.breakdown FROM
    (SELECT uf, strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
            sum(total_doses)::BIGINT AS total_doses FROM daily_state GROUP BY ALL) m
    JOIN (SELECT uf, month, list_sort(list(struct_pack(dose_type := dose_type, doses := doses))) AS breakdown
          FROM ms_types GROUP BY ALL) b USING (uf, month))
"""


def state_query(query: str) -> str:
    return with_feeds(_STATE_CTES.replace("\n, register AS", "WITH register AS", 1) + query)


DAILY_BY_STATE_SQL = state_query("SELECT uf, day, new_cases, new_deaths, total_doses, breakdown, units FROM daily_state")
MONTHLY_BY_STATE_SQL = state_query("SELECT uf, month, new_cases, new_deaths, total_doses, breakdown FROM monthly_state")
CUMULATIVE_BY_STATE_SQL = state_query(f"""
SELECT uf, month, new_cases, new_deaths, total_doses, sum(total_doses) OVER w AS cum_doses,
       sum(new_cases) OVER w AS cum_cases, sum(new_deaths) OVER w AS cum_deaths
FROM monthly_state WHERE month >= '{START_MONTH}' WINDOW w AS (PARTITION BY uf ORDER BY month)""")
MONTHLY_DOSES_BY_TYPE_STATE_SQL = state_query(f"""
SELECT uf, month, dose_type, doses, sum(doses) OVER (PARTITION BY uf, dose_type ORDER BY month) AS cum_type_doses
FROM ms_types WHERE month >= '{START_MONTH}'""")
TREND_SERIES_BY_STATE_SQL = state_query("""
SELECT uf, 'day' AS grain, strftime(day, '%Y-%m-%d') AS period, m.measure, m.value FROM daily_state,
  LATERAL (VALUES ('new_cases', new_cases), ('new_deaths', new_deaths), ('total_doses', total_doses)) m(measure, value)
UNION ALL
SELECT uf, 'month', month, m.measure, m.value FROM monthly_state,
  LATERAL (VALUES ('new_cases', new_cases), ('new_deaths', new_deaths), ('total_doses', total_doses)) m(measure, value)""")
MUNICIPALITY_MONTHLY_TOTALS_SQL = state_query("""
SELECT r.u.state_id AS state_id, r.u.municipality AS municipality, strftime(d.day, '%Y-%m') AS month,
       sum(d.new_cases)::BIGINT AS new_cases, sum(d.new_deaths)::BIGINT AS new_deaths,
       sum(d.total_doses)::BIGINT AS total_doses, count(DISTINCT d.unit_code) AS units
FROM daily d JOIN register r ON r.unit_code = d.unit_code GROUP BY ALL""")
TOP_UNITS_BY_DOSES_SQL = state_query("""
SELECT uf, rank, unit_code, unit_name, total_doses FROM (
  SELECT s.uf, CAST(row_number() OVER (PARTITION BY s.uf ORDER BY t.total_doses DESC, t.unit_code) AS INTEGER) AS rank,
         t.unit_code, r.u.unit_name AS unit_name, t.total_doses
  FROM (SELECT unit_code, sum(total_doses)::BIGINT AS total_doses FROM daily GROUP BY unit_code) t
  JOIN register r ON r.unit_code = t.unit_code JOIN states s ON s.state_id = r.u.state_id) WHERE rank <= 10""")
DOSE_TYPE_FIRST_SEEN_SQL = state_query("""
SELECT s.uf, d.dose_type, min(d.day) AS first_day, max(d.day) AS last_day, count(DISTINCT d.unit_code) AS units
FROM clean_doses d JOIN register r ON r.unit_code = d.unit_code JOIN states s ON s.state_id = r.u.state_id
WHERE d.day IS NOT NULL AND d.dose_type IS NOT NULL GROUP BY ALL""")


CORRELATION_BY_STATE_SQL = state_query(correlation_sql("uf", "monthly_state", "ms_types"))
DOSE_TYPE_SHARE_BY_MONTH_SQL = state_query("""
SELECT m.uf, m.month, e.dose_type, e.doses, CASE WHEN m.total_doses <> 0 THEN e.doses / m.total_doses END AS share
FROM (SELECT uf, month, total_doses, unnest(breakdown) AS e FROM monthly_state) m""")
INCIDENCE_BY_STATE_SQL = state_query("""
, people AS (SELECT uf, sum(inhabitants) AS n FROM state_population JOIN states USING (state_id) GROUP BY uf)
SELECT a.uf, a.day, CASE WHEN max(n) > 0 THEN sum(b.new_cases) * 100000 / max(n) END AS cases_per_100k,
       CASE WHEN max(n) > 0 THEN sum(b.new_deaths) * 100000 / max(n) END AS deaths_per_100k,
       CASE WHEN max(n) > 0 THEN sum(b.total_doses) * 100000 / max(n) END AS doses_per_100k
FROM daily_state a JOIN daily_state b ON b.uf = a.uf AND b.day BETWEEN a.day - 6 AND a.day LEFT JOIN people p ON p.uf = a.uf
GROUP BY a.uf, a.day""")
LAGGED_CORRELATION_BY_STATE_SQL = state_query(f"""
, lags AS (SELECT unnest(range(61))::INTEGER AS lag),
both_days AS (SELECT a.uf, lag, strftime(a.day, '%Y-%m') >= '{START_MONTH}' AS counts, a.new_cases AS c, a.total_doses AS v,
                     b.new_cases AS later_c, b.new_deaths AS later_d
              FROM daily_state a CROSS JOIN lags LEFT JOIN daily_state b ON b.uf = a.uf AND b.day = a.day + lag),
obs AS (SELECT uf, 'new_cases' AS x, 'new_deaths' AS y, lag, c::DOUBLE AS xv, later_d::DOUBLE AS yv FROM both_days
        UNION ALL SELECT uf, 'total_doses', 'new_cases', lag, CASE WHEN counts THEN v END, later_c FROM both_days
        UNION ALL SELECT uf, 'total_doses', 'new_deaths', lag, CASE WHEN counts THEN v END, later_d FROM both_days)
SELECT uf, x, y, lag, regr_count(yv, xv)::BIGINT AS n,
       CASE WHEN min(xv) FILTER (yv IS NOT NULL) < max(xv) FILTER (yv IS NOT NULL)
             AND min(yv) FILTER (xv IS NOT NULL) < max(yv) FILTER (xv IS NOT NULL) THEN corr(yv, xv) END AS r
FROM obs GROUP BY uf, x, y, lag""")
