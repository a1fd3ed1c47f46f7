"""Jobs that judge the series: how sure, when they turned, what is still to come, and from how many units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyseries.operators import spans, study, waves
from dailyseries.plans.daily import START_MONTH, cleaned_cases, cleaned_doses
from dailyseries.plans.reference_sql import with_feeds
from dailyseries.plans.regions import state_daily_totals, state_monthly_rows, state_query
from dailyseries.session import computed_once
from dailyseries.sources import tables
from dailyseries.sources.collections import Store, overwrite_collection, read_collection, run_store
from dailyseries.sources.snapshots import nearest_available


def correlation_intervals_by_state(spark: SparkSession, folder: str, start: str = START_MONTH) -> DataFrame:
    """The correlation study of each state with a 95% interval beside every correlation."""
    monthly = computed_once(state_monthly_rows(spark, folder))
    return study.correlation_study(monthly, start, by=["uf"], intervals=True)


def turning_points_by_state(spark: SparkSession, folder: str, reach: int = 28) -> DataFrame:
    """The days on which cases, deaths and doses of each state peaked or bottomed out."""
    return waves.turning_points(computed_once(state_daily_totals(spark, folder)), reach)


def nowcast_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The final cases and deaths to expect for each state's latest 60 days."""
    return waves.nowcast(tables.feed_files(spark, folder), cleaned_cases(spark, folder),
                         tables.units(spark, folder), tables.states(spark, folder))


def units_reporting_by_span(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Distinct units that reported doses in each state over any span of months.

    One summary for each state and month is stored as ``monthly_units``, and all spans are answered from these.
    """
    store = store or run_store(spark)
    overwrite_collection(spans.monthly_unit_summaries(cleaned_doses(spark, folder)), store, "monthly_units")
    return spans.units_over_spans(read_collection(spark, store, "monthly_units"))


def nearest_available_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """For each scheduled run, the newest dose snapshot of its channel that had arrived by then."""
    return nearest_available(tables.feed_runs(spark, folder), tables.feed_files(spark, folder))


# Reference SQL (DuckDB) for the jobs above. The intervals and the estimates of distinct units are tested by their error.

TURNING_POINTS_BY_STATE_SQL = state_query("""
, span AS (SELECT uf, min(day) AS a, max(day) AS b FROM daily_state GROUP BY uf),
cal AS (SELECT uf, CAST(unnest(generate_series(a + 6, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span WHERE a + 6 <= b),
long AS (SELECT uf, day, m.measure, m.value FROM daily_state,
           LATERAL (VALUES ('new_cases', new_cases), ('new_deaths', new_deaths), ('total_doses', total_doses)) m(measure, value)),
names AS (SELECT unnest(['new_cases', 'new_deaths', 'total_doses']) AS measure),
v AS (SELECT c.uf, n.measure, c.day, COALESCE(sum(l.value), 0)::BIGINT AS value FROM cal c CROSS JOIN names n
      LEFT JOIN long l ON l.uf = c.uf AND l.measure = n.measure AND l.day BETWEEN c.day - 6 AND c.day GROUP BY ALL),
near AS (SELECT a.uf, a.measure, a.day, a.value, count(*) FILTER (b.day < a.day) AS before, count(*) FILTER (b.day > a.day) AS after,
           bool_and(CASE WHEN b.day < a.day THEN a.value > b.value ELSE a.value >= b.value END) AS peak,
           bool_and(CASE WHEN b.day < a.day THEN a.value < b.value ELSE a.value <= b.value END) AS trough
         FROM v a JOIN v b ON b.uf = a.uf AND b.measure = a.measure AND b.day <> a.day AND b.day BETWEEN a.day - 28 AND a.day + 28 GROUP BY ALL)
SELECT uf, measure, day, CASE WHEN peak THEN 'peak' ELSE 'trough' END AS turn, value FROM near
WHERE before = 28 AND after = 28 AND (peak OR trough)""")

# Merges the files anew for every delay, by the plain rule.
NOWCAST_BY_STATE_SQL = with_feeds("""WITH register AS (SELECT unit_code, arg_min(state_id, unit_id) AS state_id FROM units GROUP BY unit_code),
placed AS (SELECT r.unit_code, s.uf FROM register r JOIN states s USING (state_id)),
cl AS (SELECT p.uf, c.unit_code, c.day, c.total_cases, c.new_cases, c.new_deaths, f.received_at, f.file_id, f.published_on,
              (SELECT max(published_on) FROM feed_files) - c.day AS age
       FROM clean_cases c JOIN feed_files f USING (file_id) JOIN placed p ON p.unit_code = c.unit_code WHERE c.day IS NOT NULL),
ks AS (SELECT unnest(range(60))::INTEGER AS k UNION ALL SELECT 1000000),
known AS (SELECT k, uf, unit_code, day, age, arg_max(struct_pack(c := new_cases, d := new_deaths), (received_at, file_id, total_cases, new_cases, new_deaths)) AS v
          FROM cl JOIN ks ON published_on <= day + k GROUP BY ALL),
old AS (SELECT k, uf, sum(v.c) AS new_cases, sum(v.d) AS new_deaths FROM known WHERE age >= 60 GROUP BY ALL),
shares AS (SELECT n.uf, ks.k, CASE WHEN n.new_cases <> 0 THEN COALESCE(o.new_cases, 0) / n.new_cases END AS new_cases,
                  CASE WHEN n.new_deaths <> 0 THEN COALESCE(o.new_deaths, 0) / n.new_deaths END AS new_deaths
           FROM old n CROSS JOIN ks LEFT JOIN old o ON o.uf = n.uf AND o.k = ks.k WHERE n.k = 1000000),
young AS (SELECT uf, day, age, sum(v.c)::BIGINT AS new_cases, sum(v.d)::BIGINT AS new_deaths FROM known WHERE k = 1000000 AND age BETWEEN 0 AND 59 GROUP BY ALL)
SELECT y.uf, y.day, m.measure, m.reported, m.share AS known_share, CASE WHEN m.share <> 0 THEN m.reported / m.share END AS estimate
FROM young y LEFT JOIN shares s ON s.uf = y.uf AND s.k = y.age,
  LATERAL (VALUES ('new_cases', y.new_cases, s.new_cases), ('new_deaths', y.new_deaths, s.new_deaths)) m(measure, reported, share)""")

NEAREST_AVAILABLE_SNAPSHOT_SQL = """
WITH r AS (SELECT run_id, channel, run_at, CAST(run_at - INTERVAL 16 HOUR AS DATE) AS snapshot_day FROM feed_runs),
best AS (SELECT r.run_id, arg_max(struct_pack(i := f.file_id, p := f.published_on), (f.published_on, f.received_at, f.file_id)) AS f
         FROM r JOIN feed_files f ON f.kind = 'doses' AND f.channel = r.channel AND f.published_on <= r.snapshot_day AND f.received_at <= r.run_at
         GROUP BY r.run_id)
SELECT r.run_id, r.channel, r.snapshot_day, f.i AS file_id, f.p AS published_on, CAST(r.snapshot_day - f.p AS INTEGER) AS age_days
FROM r LEFT JOIN best USING (run_id)"""
