"""Audit jobs: quarantined lines, duplicates, coverage, unknown codes, files and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.functions.counts import valid_count
from dailyseries.functions.dates import parse_dose_day
from dailyseries.operators import audit
from dailyseries.plans.daily import cleaned_cases, cleaned_doses
from dailyseries.plans.reference_sql import CASE_DAY_SQL, DOSE_DAY_SQL, VALID_COUNT_SQL, with_feeds
from dailyseries.sources import tables
from dailyseries.sources.collections import Store, overwrite_collection, read_collection, run_store
from dailyseries.sources.snapshots import resolve_snapshots as resolve


def _kept(spark: SparkSession, df: DataFrame, store: Store | None, name: str) -> DataFrame:
    store = store or run_store(spark)
    overwrite_collection(df, store, name)
    return read_collection(spark, store, name).select(*df.columns)


def quarantine_invalid_cases(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Problem case lines with their reason, stored in their own collection."""
    return _kept(spark, audit.quarantine_cases(tables.case_feed(spark, folder)), store, "quarantined_cases")


def quarantine_invalid_doses(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Dose lines cleaning drops or cannot place, with their reason, stored in their own collection."""
    return _kept(spark, audit.quarantine_doses(tables.dose_feed(spark, folder)), store, "quarantined_doses")


def duplicate_case_days(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_case_days(cleaned_cases(spark, folder))


def orphan_dose_days(spark: SparkSession, folder: str) -> DataFrame:
    return audit.orphan_dose_days(cleaned_cases(spark, folder), cleaned_doses(spark, folder))


def dose_coverage_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.dose_coverage(cleaned_cases(spark, folder), cleaned_doses(spark, folder))


def unmatched_unit_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unmatched_unit_codes(tables.case_feed(spark, folder), tables.dose_feed(spark, folder),
                                      tables.units(spark, folder))


def units_without_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audit.units_without_reports(tables.case_feed(spark, folder), tables.dose_feed(spark, folder),
                                       tables.units(spark, folder))


def cumulative_mismatch_days(spark: SparkSession, folder: str) -> DataFrame:
    return audit.cumulative_mismatch_days(cleaned_cases(spark, folder))


def case_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audit.case_reporting_gaps(cleaned_cases(spark, folder))


def dose_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.dose_label_audit(tables.dose_feed(spark, folder))


def feed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.feed_file_reconciliation(tables.feed_files(spark, folder), tables.case_feed(spark, folder),
                                          tables.dose_feed(spark, folder))


def late_rows_by_file(spark: SparkSession, folder: str, lag_days: int = 7) -> DataFrame:
    return audit.late_rows_by_file(tables.feed_files(spark, folder), cleaned_cases(spark, folder),
                                   cleaned_doses(spark, folder), lag_days)


def revised_dose_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.revised_dose_counts(tables.feed_files(spark, folder), cleaned_doses(spark, folder))


def resolve_snapshots(spark: SparkSession, folder: str, cutoff_hour: int = 16) -> DataFrame:
    return resolve(tables.feed_runs(spark, folder), tables.feed_files(spark, folder), cutoff_hour)


def run_snapshot_rows(spark: SparkSession, folder: str, cutoff_hour: int = 16) -> DataFrame:
    """Per run whose snapshot file is in the manifest: its lines, valid lines and valid doses."""
    runs = resolve(tables.feed_runs(spark, folder), tables.feed_files(spark, folder), cutoff_hour) \
        .where(F.col("file_id").isNotNull())
    wanted = runs.select("file_id").distinct()
    raw = tables.dose_feed(spark, folder).join(wanted, ["file_id"], "left_semi")
    doses = valid_count("quantity")
    valid = F.when(doses.isNotNull() & parse_dose_day("day_text").isNotNull(), doses)
    per_line = raw.groupBy("file_id", "line_no").agg(F.max(valid).alias("_doses"))
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_doses").alias("valid_lines"),
        F.coalesce(F.sum("_doses"), F.lit(0).cast("bigint")).alias("doses"))
    zero = F.lit(0).cast("bigint")
    return (runs.join(per_file, ["file_id"], "left")
            .select("run_id", "file_id", "snapshot_day", F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("valid_lines", zero).alias("valid_lines"), F.coalesce("doses", zero).alias("doses")))


# Reference SQL (DuckDB) for the jobs above.

def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '')"


QUARANTINE_INVALID_CASES_SQL = with_feeds(f"""
SELECT DISTINCT file_id, line_no, reason, unit_code, day_text, total_cases, new_cases, new_deaths FROM (
  SELECT *, CASE
    WHEN NOT {_present('day_text')} AND NOT {_present('unit_code')} AND NOT {_present('total_cases')}
         AND NOT {_present('new_cases')} AND NOT {_present('new_deaths')} THEN 'blank'
    WHEN ({CASE_DAY_SQL}) IS NULL THEN 'day'
    WHEN unit_code IS NULL THEN 'unit'
    WHEN ({_present('total_cases')} AND ({VALID_COUNT_SQL('total_cases')}) IS NULL)
      OR ({_present('new_cases')} AND ({VALID_COUNT_SQL('new_cases')}) IS NULL)
      OR ({_present('new_deaths')} AND ({VALID_COUNT_SQL('new_deaths')}) IS NULL) THEN 'count'
  END AS reason FROM cases_src) WHERE reason IS NOT NULL""")

QUARANTINE_INVALID_DOSES_SQL = with_feeds(f"""
SELECT DISTINCT file_id, line_no, reason, uf, unit_code, day_text, dose_label, quantity FROM (
  SELECT *, CASE WHEN _q IS NULL THEN 'quantity' WHEN ({DOSE_DAY_SQL}) IS NULL THEN 'day'
                 WHEN unit_code IS NULL THEN 'unit' END AS reason FROM doses_src) WHERE reason IS NOT NULL""")

DUPLICATE_CASE_DAYS_SQL = with_feeds("""
SELECT unit_code, day, count(*) AS lines, count(DISTINCT (total_cases, new_cases, new_deaths)) AS versions,
       max(struct_pack(t := total_cases, c := new_cases, d := new_deaths)).t AS kept_total_cases,
       max(struct_pack(t := total_cases, c := new_cases, d := new_deaths)).c AS kept_new_cases,
       max(struct_pack(t := total_cases, c := new_cases, d := new_deaths)).d AS kept_new_deaths
FROM clean_cases WHERE day IS NOT NULL AND unit_code IS NOT NULL GROUP BY unit_code, day HAVING count(*) > 1""")

ORPHAN_DOSE_DAYS_SQL = with_feeds("""
SELECT d.unit_code, d.day, count(*) AS dose_rows, sum(d.doses)::BIGINT AS doses FROM clean_doses d
WHERE d.day IS NOT NULL AND d.unit_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_cases c WHERE c.unit_code = d.unit_code AND c.day = d.day)
GROUP BY d.unit_code, d.day""")

DOSE_COVERAGE_BY_UNIT_SQL = with_feeds("""
, ck AS (SELECT DISTINCT unit_code, day FROM clean_cases WHERE day IS NOT NULL AND unit_code IS NOT NULL),
dk AS (SELECT unit_code, day, sum(doses) AS doses FROM clean_doses WHERE day IS NOT NULL AND unit_code IS NOT NULL
       GROUP BY ALL),
b AS (SELECT COALESCE(ck.unit_code, dk.unit_code) AS unit_code, ck.day IS NOT NULL AS hc, dk.day IS NOT NULL AS hd,
             dk.doses FROM ck FULL OUTER JOIN dk ON ck.unit_code = dk.unit_code AND ck.day = dk.day)
SELECT unit_code, count(*) FILTER (WHERE hc) AS case_days, count(*) FILTER (WHERE hc AND NOT hd) AS days_without_doses,
       count(*) FILTER (WHERE hd) AS dose_days, count(*) FILTER (WHERE hd AND NOT hc) AS dose_days_without_cases,
       COALESCE(sum(doses), 0)::BIGINT AS doses_all, COALESCE(sum(doses) FILTER (WHERE hc), 0)::BIGINT AS doses_kept
FROM b GROUP BY unit_code""".replace("\n, ck AS", "WITH ck AS", 1))

UNMATCHED_UNIT_CODES_SQL = """
SELECT feed, unit_code, count(*) AS lines FROM (
  SELECT 'casos' AS feed, unit_code FROM case_feed UNION ALL SELECT 'doses', unit_code FROM dose_feed) f
WHERE unit_code IS NOT NULL AND unit_code NOT IN (SELECT unit_code FROM units WHERE unit_code IS NOT NULL)
GROUP BY feed, unit_code"""

UNITS_WITHOUT_REPORTS_SQL = """
SELECT unit_id, unit_code, state_id FROM units u
WHERE NOT EXISTS (SELECT 1 FROM case_feed c WHERE c.unit_code = u.unit_code)
  AND NOT EXISTS (SELECT 1 FROM dose_feed d WHERE d.unit_code = u.unit_code)"""

CUMULATIVE_MISMATCH_DAYS_SQL = with_feeds("""
SELECT unit_code, day, previous_day, total_cases, expected_total FROM (
  SELECT unit_code, day, best.t AS total_cases, lag(day) OVER w AS previous_day,
         lag(best.t) OVER w + best.c AS expected_total
  FROM case_days WINDOW w AS (PARTITION BY unit_code ORDER BY day))
WHERE previous_day IS NOT NULL AND total_cases <> expected_total""")

CASE_REPORTING_GAPS_SQL = with_feeds("""
SELECT unit_code, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_reported,
       (max(day) - min(day) + 1 - count(DISTINCT day))::BIGINT AS days_missing
FROM clean_cases WHERE day IS NOT NULL AND unit_code IS NOT NULL GROUP BY unit_code""")

DOSE_LABEL_AUDIT_SQL = f"""
SELECT dose_label, count(*) AS lines, count({VALID_COUNT_SQL('quantity')}) AS valid_lines,
       COALESCE(dose_label IN ('1º DOSE', '2º DOSE', 'ÚNICA', '1º DOSE ADICIONAL', '2º DOSE ADICIONAL',
                               '3º DOSE ADICIONAL', '4º DOSE ADICIONAL'), false) AS canonical
FROM dose_feed GROUP BY dose_label"""

FEED_FILE_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT 'casos' AS src, file_id, line_no, count(*) AS n FROM case_feed GROUP BY ALL
  UNION ALL SELECT 'doses', file_id, line_no, count(*) FROM dose_feed GROUP BY ALL),
listed AS (
  SELECT f.file_id, f.kind, count(l.line_no) AS lines, COALESCE(sum(l.n - 1), 0)::BIGINT AS copies,
         max(l.line_no) AS max_line
  FROM feed_files f LEFT JOIN lines l ON l.file_id = f.file_id AND l.src = f.kind GROUP BY f.file_id, f.kind),
unlisted AS (
  SELECT file_id, NULL::VARCHAR AS kind, count(DISTINCT line_no) AS lines, (sum(n) - count(DISTINCT line_no))::BIGINT AS copies,
         max(line_no) AS max_line
  FROM lines WHERE file_id NOT IN (SELECT file_id FROM feed_files) GROUP BY file_id)
SELECT * FROM listed UNION ALL SELECT * FROM unlisted"""

LATE_ROWS_BY_FILE_SQL = with_feeds("""
, dl AS (SELECT DISTINCT file_id, line_no, day FROM (SELECT file_id, line_no, day FROM clean_cases
          UNION ALL SELECT file_id, line_no, day FROM clean_doses) WHERE day IS NOT NULL)
SELECT f.file_id, f.kind, f.published_on, count(*) AS lines,
       count(*) FILTER (WHERE f.published_on - dl.day > 7) AS late_lines, max(f.published_on - dl.day)::INTEGER AS max_lag_days
FROM dl JOIN feed_files f ON f.file_id = dl.file_id GROUP BY f.file_id, f.kind, f.published_on""".replace("\n, dl AS", "WITH dl AS", 1))

REVISED_DOSE_COUNTS_SQL = with_feeds("""
, lines AS (SELECT DISTINCT * FROM clean_doses WHERE day IS NOT NULL AND unit_code IS NOT NULL AND dose_type IS NOT NULL),
pf AS (SELECT l.unit_code, l.day, l.dose_type, l.file_id, f.received_at, sum(l.doses) AS doses
       FROM lines l JOIN feed_files f ON f.file_id = l.file_id GROUP BY ALL)
SELECT unit_code, day, dose_type, count(*) AS files,
       arg_min(doses, (received_at, file_id))::BIGINT AS first_doses, arg_max(doses, (received_at, file_id))::BIGINT AS last_doses
FROM pf GROUP BY unit_code, day, dose_type HAVING count(*) > 1 AND min(doses) <> max(doses)""".replace("\n, lines AS", "WITH lines AS", 1))

RESOLVE_SNAPSHOTS_SQL = """
WITH r AS (SELECT run_id, channel, CAST(run_at - INTERVAL 16 HOUR AS DATE) AS snapshot_day FROM feed_runs),
n AS (SELECT *, strftime(snapshot_day, '%Y/%m/%Y%m%d') || '_doses_' || channel || '.csv' AS file_name FROM r)
SELECT n.run_id, n.channel, n.snapshot_day, n.file_name, 'https://feeds.example.org/uploads/' || n.file_name AS uri,
       f.file_id
FROM n LEFT JOIN (SELECT file_name, arg_max(file_id, (received_at, file_id)) AS file_id FROM feed_files
                  WHERE kind = 'doses' GROUP BY file_name) f ON f.file_name = n.file_name"""

RUN_SNAPSHOT_ROWS_SQL = with_feeds(f"""
, r AS (SELECT run_id, CAST(run_at - INTERVAL 16 HOUR AS DATE) AS snapshot_day, channel FROM feed_runs),
ff AS (SELECT file_name, arg_max(file_id, (received_at, file_id)) AS file_id FROM feed_files
       WHERE kind = 'doses' GROUP BY file_name),
rf AS (SELECT r.run_id, r.snapshot_day, f.file_id FROM r JOIN ff f
       ON f.file_name = strftime(r.snapshot_day, '%Y/%m/%Y%m%d') || '_doses_' || r.channel || '.csv'),
dl AS (SELECT file_id, line_no, max(CASE WHEN _q IS NOT NULL AND ({DOSE_DAY_SQL}) IS NOT NULL THEN _q END) AS d
       FROM doses_src GROUP BY file_id, line_no),
pf AS (SELECT file_id, count(*) AS lines, count(d) AS valid_lines, COALESCE(sum(d), 0)::BIGINT AS doses FROM dl GROUP BY file_id)
SELECT rf.run_id, rf.file_id, rf.snapshot_day, COALESCE(pf.lines, 0) AS lines, COALESCE(pf.valid_lines, 0) AS valid_lines,
       COALESCE(pf.doses, 0)::BIGINT AS doses
FROM rf LEFT JOIN pf ON pf.file_id = rf.file_id""".replace("\n, r AS", "WITH r AS", 1))
