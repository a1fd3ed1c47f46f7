"""DuckDB building blocks that state the cleaning rules in SQL.

The jobs' reference queries start from these common table expressions: the
feeds cleaned by the same rules the Spark operators apply, and the daily
consolidation built from them. The feed tables are expected as views named
after them.
"""

from __future__ import annotations

from dailyseries.functions.dates import LONG_MONTHS, SHORT_MONTHS
from dailyseries.operators import study


def _month_case(token: str, names: list[str]) -> str:
    arms = " ".join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(names, start=1))
    return f"CASE lower({token}) {arms} END"


def _trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _count(expr: str, sql_type: str = "BIGINT") -> str:
    t = _trim(expr)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END"


def _make_day(y: str, m: str, d: str) -> str:
    return (f"CASE WHEN TRY_CAST({y} AS INTEGER) >= 1 THEN TRY_CAST({y} || '-' || lpad(CAST({m} AS VARCHAR), 2, '0')"
            f" || '-' || lpad({d}, 2, '0') AS DATE) END")


_SHORT = "^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4})$"
_NUM = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_LONG = "^([0-9]{1,2}) de (\\S+) de ([0-9]{4})$"

CASE_DAY_SQL = (
    f"CASE WHEN regexp_matches(_dt, '{_SHORT}') THEN "
    + _make_day(f"regexp_extract(_dt, '{_SHORT}', 3)",
                _month_case(f"regexp_extract(_dt, '{_SHORT}', 2)", SHORT_MONTHS),
                f"regexp_extract(_dt, '{_SHORT}', 1)")
    + " END"
)

DOSE_DAY_SQL = (
    f"CASE WHEN regexp_matches(_dt, '{_NUM}') THEN "
    + _make_day(f"regexp_extract(_dt, '{_NUM}', 3)", f"regexp_extract(_dt, '{_NUM}', 1)",
                f"regexp_extract(_dt, '{_NUM}', 2)")
    + f" WHEN regexp_matches(_dt, '{_LONG}') THEN "
    + _make_day(f"regexp_extract(_dt, '{_LONG}', 3)",
                _month_case(f"regexp_extract(_dt, '{_LONG}', 2)", LONG_MONTHS),
                f"regexp_extract(_dt, '{_LONG}', 1)")
    + " END"
)

VALID_COUNT_SQL = _count

# clean_cases, clean_doses, case_days (one row per unit and day), dose_days and daily.
FEED_CTES = f"""
cases_src AS (SELECT *, {_trim('day_text')} AS _dt FROM case_feed),
clean_cases AS (
  SELECT file_id, line_no, uf, unit_code, {CASE_DAY_SQL} AS day,
         COALESCE({_count('total_cases')}, 0) AS total_cases,
         COALESCE({_count('new_cases')}, 0) AS new_cases,
         COALESCE({_count('new_deaths')}, 0) AS new_deaths
  FROM cases_src),
doses_src AS (SELECT *, {_trim('day_text')} AS _dt, {_count('quantity')} AS _q FROM dose_feed),
clean_doses AS (
  SELECT file_id, line_no, uf, unit_code, {DOSE_DAY_SQL} AS day, dose_label AS dose_type, _q AS doses
  FROM doses_src WHERE _q IS NOT NULL),
case_days AS (
  SELECT unit_code, day, max(struct_pack(t := total_cases, c := new_cases, d := new_deaths)) AS best
  FROM clean_cases WHERE day IS NOT NULL AND unit_code IS NOT NULL GROUP BY unit_code, day),
dose_days AS (
  SELECT unit_code, day, sum(doses)::BIGINT AS total_doses,
         list_sort(list(struct_pack(dose_type := COALESCE(dose_type, ''), doses := doses))) AS breakdown
  FROM clean_doses WHERE day IS NOT NULL AND unit_code IS NOT NULL GROUP BY unit_code, day),
daily AS (
  SELECT c.unit_code, c.day, c.best.c AS new_cases, c.best.d AS new_deaths,
         COALESCE(d.total_doses, 0)::BIGINT AS total_doses,
         COALESCE(d.breakdown, [struct_pack(dose_type := '', doses := 0::BIGINT)]) AS breakdown
  FROM case_days c LEFT JOIN dose_days d ON c.unit_code = d.unit_code AND c.day = d.day),
monthly_entries AS (
  SELECT unit_code, strftime(day, '%Y-%m') AS month, e.dose_type AS dose_type, sum(e.doses)::BIGINT AS doses
  FROM (SELECT unit_code, day, unnest(breakdown) AS e FROM daily) GROUP BY ALL),
monthly AS (
  SELECT m.unit_code, m.month, m.new_cases, m.new_deaths, m.total_doses, b.breakdown
  FROM (SELECT unit_code, strftime(day, '%Y-%m') AS month, sum(new_cases)::BIGINT AS new_cases,
               sum(new_deaths)::BIGINT AS new_deaths, sum(total_doses)::BIGINT AS total_doses
        FROM daily GROUP BY ALL) m
  JOIN (SELECT unit_code, month, list_sort(list(struct_pack(dose_type := dose_type, doses := doses))) AS breakdown
        FROM monthly_entries GROUP BY ALL) b ON m.unit_code = b.unit_code AND m.month = b.month)
"""


def with_feeds(query: str) -> str:
    """A full reference query: the feed CTEs followed by ``query``'s own CTEs and SELECT."""
    query = query.strip()
    if query.upper().startswith("WITH "):
        return f"WITH {FEED_CTES.strip()},\n{query[5:]}"
    return f"WITH {FEED_CTES.strip()}\n{query}"


def correlation_sql(key: str, monthly: str, types: str, start: str = "2020-12") -> str:
    """CTEs and SELECT of the correlation study per ``key`` over a monthly CTE and its per-type CTE."""
    specs = [("all", None, "new_cases", "new_deaths")]
    specs += [("since", None, x, y) for x, y in study.SINCE_PAIRS]
    specs += [("type", t, x, y) for t in study.STUDY_TYPES for x, y in study.TYPE_PAIRS]
    spec_rows = ", ".join(
        f"('{s}', {'NULL' if t is None else repr(t)}, '{x}', '{y}')" for s, t, x, y in specs)
    since = " UNION ALL ".join(
        f"SELECT {key}, 'since', NULL, '{x}', '{y}', {x}::DOUBLE, {y}::DOUBLE FROM cum" for x, y in study.SINCE_PAIRS)
    return f"""
, cum AS (SELECT *, sum(total_doses) OVER w AS cum_doses, sum(new_cases) OVER w AS cum_cases,
                 sum(new_deaths) OVER w AS cum_deaths FROM {monthly} WHERE month >= '{start}'
          WINDOW w AS (PARTITION BY {key} ORDER BY month)),
typed AS (SELECT t.{key}, t.dose_type, sum(t.doses) OVER (PARTITION BY t.{key}, t.dose_type ORDER BY t.month) AS cum_type_doses,
                 t.month FROM {types} t WHERE t.month >= '{start}'),
typed2 AS (SELECT typed.*, m.new_cases, m.new_deaths FROM typed JOIN {monthly} m ON m.{key} = typed.{key} AND m.month = typed.month
           WHERE typed.dose_type IN ('1º DOSE', '2º DOSE', '1º DOSE ADICIONAL')),
obs AS (
  SELECT {key}, 'all' AS scope, NULL::VARCHAR AS dose_type, 'new_cases' AS x, 'new_deaths' AS y,
         new_cases::DOUBLE AS xv, new_deaths::DOUBLE AS yv FROM {monthly}
  UNION ALL {since}
  UNION ALL SELECT {key}, 'type', dose_type, 'cum_type_doses', 'new_cases', cum_type_doses::DOUBLE, new_cases::DOUBLE FROM typed2
  UNION ALL SELECT {key}, 'type', dose_type, 'cum_type_doses', 'new_deaths', cum_type_doses::DOUBLE, new_deaths::DOUBLE FROM typed2),
specs AS (SELECT * FROM (VALUES {spec_rows}) v(scope, dose_type, x, y)),
keys AS (SELECT DISTINCT {key} FROM {monthly}),
stats AS (SELECT {key}, scope, dose_type, x, y, regr_count(yv, xv) AS n,
                 regr_sxy(yv, xv) / NULLIF(sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)), 0) AS r
          FROM obs GROUP BY ALL)
SELECT k.{key}, s.scope, s.dose_type, s.x, s.y, COALESCE(st.n, 0)::BIGINT AS n, st.r
FROM keys k CROSS JOIN specs s LEFT JOIN stats st ON st.{key} = k.{key} AND st.scope = s.scope
  AND st.dose_type IS NOT DISTINCT FROM s.dose_type AND st.x = s.x AND st.y = s.y"""


