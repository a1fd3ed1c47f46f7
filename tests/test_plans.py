"""Plan shape: cleaning is a single narrow projection and consolidation is one shuffle, no join."""

from __future__ import annotations

import re

from dailyseries.operators import cleaning, consolidate
from dailyseries.plans import audits, daily, regions
from dailyseries.session import stored_once
from dailyseries.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_does_not_shuffle(spark, sf_tiny):
    raw = tables.dose_feed(spark, sf_tiny)
    plan = _plan(cleaning.clean_doses(raw))
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_consolidation_is_one_shuffle_without_join(spark, sf_tiny):
    cases = cleaning.clean_cases(tables.case_feed(spark, sf_tiny))
    doses = cleaning.clean_doses(tables.dose_feed(spark, sf_tiny))
    daily = consolidate.consolidate_daily(cases, doses)
    assert "Join" not in daily._jdf.queryExecution().optimizedPlan().toString()
    physical = _plan(daily)
    assert physical.count("Exchange hashpartitioning") == 1
    scans = [line for line in physical.splitlines() if "FileScan parquet" in line]
    assert scans and all("extra" not in s and "file_id" not in s for s in scans)


PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def test_jobs_stay_in_the_jvm(spark, sf_tiny):
    from dailyseries.plans import audits, daily, regions

    jobs = [daily.daily_rows, daily.monthly_view, daily.correlation_study, daily.trend_series,
            daily.moving_average_7d, regions.daily_by_state, regions.top_units_by_doses,
            regions.approx_daily_dose_quantiles, audits.revised_dose_counts, audits.feed_file_reconciliation,
            audits.run_snapshot_rows, audits.cumulative_mismatch_days]
    for job in jobs:
        plan = _plan(job(spark, sf_tiny))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def _shuffles(df) -> int:
    """Shuffles by key in the plan, with joins that deal out both sides."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return plan.count("Exchange hashpartitioning")


def test_monthly_types_need_one_shuffle(spark, sf_tiny):
    assert _shuffles(daily.monthly_view(spark, sf_tiny)) == 1


def test_states_are_matched_to_months_not_days(spark, sf_tiny):
    plan = regions.monthly_by_state(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join"):]
    assert re.search(r"Aggregate \[unit_code#\d+, month#\d+, dose_type#\d+\]", joined)


def test_days_are_parsed_without_timestamps(spark, sf_tiny):
    for clean in (daily.cleaned_cases, daily.cleaned_doses):
        assert "timestamp" not in _plan(clean(spark, sf_tiny))


def test_stored_results_keep_rows_and_types(spark):
    df = spark.createDataFrame([("a", [("x", 1)]), (None, None)], "k string, v array<struct<t:string,n:bigint>>")
    kept = stored_once(df)
    assert kept.schema == df.schema and len(kept.inputFiles()) > 0
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.collect()))
