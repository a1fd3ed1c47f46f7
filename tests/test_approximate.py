"""Approximate summaries stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dailyseries.plans import daily, regions
from dailyseries.sources import tables


def test_units_estimate_within_five_percent(spark, sf_small):
    est = regions.approx_units_reporting_per_month(spark, sf_small)
    doses = daily.cleaned_doses(spark, sf_small).where("uf IS NOT NULL AND day IS NOT NULL AND unit_code IS NOT NULL")
    exact = doses.groupBy("uf", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.countDistinct("unit_code").alias("exact"))
    rows = est.join(exact, ["uf", "month"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["exact"] is not None and r["units_estimate"] is not None
        assert abs(r["units_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_within_rank_error(spark, sf_small):
    got = {(r["state_id"], r["month"]): r for r in regions.approx_daily_dose_quantiles(spark, sf_small).collect()}
    rows = daily.daily_rows(spark, sf_small).join(tables.units(spark, sf_small).select("unit_code", "state_id"),
                                                  ["unit_code"])
    groups = rows.groupBy("state_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sort_array(F.collect_list("total_doses")).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        values, n = g["v"], len(g["v"])
        r = got[(g["state_id"], g["month"])]
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "median_doses"), (0.9, "p90_doses")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(rank - target) <= slack for rank in ranks)
