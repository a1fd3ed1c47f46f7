"""Data-quality audits of the raw feeds and of what consolidation keeps or loses.

Each audit reduces rows to keys before any join: lines to (unit, day) keys,
keys to per-unit counts. Joins therefore meet already-aggregated inputs that
share their hash partitioning, and anti joins run on distinct keys only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.counts import is_present, valid_count
from dailyseries.functions.dates import parse_case_day, parse_dose_day
from dailyseries.operators.cleaning import group_placed
from dailyseries.operators.consolidate import case_days
from dailyseries.operators.matching import nearest_codes
from dailyseries.schemas import CANONICAL_DOSE_LABELS

def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _first_reason(*checks: tuple[str, Column]) -> Column:
    out = None
    for reason, cond in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def quarantine_cases(raw: DataFrame) -> DataFrame:
    """Case lines with a problem and its first reason: blank, day, unit or count.

    Copies of a line (same file and line number) appear once.
    """
    counts = ["total_cases", "new_cases", "new_deaths"]
    blank = ~is_present("day_text") & ~is_present("unit_code")
    for c in counts:
        blank = blank & ~is_present(c)
    bad_count = F.lit(False)
    for c in counts:
        bad_count = bad_count | (is_present(c) & valid_count(c).isNull())
    reason = _first_reason(("blank", blank), ("day", parse_case_day("day_text").isNull()),
                           ("unit", F.col("unit_code").isNull()), ("count", bad_count))
    flagged = raw.select("file_id", "line_no", reason.alias("reason"), "unit_code", "day_text", *counts)
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["file_id", "line_no"])


def quarantine_doses(raw: DataFrame) -> DataFrame:
    """Dose lines cleaning drops or cannot place, with the first reason: quantity, day or unit."""
    reason = _first_reason(("quantity", valid_count("quantity").isNull()),
                           ("day", parse_dose_day("day_text").isNull()),
                           ("unit", F.col("unit_code").isNull()))
    flagged = raw.select("file_id", "line_no", reason.alias("reason"), "uf", "unit_code", "day_text",
                         "dose_label", "quantity")
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["file_id", "line_no"])


def duplicate_case_days(cases: DataFrame) -> DataFrame:
    """Unit days with more than one case line: lines, distinct versions and the version kept."""
    triple = ["total_cases", "new_cases", "new_deaths"]
    versions = group_placed(cases, ["unit_code"], F.count(F.lit(1)).alias("_n"), extra=triple)
    per_day = versions.groupBy("unit_code", "day").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(*triple)).alias("_kept"))
    return per_day.where(F.col("lines") > 1).select(
        "unit_code", "day", "lines", "versions",
        *[F.col(f"_kept.{c}").alias(f"kept_{c}") for c in triple])


def _case_keys(cases: DataFrame) -> DataFrame:
    return group_placed(cases, ["unit_code"], F.lit(True).alias("has_case"))


def _dose_keys(doses: DataFrame) -> DataFrame:
    return group_placed(doses, ["unit_code"], F.count(F.lit(1)).alias("dose_rows"), F.sum("doses").alias("doses"))


def orphan_dose_days(cases: DataFrame, doses: DataFrame) -> DataFrame:
    """Unit days with doses but no case line: the doses consolidation loses."""
    return (_dose_keys(doses).join(_case_keys(cases), ["unit_code", "day"], "left_anti")
            .select("unit_code", "day", "dose_rows", "doses"))


def dose_coverage(cases: DataFrame, doses: DataFrame) -> DataFrame:
    """Per unit: how case days and dose days overlap, and the doses consolidation keeps."""
    both = _case_keys(cases).join(_dose_keys(doses), ["unit_code", "day"], "full_outer")
    has_case = F.col("has_case").isNotNull()
    has_dose = F.col("dose_rows").isNotNull()
    return both.groupBy("unit_code").agg(
        F.count(F.when(has_case, 1)).alias("case_days"),
        F.count(F.when(has_case & ~has_dose, 1)).alias("days_without_doses"),
        F.count(F.when(has_dose, 1)).alias("dose_days"),
        F.count(F.when(has_dose & ~has_case, 1)).alias("dose_days_without_cases"),
        F.coalesce(F.sum("doses"), _zero()).alias("doses_all"),
        F.coalesce(F.sum(F.when(has_case, F.col("doses"))), _zero()).alias("doses_kept"))


def feed_unit_codes(case_raw: DataFrame, dose_raw: DataFrame) -> DataFrame:
    """Lines per feed and unit code, NULL codes left out."""
    lines = (case_raw.select(F.lit("casos").alias("feed"), "unit_code")
             .unionByName(dose_raw.select(F.lit("doses").alias("feed"), "unit_code")))
    return lines.where(F.col("unit_code").isNotNull()).groupBy("feed", "unit_code").agg(
        F.count(F.lit(1)).alias("lines"))


def unmatched_unit_codes(case_raw: DataFrame, dose_raw: DataFrame, units: DataFrame) -> DataFrame:
    """Feed unit codes that match no registered unit, with their line counts."""
    return feed_unit_codes(case_raw, dose_raw).join(units.select("unit_code"), ["unit_code"], "left_anti") \
        .select("feed", "unit_code", "lines")


def suggested_unit_codes(case_raw: DataFrame, dose_raw: DataFrame, units: DataFrame, errors: int = 2) -> DataFrame:
    """Feed unit codes that match no registered unit, each with the registered code it was probably meant to be.

    ``nearest`` and ``distance`` are NULL where no registered code lies within ``errors`` typing errors.
    """
    unmatched = unmatched_unit_codes(case_raw, dose_raw, units)
    return unmatched.join(nearest_codes(unmatched, units, errors=errors), ["unit_code"], "left").select(
        "feed", "unit_code", "lines", "nearest", "distance")


def units_without_reports(case_raw: DataFrame, dose_raw: DataFrame, units: DataFrame) -> DataFrame:
    """Registered units whose code occurs in neither raw feed."""
    seen = feed_unit_codes(case_raw, dose_raw).select("unit_code")
    return units.join(seen, ["unit_code"], "left_anti").select("unit_id", "unit_code", "state_id")


def cumulative_mismatch_days(cases: DataFrame) -> DataFrame:
    """Days whose published cumulative total differs from the previous total plus new cases.

    The window holds one unit's kept days, so its size is bounded by the
    calendar, not by how many lines a unit sent.
    """
    kept = case_days(cases)
    w = Window.partitionBy("unit_code").orderBy("day")
    prev = kept.select("unit_code", "day", "total_cases", "new_cases",
                       F.lag("day").over(w).alias("previous_day"),
                       F.lag("total_cases").over(w).alias("_previous_total"))
    expected = F.col("_previous_total") + F.col("new_cases")
    return (prev.where(F.col("previous_day").isNotNull() & (F.col("total_cases") != expected))
            .select("unit_code", "day", "previous_day", "total_cases", expected.alias("expected_total")))


def case_reporting_gaps(cases: DataFrame) -> DataFrame:
    """Per unit: first and last case day, days reported and calendar days missing in between."""
    days = group_placed(cases, ["unit_code"])
    span = days.groupBy("unit_code").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                         F.count(F.lit(1)).alias("days_reported"))
    missing = F.datediff("last_day", "first_day").cast("bigint") + 1 - F.col("days_reported")
    return span.select("unit_code", "first_day", "last_day", "days_reported", missing.alias("days_missing"))


def dose_label_audit(raw: DataFrame) -> DataFrame:
    """Every raw dose label: its lines, its lines with a valid count and whether it is a known label."""
    return raw.groupBy("dose_label").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(valid_count("quantity")).alias("valid_lines"),
    ).select("dose_label", "lines", "valid_lines",
             F.coalesce(F.col("dose_label").isin(CANONICAL_DOSE_LABELS), F.lit(False)).alias("canonical"))


def feed_file_reconciliation(files: DataFrame, case_raw: DataFrame, dose_raw: DataFrame) -> DataFrame:
    """Manifest files against landed lines: empty, copied and unknown files.

    Each feed is read once and reduced to one row per (feed, file, line) with
    its number of copies; listed and unlisted files are both derived from that.
    """
    per_line = (case_raw.select(F.lit("casos").alias("feed_kind"), "file_id", "line_no")
                .unionByName(dose_raw.select(F.lit("doses").alias("feed_kind"), "file_id", "line_no"))
                .where(F.col("file_id").isNotNull())
                .groupBy("feed_kind", "file_id", "line_no").agg(F.count(F.lit(1)).alias("_n")))
    per_file = per_line.groupBy("feed_kind", "file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("_n") - 1).alias("copies"), F.max("line_no").alias("max_line"))
    listed = (files.select("file_id", "kind").join(
        per_file, (files["file_id"] == per_file["file_id"]) & (files["kind"] == per_file["feed_kind"]), "left")
        .select(files["file_id"], "kind", F.coalesce("lines", _zero()).alias("lines"),
                F.coalesce("copies", _zero()).alias("copies"), "max_line"))
    unknown = per_line.join(files.select("file_id"), ["file_id"], "left_anti")
    # Both branches read every column of per_line, so Spark computes it once and reuses its shuffle.
    unlisted = (unknown.groupBy("file_id", "line_no").agg(F.sum("_n").alias("_n"), F.max("feed_kind").alias("_kind"))
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("_n") - 1).alias("copies"),
                                        F.max("line_no").alias("max_line"))
                .select("file_id", F.lit(None).cast("string").alias("kind"), "lines", "copies", "max_line"))
    return listed.unionByName(unlisted)


def late_rows_by_file(files: DataFrame, cases: DataFrame, doses: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per file: dated lines, lines more than ``lag_days`` before publication, and the greatest lag."""
    dated = cases.select("file_id", "line_no", "day").unionByName(doses.select("file_id", "line_no", "day"))
    # Copies of a line are identical, so one row per line; undated lines are dropped after the
    # de-duplication, where the test on the parsed day cannot be pushed below the parsing.
    lines = dated.groupBy("file_id", "line_no").agg(F.max("day").alias("day")).where(F.col("day").isNotNull())
    joined = lines.join(files.select("file_id", "kind", "published_on"), ["file_id"])
    lag = F.datediff("published_on", "day")
    return joined.groupBy("file_id", "kind", "published_on").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(lag > lag_days, 1)).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def revised_dose_counts(files: DataFrame, doses: DataFrame) -> DataFrame:
    """Unit, day and type keys whose per-file sums differ across files, with first and last sums.

    A file's lines are dealt to one task, which drops copies, sums them and adds the arrival without another shuffle.
    """
    keys = ["unit_code", "day", "dose_type"]
    keyed = doses.where(F.col("unit_code").isNotNull() & F.col("dose_type").isNotNull()).repartition("file_id")
    lines = keyed.dropDuplicates(["file_id", "line_no"]).where(F.col("day").isNotNull())
    per_file = lines.groupBy(*keys, "file_id").agg(F.sum("doses").alias("doses"))
    arrival = F.struct("received_at", "file_id")
    # Few files repeat a key, so plain rows are dealt out instead of half-finished aggregates, which are larger.
    ordered = per_file.join(files.select("file_id", "received_at"), ["file_id"]).repartition(*keys)
    per_key = ordered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.min("doses").alias("_lo"), F.max("doses").alias("_hi"),
        F.min_by("doses", arrival).alias("first_doses"), F.max_by("doses", arrival).alias("last_doses"))
    return (per_key.where((F.col("files") > 1) & (F.col("_lo") != F.col("_hi")))
            .select(*keys, "files", "first_doses", "last_doses"))
