"""Cleaning of the raw feeds and small row-level operators.

Cleaning is one projection per feed: no shuffle, no Python, so it streams
through whole-stage code generation at scan speed. Bad values never fail a
job: unreadable days become NULL and are kept for audit, unreadable case
counts read as 0, and dose lines without a valid count are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.functions.counts import count_or_zero, valid_count
from dailyseries.functions.dates import parse_case_day, parse_dose_day

CASE_KEYS = ("file_id", "line_no", "uf", "unit_code")
DOSE_KEYS = ("file_id", "line_no", "uf", "unit_code")


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Names the first columns by position, whatever their headers say; the rest keep theirs."""
    if len(names) > len(df.columns):
        raise ValueError(f"expected at least {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names, *df.columns[len(names):])


def drop_columns(df: DataFrame, names_or_positions: Iterable[str | int]) -> DataFrame:
    """Removes columns given by name or by zero-based position."""
    drop = {df.columns[c] if isinstance(c, int) else c for c in names_or_positions}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def keep_first_columns(df: DataFrame, n: int) -> DataFrame:
    """Keeps the first ``n`` columns, dropping any trailing fields a feed adds."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[:n]])


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Adds a literal column."""
    return df.withColumn(name, F.lit(value))


def keep_valid_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows whose count field holds a valid 64-bit integer; zero and negatives stay."""
    return df.where(valid_count(col).isNotNull())


def fill_defaults(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """NULL becomes 0 in numeric columns and '' in string columns; other types are untouched."""
    cols = set(subset or df.columns)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in cols and isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name)
        elif field.name in cols and isinstance(field.dataType, T.StringType):
            c = F.coalesce(c, F.lit("")).alias(field.name)
        out.append(c)
    return df.select(*out)


def since_period(df: DataFrame, col: str, start: str) -> DataFrame:
    """Periods on or after ``start``, compared as ``yyyy-MM`` text."""
    return df.where(F.col(col) >= F.lit(start))


def only_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows of one category by exact match (case, spaces and accents matter)."""
    return df.where(F.col(col) == F.lit(value))


def one_row_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``prefer`` columns, compared in order.

    A single aggregation of ``max(struct(...))``, which combines map-side, so a
    hot key costs one partial row per task rather than all its rows in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in (*prefer, *rest)])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*prefer, *rest)])


def clean_cases(raw: DataFrame, keep: Sequence[str] = CASE_KEYS,
                day: str = "day_text", total: str = "total_cases",
                new_cases: str = "new_cases", new_deaths: str = "new_deaths") -> DataFrame:
    """Typed case rows, one per raw line, nothing dropped.

    ``day`` is NULL when the text is not a real ``d/mmm/yyyy`` date; counts that
    are missing or unreadable become 0; trailing fields are dropped.
    """
    return raw.select(
        *[F.col(c) for c in keep],
        parse_case_day(day).alias("day"),
        count_or_zero(total).alias("total_cases"),
        count_or_zero(new_cases).alias("new_cases"),
        count_or_zero(new_deaths).alias("new_deaths"),
    )


def clean_doses(raw: DataFrame, keep: Sequence[str] = DOSE_KEYS,
                day: str = "day_text", label: str = "dose_label", quantity: str = "quantity") -> DataFrame:
    """Typed dose rows: lines with a valid quantity, both day styles parsed.

    Rows whose day does not parse are kept with ``day`` NULL; the dose label is
    kept exactly as given.
    """
    doses = valid_count(quantity)
    return raw.where(doses.isNotNull()).select(
        *[F.col(c) for c in keep],
        parse_dose_day(day).alias("day"),
        F.col(label).alias("dose_type"),
        doses.alias("doses"),
    )


def placed(df: DataFrame, keys: Sequence[str] = ("unit_code",)) -> DataFrame:
    """Rows with a day and every key present: the ones consolidation can place."""
    cond: Column = F.col("day").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def group_placed(df: DataFrame, keys: Sequence[str], *aggs: Column, extra: Sequence[str] = ()) -> DataFrame:
    """``groupBy(keys, "day", extra).agg(aggs)`` over placed rows only, parsing each day once.

    Rows without a key are dropped up front (a plain column test the scan can
    apply). Rows without a day are not filtered before the aggregation: a
    filter on the parsed day would be pushed below the projection and the day
    parsed a second time. They form their own groups, which a flag computed
    by the aggregation then removes.
    """
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    flag = F.max(F.col("day").isNotNull()).alias("_placed")
    grouped = df.where(cond).groupBy(*keys, "day", *extra).agg(*aggs, flag)
    return grouped.where(F.col("_placed")).drop("_placed")


def distinct_lines(df: DataFrame, keys: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """One row per feed line: rows equal in file and line number are copies."""
    return df.dropDuplicates(list(keys))
