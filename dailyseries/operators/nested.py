"""Dose lists: nesting entries per key, unnesting them and re-summing them by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyseries.functions.text import breakdown_entry
from dailyseries.schemas import NO_DOSES_TYPE


def sorted_entries(category: Column | str = "dose_type", value: Column | str = "doses") -> Column:
    """Aggregate: the key's entries, repeats kept, sorted by type then quantity."""
    return F.sort_array(F.collect_list(breakdown_entry(category, value)))


def placeholder_breakdown() -> Column:
    """The list of a day without doses: one entry ('', 0)."""
    return F.array(breakdown_entry(F.lit(NO_DOSES_TYPE), F.lit(0).cast("bigint")))


def nest_breakdown(df: DataFrame, keys: Sequence[str], category: str = "dose_type",
                   value: str = "doses", name: str = "breakdown") -> DataFrame:
    """One row per key with its list of (type, quantity) entries, repeats kept, sorted."""
    return df.groupBy(*keys).agg(sorted_entries(category, value).alias(name))


def unnest_breakdown(df: DataFrame, col: str = "breakdown") -> DataFrame:
    """One row per list entry, its fields as columns; NULL and empty lists give no row."""
    others = [F.col(c) for c in df.columns if c != col]
    return df.select(*others, F.inline(col))


def resum_breakdown(df: DataFrame, keys: Sequence[str], col: str = "breakdown") -> DataFrame:
    """One row per key with the entries of its rows summed per type, sorted by type."""
    per_type = (df.select(*keys, F.inline(col))
                  .groupBy(*keys, "dose_type").agg(F.sum("doses").alias("doses")))
    return nest_breakdown(per_type, keys, name=col)
