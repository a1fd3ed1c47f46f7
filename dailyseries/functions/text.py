"""Nested dose entries and their text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def breakdown_entry(category: Column | str, value: Column | str) -> Column:
    """One ``(dose_type, doses)`` entry of a dose list."""
    cat = F.col(category) if isinstance(category, str) else category
    val = F.col(value) if isinstance(value, str) else value
    return F.struct(cat.alias("dose_type"), val.alias("doses"))


def render_breakdown(col: Column | str) -> Column:
    """A dose list as text: ``[[1º DOSE, 100], [ÚNICA, 5]]``; ``[[, 0]]`` for the placeholder."""
    items = F.transform(
        F.col(col) if isinstance(col, str) else col,
        lambda e: F.concat(F.lit("["), F.coalesce(e["dose_type"], F.lit("")), F.lit(", "),
                           F.coalesce(e["doses"].cast("string"), F.lit("")), F.lit("]")),
    )
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def format_count(col: Column | str) -> Column:
    """A whole number with a comma between groups of three digits: ``-1,204``."""
    return F.format_number(F.col(col) if isinstance(col, str) else col, 0)
