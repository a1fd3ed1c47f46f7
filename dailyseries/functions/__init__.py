"""Column expressions: date parsing, count validation and text rendering."""

from dailyseries.functions.counts import count_or_zero, is_present, strip_ws, valid_count
from dailyseries.functions.dates import (
    LONG_MONTHS,
    SHORT_MONTHS,
    normalize_long_dates,
    normalize_short_months,
    parse_case_day,
    parse_dose_day,
    period_key,
    reorder_month_first,
    to_day,
)
from dailyseries.functions.text import breakdown_entry, format_count, render_breakdown

__all__ = [
    "LONG_MONTHS", "SHORT_MONTHS", "breakdown_entry", "count_or_zero", "format_count",
    "is_present", "normalize_long_dates", "normalize_short_months", "parse_case_day",
    "parse_dose_day", "period_key", "render_breakdown", "reorder_month_first", "strip_ws",
    "to_day", "valid_count",
]
