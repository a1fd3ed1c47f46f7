"""Distinct units over any span of months, from summaries that can be merged.

A month's summary is a HyperLogLog sketch of fixed size. The summary of several months is the union of theirs, which
counts a unit once however often it reports. With 2^14 registers the standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.dates import period_key

REGISTERS = 14  # as a power of two


def monthly_unit_summaries(doses: DataFrame) -> DataFrame:
    """One sketch of the reporting units for each state (the feed's own field) and month."""
    valid = doses.where(F.col("uf").isNotNull() & F.col("day").isNotNull() & F.col("unit_code").isNotNull())
    return (valid.groupBy("uf", period_key("day", "month").alias("month"))
            .agg(F.hll_sketch_agg("unit_code", F.lit(REGISTERS)).alias("units")))


def units_over_spans(summaries: DataFrame) -> DataFrame:
    """The estimated number of distinct units for every pair of a state's months, the first not after the second.

    From each first month the summaries are united month by month; a window holds the months of one state.
    """
    first = summaries.select("uf", F.col("month").alias("from_month"))
    spans = summaries.join(first, ["uf"]).where(F.col("from_month") <= F.col("month"))
    so_far = Window.partitionBy("uf", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("uf", "from_month", F.col("month").alias("to_month"),
                        F.hll_sketch_estimate(F.hll_union_agg("units").over(so_far)).cast("double").alias("units_estimate"))
