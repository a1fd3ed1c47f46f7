"""The best value known at a time, for each row of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_so_far(df: DataFrame, by: Sequence[str], time: str, value: str, name: str, period: Column | None = None) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among the rows of the same series up to the row's ``time``, ties included.

    NULL values are passed over. A series is cut into periods (months by default). Within a period rows are compared in
    order; from earlier periods only their greatest values are needed, so no task orders a whole series. Rows without
    ``time`` know only each other.
    """
    period = F.date_trunc("month", F.col(time)) if period is None else period
    cut = df.withColumn("_period", period)
    earlier = Window.partitionBy(*by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.where(F.col("_period").isNotNull()).groupBy(*by, "_period").agg(F.max(value).alias("_best"))
              .select(*by, "_period", F.max("_best").over(earlier).alias("_before")))
    within = Window.partitionBy(*by, "_period").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (cut.withColumn("_within", F.max(value).over(within)).join(before, [*by, "_period"], "left")
            .select(*df.columns, F.greatest("_within", "_before").alias(name)))
