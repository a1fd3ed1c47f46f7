"""Comparing the rows of each group with each other, without a group or its pairs ever being in one place."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.llm.numbering import numbered


def compared_in_blocks(rows: DataFrame, group: str, order: list[str], size: int,
                       compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``compare`` returns for each pair of blocks of ``size`` rows of one group, and for each block with itself.

    Groups of one row are left out. ``order`` names columns that tell the rows of a group apart.
    """
    placed = numbered(rows, group, order, "_place").withColumn("_part", F.floor(F.col("_place") / size))
    several = placed.groupBy(group).agg(F.max("_part").alias("_last"), F.count("*").alias("_rows")).filter("_rows > 1")
    placed = placed.join(several.select(group, "_last"), group)
    left = placed.select(*rows.columns, "_part", F.explode(F.sequence("_part", "_last")).alias("_other"))
    right = (placed.filter("_part > 0").select(*(F.col(c).alias(c) for c in rows.columns), F.col("_part").alias("_other"),
                                               F.explode(F.sequence(F.lit(0).cast("long"), F.col("_part") - 1)).alias("_part")))

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        return compare(a, b if len(b) else a)

    keys = [group, "_part", "_other"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)
