"""Numbering the rows of each group without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with a column ``name`` that counts 0, 1, 2, ... without gaps within each value of ``group``.

    A group is dealt over buckets by a hash of ``order``, numbered there, and each bucket begins where the
    one before ends. Only one count per group and bucket meets in a task. ``group`` must not be null.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(begins, [group, "_bucket"])
            .withColumn(name, F.col("_first") + F.col("_within"))
            .select(*df.columns, name))
