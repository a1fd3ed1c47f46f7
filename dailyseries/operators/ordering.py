"""Ordered reports: the first or latest rows, and the top rows of each group.

A global top-n is ``orderBy().limit()``, which Spark runs as a per-partition
top-n followed by one merge of n rows per partition; positions are numbered
only after the limit, on at most n rows. A top-n per group first keeps the top
n of each (group, hash bucket) and only then ranks those candidates within the
group, so a group holding a large share of the rows is ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.session import computed_once


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """All rows with their position under ``order``, from 1, as a 64-bit number.

    The rows are sorted over all tasks and numbered within each; a range begins where the one before ends. Only the
    number of rows in each range meets in one place.
    """
    within = 33  # monotonically_increasing_id has the row's place in its partition in the low bits
    ranges = computed_once(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    ranges = ranges.withColumn("_range", F.shiftright("_id", within))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_id") - F.shiftleft(F.col("_range"), within) + F.col("_before") + 1
    return ranges.join(F.broadcast(begins), ["_range"]).select(place.alias(name), *df.columns)  # one row per partition


def _number(df: DataFrame, order: Sequence[Column], n: int | None, name: str) -> DataFrame:
    if n is None:
        return numbered(df, order, name)
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def chronological(df: DataFrame, col: str, n: int | None = None, then: Sequence[str] = (),
                  position: str = "position") -> DataFrame:
    """Ascending by ``col`` (then ``then``), optionally the first ``n``, numbered from 1."""
    return _number(df, [F.col(col).asc(), *[F.col(c).asc() for c in then]], n, position)


def most_recent(df: DataFrame, col: str, n: int, then: Sequence[str] = (),
                position: str = "position") -> DataFrame:
    """The latest ``n`` rows by ``col`` (ties broken by ``then`` ascending), numbered from 1."""
    return _number(df, [F.col(col).desc(), *[F.col(c).asc() for c in then]], n, position)


def most_recent_detail(df: DataFrame, col: str, category: str, n: int, then: Sequence[str] = (),
                       position: str = "position") -> DataFrame:
    """The latest ``n`` rows, by ``col`` descending, then category ascending with NULL last."""
    order = [F.col(col).desc(), F.col(category).asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in then]]
    return _number(df, order, n, position)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank", salt_on: str | None = None, buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, ranked 1..n.

    With ``salt_on``, rows are first cut to the top ``n`` of each (group,
    hash bucket of ``salt_on``): every row of a group's top ``n`` is in the top
    ``n`` of its bucket, so the result is exact, while no task ranks more than
    one bucket of a hot group.
    """
    if salt_on is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(buckets))
        pre = Window.partitionBy(*group, bucket).orderBy(*order)
        df = (df.withColumn("_bucket_rank", F.row_number().over(pre))
                .where(F.col("_bucket_rank") <= n).drop("_bucket_rank"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)
