"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.session import computed_once


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) where each neighbour of ``a``, and ``a`` itself, is linked to the smallest neighbour instead."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether each ``a`` has one link, to a ``b`` that has none of its own."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("links"), F.lit(False).alias("root")).union(links.select("b", F.lit(0), F.lit(True)))
    return ends.groupBy("id").agg(F.sum("links").alias("links"), F.max("root").alias("root")).filter("links > 1 OR links = 1 AND root").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in the links (``a``, ``b``).

    In turns, every node's larger neighbours and then its smaller ones are linked to the smallest of them,
    until each component is a star. The number of turns grows with the logarithm of the longest chain.
    """
    stars = computed_once(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = _to_smallest(large)
        stars = computed_once(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                              .union(small.select("a", F.col("m").alias("b"))).distinct())
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
