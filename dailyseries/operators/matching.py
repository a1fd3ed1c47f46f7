"""Matching codes with typing errors to the codes of a register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_deletions(code: str, errors: int) -> Column:
    """``code`` and what is left of it when up to ``errors`` of its characters go."""
    left_out = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                                     lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))
    found = last = F.array(F.col(code))
    for _ in range(errors):
        last = F.array_distinct(F.flatten(F.transform(last, left_out)))
        found = F.array_union(found, last)
    return found


def nearest_codes(codes: DataFrame, register: DataFrame, code: str = "unit_code", errors: int = 2) -> DataFrame:
    """For each distinct code of ``codes``, the registered code that the fewest typing errors lead to.

    An error is a character added, left out or replaced, as counted by the Levenshtein distance. Adds ``nearest`` and
    ``distance``; of equally near codes the smallest counts, and both are NULL when none lies within ``errors``.
    Codes are trimmed first and a NULL code is left out.

    Two codes within that distance become equal when up to ``errors`` characters are left out of each, so they meet in
    an equi-join on what is left, and no code is compared with the whole register.
    """
    variant = F.explode(_with_deletions("_code", errors)).alias("_variant")
    clean = lambda df: df.where(F.col(code).isNotNull()).select(code, F.trim(code).alias("_code")).distinct()
    known = clean(register).select("_code").distinct().select(F.col("_code").alias("_known"), variant)
    given = clean(codes)
    distance = F.levenshtein("_code", "_known")
    best = (given.select("_code").distinct().select("_code", variant).join(known, ["_variant"])
            .select("_code", F.struct(distance.alias("distance"), F.col("_known").alias("nearest")).alias("_match"))
            .where(F.col("_match.distance") <= errors)
            .groupBy("_code").agg(F.min("_match").alias("_match")))
    return given.join(best, ["_code"], "left").select(code, "_match.nearest", "_match.distance")
