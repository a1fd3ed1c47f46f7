"""Exact search for the vectors with the greatest inner products, by statistics of segments.

Mean and deviation of each segment of two vectors bound their distance from below, and with their lengths
their inner product from above. Few long segments rule most vectors out, more and shorter ones most of the
rest, and only what remains is computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.llm.vectors import as_matrix, is_usable
from dailyseries.session import computed_once
from dailyseries.sources.tables import read_table


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """For each segment its mean and its deviation, both times the root of its length.

    The inner product of two such rows is at least that of the vectors: a segment's products sum to those of the
    means and at most those of the deviations.
    """
    if not vectors.shape[1]:
        return np.zeros((len(vectors), 0))
    bounds = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int))
    parts = [vectors[:, a:b] for a, b in zip(bounds, bounds[1:])]
    return np.stack([s(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for s in (np.mean, np.std)], axis=1)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(place of the query, vector, score) of the ``k`` best vectors for each query; ties go to smaller ids.

    One row with the query's id and components is the query itself and left out; others with its id are not.
    """
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in (4, 16)]
    out = []
    for i, own in enumerate(query_ids):
        same = np.flatnonzero(ids == own)
        itself = same[(vectors[same] == queries[i]).all(axis=1)][:1]
        rest = np.delete(np.arange(len(ids)), itself)
        least = -np.inf
        for of_query, of_vectors in levels:
            bound = of_vectors[rest] @ of_query[i]
            bound += 1e-9 * np.abs(bound) + 1e-3  # rounding must not rule a vector out
            if len(rest) > k:
                likely = rest[np.argpartition(-bound, k - 1)[:k]]
                least = max(least, (vectors[likely] @ queries[i]).min())
                rest = rest[bound >= least]
        scores = vectors[rest] @ queries[i]  # whole numbers below 2^53: exact
        best = np.lexsort((ids[rest], -scores))[:k]
        out += [(i, int(ids[rest[b]]), int(scores[b])) for b in best]
    return out


def best_matches(embeddings: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 4096, vector_block: int = 16384) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` greatest inner products for each query.

    Both tables have vec_id and embedding. Components x count as floor(1024 x), so scores are whole numbers. Vectors
    that are null or have null or non-finite components take no part; vectors of different lengths are not compared,
    and empty ones score 0 with each other. Ties go to smaller vec_id. Rows that repeat a vec_id count as vectors and as
    queries of their own; rows without vec_id and other columns are left out. Empty tables give no matches.
    Queries and vectors meet in blocks of about the given sizes, so no task holds more of either.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.filter(is_usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"), F.size("embedding").alias("n"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (len(asked) and len(held)):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query", "query_id", "vec_id", "score")})
        found = best_of_block(as_matrix(asked["vector"]), asked["vec_id"].to_numpy(), as_matrix(held["vector"]), held["vec_id"].to_numpy(), k)
        places, ids, scores = (pa.array([row[c] for row in found], pa.int64()) for c in range(3))
        return pa.table({"query": asked["query"].take(places), "query_id": asked["vec_id"].take(places), "vec_id": ids, "score": scores})

    vectors = computed_once(usable(embeddings))
    queries = computed_once(usable(queries).withColumn("query", F.monotonically_increasing_id()))
    blocks = {name: df.count() // size + 1 for name, df, size in (("asked", queries, query_block), ("held", vectors, vector_block))}
    number = {name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name) for name, n in blocks.items()}
    every = {name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name) for name, n in blocks.items()}
    keys = ["n", "asked", "held"]
    found = (queries.select("*", number["asked"], every["held"]).groupBy(*keys)
             .cogroup(vectors.select("*", every["asked"], number["held"]).groupBy(*keys))
             .applyInArrow(search, "query long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in the ``embeddings`` table of a folder for every hundredth vector."""
    embeddings = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return best_matches(embeddings, embeddings.filter("vec_id % 100 = 0"))
