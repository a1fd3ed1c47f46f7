"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as the true matches.

Every vector is stored with the mean and the deviation of its segments. The products of two vectors' means, plus or
minus those of their deviations, bound their inner product. A few long segments are compared first, then more and
shorter ones, and only pairs whose bounds allow a useful score are scored in full.

The anchors are searched in blocks of bounded size. A block is sent to all tasks, which read their vectors where
they lie and return the best they have, so no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.llm.vectors import is_usable
from dailyseries.session import computed_once

LEVELS = (4, 16)  # segments of a vector, coarse to fine
STORED = "row long, vec_id long, label long, anchor boolean, vector array<double>, means array<double>, deviations array<double>"
CHUNK = 128  # anchors scored at once


def segment_summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments of each vector at all levels, times the root of the segment's length.

    An inner product differs from that of the means of either level by at most that of the deviations.
    """
    means, deviations = [], []
    for segments in LEVELS:
        bounds = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
        for part in (vectors[:, a:b] for a, b in zip(bounds, bounds[1:])):
            means.append(part.mean(axis=1) * np.sqrt(part.shape[1]))
            deviations.append(part.std(axis=1) * np.sqrt(part.shape[1]))
    return tuple(np.stack(x, axis=1) if x else np.zeros((len(vectors), 0)) for x in (means, deviations))


@dataclass
class Vectors:
    """Vectors of one length with their summaries."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def at(self, rows) -> Vectors:
        return Vectors(*(x[rows] for x in vars(self).values()))


def by_length(table: pa.Table | pa.RecordBatch) -> dict[int, Vectors]:
    """The stored vectors of a table for each of their lengths."""
    lengths, out = pc.list_value_length(table["vector"]), {}
    for length in pc.unique(lengths).to_pylist():
        rows = table.filter(pc.equal(lengths, length))
        flat = [pc.list_flatten(rows[c]).to_numpy(zero_copy_only=False) for c in ("vector", "means", "deviations")]
        width = sum(min(segments, length) for segments in LEVELS)
        out[length] = Vectors(*(rows[c].to_numpy() for c in ("row", "vec_id", "label")),
                              *(x.reshape(len(rows), n) for x, n in zip(flat, (length, width, width))))
    return out


def scored_pairs(asked: Vectors, held: Vectors, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(asked, held, score) of the ``allowed`` pairs (held by asked) whose score lies from ``low`` to ``high`` of the asked one."""
    rows, begin = np.arange(len(held.row)), 0
    for segments in LEVELS:
        width = slice(begin, begin + min(segments, held.vector.shape[1]))
        begin = width.stop
        centre = held.means[rows, width] @ asked.means[:, width].T
        reach = held.deviations[rows, width] @ asked.deviations[:, width].T
        reach += 1e-9 * (np.abs(centre) + reach) + 1e-3  # rounding must not rule a pair out
        allowed = allowed & (centre + reach >= low) & (centre - reach <= high)
        left = allowed.any(axis=1)
        rows, allowed = rows[left], allowed[left]
    scores = held.vector[rows] @ asked.vector.T  # whole numbers below 2^53: exact
    i, j = np.nonzero(allowed & (scores >= low) & (scores <= high))
    return j, rows[i], scores[i, j].astype(np.int64)


def first_of_each(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows of each (anchor, slot): greatest score first, ties by smaller vec_id, then row.

    The columns are anchor, slot, score, vec_id and row.
    """
    found = found[np.lexsort((found[:, 4], found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    starts = np.ones(len(found), bool)
    starts[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    begin = np.flatnonzero(starts)
    return found[np.arange(len(found)) - np.repeat(begin, np.diff(np.append(begin, len(found)))) < k]


def _stored(embeddings: DataFrame, anchors: Column, scale: int) -> DataFrame:
    """The vectors that take part, in whole numbers, with their summaries and a number of their own."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in pc.unique(lengths).to_pylist():
                rows = batch.filter(pc.equal(lengths, length))
                summaries = segment_summaries(pc.list_flatten(rows["vector"]).to_numpy(zero_copy_only=False).reshape(len(rows), length))
                lists = [pa.array(list(x), pa.list_(pa.float64())) for x in summaries]
                yield pa.RecordBatch.from_arrays([*rows.columns, *lists], [*rows.schema.names, "means", "deviations"])

    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("embedding")).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    return computed_once(rows.mapInArrow(summarise, STORED))


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, sent_bytes: int = 8 << 20) -> DataFrame:
    """For each anchor and positive the best rows of other labels that score from ``least_percent`` of the positive up to it.

    ``embeddings`` has vec_id, label (a whole number) and embedding; ``anchors`` tells which rows to ask for. Components x
    count as floor(scale * x), so scores are whole numbers. An anchor's positives are its best other rows of its label.
    Greater scores come first, ties by smaller vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with null vec_id, label or vector or with null or non-finite components take no part, and vectors of different
    lengths are not compared. Rows that share a vec_id count each for itself; a positive below zero has no negatives.
    Anchors are searched in blocks of about ``sent_bytes``.
    """
    spark = embeddings.sparkSession
    stored = _stored(embeddings, anchors, scale)
    size = stored.filter("anchor").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("longest")).first()
    blocks = -(-size["n"] * 8 * ((size["longest"] or 0) + 2 * sum(LEVELS)) // sent_bytes)
    results = [_of_block(stored, stored.filter("anchor").filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block), positives, negatives, least_percent)
               for block in range(blocks)]
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for result in results:
        out = out.union(result)
    return out


def _best(stored: DataFrame, search, schema: str, k: int) -> DataFrame:
    """What ``search`` finds in all tasks, reduced to the ``k`` best for each anchor and slot."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return stored.drop("anchor").mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _of_block(stored: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    context = stored.sparkSession.sparkContext
    schema = "anchor long, slot long, score long, vec_id long, row long"
    names = [field.split()[0] for field in schema.split(", ")]
    sent = context.broadcast(by_length(anchors.toArrow()))

    def searched(look) -> Iterator:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best, k = np.zeros((0, 5), np.int64), None
            for batch in batches:
                for length, held in by_length(batch).items():
                    asked = sent.value.get(length)
                    for begin in range(0, len(asked.row) if asked else 0, CHUNK):
                        found, k = look(asked.at(slice(begin, begin + CHUNK)), held, best)
                        best = first_of_each(np.concatenate([best, found]), k)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], names)

        return search

    def look_for_positives(asked: Vectors, held: Vectors, best: np.ndarray) -> tuple[np.ndarray, int]:
        full = best[positives - 1:][best[positives - 1:, 0] == best[:max(0, len(best) - positives + 1), 0]]  # the last of each full list
        place = {row: score for row, score in zip(full[:, 0].tolist(), full[:, 2].tolist())}
        least = np.array([place.get(row, -np.inf) for row in asked.row.tolist()])
        allowed = (held.label[:, None] == asked.label) & (held.row[:, None] != asked.row)
        i, j, scores = scored_pairs(asked, held, allowed, least, np.inf)
        return np.stack([asked.row[i], np.zeros(len(i), np.int64), scores, held.vec_id[j], held.row[j]], axis=1), positives

    matches = _best(stored, searched(look_for_positives), schema, positives).select("anchor", "rank", "vec_id", "score").collect()
    known = {}
    for r in matches:  # at most as many rows as anchors in the block times positives
        known.setdefault(r["anchor"], {})[r["rank"]] = (r["vec_id"], r["score"])
    limits = context.broadcast(known)

    def look_for_negatives(asked: Vectors, held: Vectors, best: np.ndarray) -> tuple[np.ndarray, int]:
        scores = np.full((len(asked.row), positives), -1, np.int64)
        for i, row in enumerate(asked.row.tolist()):
            for rank, (_, score) in limits.value.get(row, {}).items():
                scores[i, rank - 1] = max(score, -1)
        low = np.where(scores >= 0, scores, np.iinfo(np.int64).max).min(axis=1) * (least_percent / 100) - 1
        i, j, found = scored_pairs(asked, held, held.label[:, None] != asked.label, low, scores.max(axis=1))
        top = scores[i]
        pair, slot = np.nonzero((top >= 0) & (least_percent * top <= 100 * found[:, None]) & (found[:, None] <= top))
        return np.stack([asked.row[i[pair]], slot + 1, found[pair], held.vec_id[j[pair]], held.row[j[pair]]], axis=1), negatives

    anchor_ids = stored.sparkSession.createDataFrame(
        [(row, rank, int(vec_id), positive, score) for vectors in sent.value.values() for row, vec_id in zip(vectors.row.tolist(), vectors.vec_id)
         for rank, (positive, score) in known.get(row, {}).items()], "anchor long, slot long, anchor_id long, positive_id long, positive_score long")
    result = computed_once(_best(stored, searched(look_for_negatives), schema, negatives).join(anchor_ids, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    sent.destroy()
    limits.destroy()
    return result
