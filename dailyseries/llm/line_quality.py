"""Quality of documents from the quality of their lines, labelled by a linear-chain conditional random field.

Each line is good or bad. What speaks for either is the make-up of the line and of its two neighbours, and how often
a line of one kind follows one of the other. The forward-backward marginals of all lines, weighted by their
lengths, give the quality of the document. Chains are not walked line by line: the messages of all lines in a batch
are products of 2x2 matrices, which are formed by doubling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.words import BYTE_SLICE, text_bytes, text_slices
from dailyseries.sources.tables import read_table

SPACE, UPPER, LOWER, DIGIT, MARK, SYMBOL = range(6)
KIND_OF = np.full(256, SYMBOL, np.uint8)
KIND_OF[:33] = SPACE
KIND_OF[[ord(c) for c in ".,;:'\"-()?!"]] = MARK
KIND_OF[ord("0"):ord("9") + 1] = DIGIT
KIND_OF[ord("A"):ord("Z") + 1] = UPPER
KIND_OF[ord("a"):ord("z") + 1] = LOWER
KIND_OF[128:] = LOWER  # parts of longer characters, mostly letters
# Any odd weights will do to tell neighbouring words apart.
BYTE_WEIGHT = np.random.default_rng(1).integers(1, 1 << 62, 256, np.uint64) | np.uint64(1)
PLACE_WEIGHT = np.random.default_rng(2).integers(1, 1 << 62, 64, np.uint64) | np.uint64(1)
FEATURES = 9


def lines_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line begins (and the last one ends), and the first line of each text (and their number).

    A line feed belongs to the line it ends. Every text has a line, if an empty one.
    """
    after = np.flatnonzero(data == 10) + 1
    after = after[~np.isin(after, bounds)]
    begins = np.sort(np.concatenate([bounds[:-1], after]))
    first = np.searchsorted(after, bounds[:-1]) + np.arange(len(bounds) - 1)
    return np.append(begins, len(data)), np.append(first, len(begins))


def line_features(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The make-up of each line: shares of kinds of characters, of doubled marks, of repeated and bare words, and lengths."""
    out = np.zeros((len(begins) - 1, FEATURES))
    filled = np.flatnonzero(np.diff(begins))
    if not len(filled):
        return out
    at = begins[:-1][filled]
    total = lambda flags: np.add.reduceat(flags, at, dtype=np.int64)
    kinds = KIND_OF[data]
    visible = kinds != SPACE
    seen = np.maximum(total(visible), 1)
    for i, kind in enumerate((UPPER, DIGIT, MARK, SYMBOL)):
        out[filled, i] = total(kinds == kind) / seen
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & (kinds[1:] >= MARK)
    out[filled, 4] = total(doubled) / seen

    starts = visible.copy()
    starts[1:] &= ~visible[:-1]
    starts[at] = visible[at]
    words = np.maximum(total(starts), 1)
    start = np.flatnonzero(starts)
    if len(start):
        place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
        weights = np.where(visible, BYTE_WEIGHT[data] * PLACE_WEIGHT[place & 63], np.uint64(0))
        checksum, line = np.add.reduceat(weights, start), np.searchsorted(at, start, side="right") - 1
        again = (checksum[1:] == checksum[:-1]) & (line[1:] == line[:-1])
        out[filled, 5] = np.bincount(line[1:][again], minlength=len(filled)) / words
        bare = np.maximum.reduceat(np.isin(kinds, (UPPER, LOWER, DIGIT)), start) == 0
        out[filled, 8] = np.bincount(line[bare], minlength=len(filled)) / words
    out[filled, 6] = np.log(seen / words)
    out[filled, 7] = np.log1p(words)
    return out


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The features of each line, of the line before and of the line after it; zeros beyond the ends of a text."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The products of 2x2 matrices, scaled so that the largest element is 1."""
    out = a[:, :, :1] * b[:, None, 0] + a[:, :, 1:] * b[:, None, 1]
    return out / out.max(axis=(1, 2), keepdims=True)


def marginals(evidence: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each line to be good, and those of each (line before, line) pair of kinds.

    ``evidence`` speaks for a line being good, ``steps`` for kinds (before, now) to follow each other. The matrix of a
    text's first line has equal rows, so what stands before it has no influence and texts can lie side by side.
    """
    now = np.stack([np.zeros(len(evidence)), evidence], axis=1) - np.maximum(evidence, 0)[:, None]
    step = np.exp(now[:, None, :] + steps - steps.max())
    step[first[:-1]] = np.exp(now[first[:-1]])[:, None, :]
    step = np.maximum(step, 1e-200)
    forward, backward, reach = step.copy(), step.copy(), 1
    while reach < np.diff(first).max():
        forward[reach:] = _product(forward[:-reach], forward[reach:])
        backward[:-reach] = _product(backward[:-reach], backward[reach:])
        reach *= 2
    so_far, ahead = forward.sum(axis=1), np.ones((len(evidence), 2))
    ahead[:-1] = backward[1:].sum(axis=2)
    ahead[first[1:] - 1] = 1
    both = so_far * ahead
    before = np.ones_like(so_far)
    before[1:] = so_far[:-1]
    pairs = before[:, :, None] * step * ahead[:, None, :]
    pairs[first[:-1]] = 0
    return both[:, 1] / both.sum(axis=1), pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)


@dataclass
class LineModel:
    """Weights of the standardised features of a line and its neighbours, and of steps between kinds of lines."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def good_lines(self, own: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each line to be good."""
        return marginals(with_neighbours((own - self.mean) / self.scale, first) @ self.weights, self.steps, first)[0]


def fit(own: np.ndarray, first: np.ndarray, good: np.ndarray, turns: int = 150, penalty: float = 1e-3) -> LineModel:
    """Weights under which lines labelled ``good`` (1) or not (0) are most likely, by gradient steps on all lines."""
    mean, scale = own.mean(axis=0), own.std(axis=0) + 1e-6
    x = with_neighbours((own - mean) / scale, first)
    later = np.setdiff1d(np.arange(len(own)), first[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[later - 1], good[later]), 1)
    weights = np.zeros(x.shape[1] + 4)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, turns + 1):
        p, pairs = marginals(x @ weights[:-4], weights[-4:].reshape(2, 2), first)
        slope = np.concatenate([(good - p) @ x, (seen - pairs.sum(axis=0)).reshape(-1)]) / len(own) - penalty * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights += 0.1 * (speed / (1 - 0.9 ** turn)) / (np.sqrt(size / (1 - 0.99 ** turn)) + 1e-8)
    return LineModel(mean, scale, weights[:-4], weights[-4:].reshape(2, 2))


def learn(documents: DataFrame, labels: DataFrame, per_label: int = 2000, longest: int = 500) -> LineModel | None:
    """Learns from the documents with a label ``good`` (1 or 0), each line counting as its document; None without both kinds.

    The sample is bounded: about ``per_label`` labels of each kind, chosen by a hash of doc_id, and only texts of at most
    ``longest`` lines. Other labels and null or empty texts are left out; of texts or labels that share a doc_id one counts.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, BYTE_SLICE):
            data, bounds = text_bytes(texts)
            begins, first = lines_of(data, bounds)
            own = line_features(data, begins)
            lists = pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(own.reshape(-1)))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["good", "lines"])

    labels = labels.select("doc_id", F.col("good").cast("int").alias("good")).filter(F.col("good").isin(0, 1))
    counts = {r["good"]: r["count"] for r in labels.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = (labels.filter(luck < F.when(F.col("good") == 1, per_label / counts[1]).otherwise(per_label / counts[0]))
              .groupBy("doc_id").agg(F.max("good").alias("good")))
    feeds = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter((F.col("text") != "") & (feeds < longest))
             .groupBy("doc_id").agg(F.max("good").alias("good"), F.min("text").alias("text")))
    # The order of rows must not matter, so that every run gives the same weights.
    rows = sorted((r["lines"], r["good"]) for r in texts.select("good", "text").mapInArrow(features, "good int, lines array<double>").collect())
    if len({good for _, good in rows}) < 2:
        return None
    n = [len(lines) // FEATURES for lines, _ in rows]
    own = np.concatenate([np.array(lines).reshape(-1, FEATURES) for lines, _ in rows])
    return fit(own, np.append(0, np.cumsum(n)), np.repeat([good for _, good in rows], n))


def document_scores(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """doc_id, score (0 to 1, higher is better), lines and bad_lines of each row, from its whole text alone.

    A null text counts as an empty one, which is a single line without content. Without a model every score is 0.5.
    Repeated rows each get a row; other columns are left out.
    """
    rows = documents.select("doc_id", "text")
    sent = documents.sparkSession.sparkContext.broadcast(model)  # a few dozen numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, BYTE_SLICE):
            data, bounds = text_bytes(texts)
            begins, first = lines_of(data, bounds)
            good = np.full(len(begins) - 1, 0.5) if sent.value is None else sent.value.good_lines(line_features(data, begins), first)
            length = np.diff(begins) + 1.0
            total = lambda x: np.add.reduceat(x, first[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.clip(total(good * length) / total(length), 0, 1)), pa.array(np.diff(first)), pa.array(total((good < 0.5).astype(np.int64)))],
                ["doc_id", "score", "lines", "bad_lines"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, lines long, bad_lines long")


def held_out() -> Column:
    """A fifth of the documents, told by their doc_id, is never learned from; nor are those without doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", F.col("quality").alias("good")]).filter("good IS NOT NULL").filter(~held_out())
    model = learn(documents, labels)
    return document_scores(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"), "lines", "bad_lines")
