"""Language identification by prediction with partial matching over bytes.

For each language a tree of contexts of up to three bytes counts which byte followed. The probability of a byte
comes from the longest context in which it was seen; each shorter context is reached by an escape, whose
probability is the share of distinct followers. The language whose statistics give a text the shortest code is
its language. As the counts are frozen after learning, the code length of every byte after every context can be
worked out once, and whole texts are scored by looking these lengths up.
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

UNKNOWN = "und"
PER_BIT = 1024  # code lengths are stored in parts of a bit


def _contexts(symbols: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The three symbols before each position as one number; before its beginning, a text has symbol 0."""
    context = np.zeros(len(symbols), np.int64)
    for back, weight in ((1, 1), (2, size), (3, size * size)):
        before = np.zeros(len(symbols), np.int64)
        before[back:] = symbols[:-back]
        for offset in range(back):
            at = bounds[:-1] + offset
            before[at[at < bounds[1:]]] = 0
        context += before * weight
    return context


@dataclass
class LanguageModel:
    """Frozen statistics: the code length of each symbol after each context, by language."""

    languages: list[str]
    symbol_of: np.ndarray  # by byte
    row_of: np.ndarray     # by context of three symbols: its row, or that of its last two symbols
    lengths: np.ndarray    # by row * symbols + symbol, and language

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """The code length in bits of each text under each language."""
        data, bounds = text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            symbols = self.symbol_of[data]
            size = int(self.symbol_of.max()) + 1
            at = self.row_of[_contexts(symbols, bounds, size)] * size + symbols
            for k in range(len(self.languages)):
                out[filled, k] = np.add.reduceat(self.lengths[k][at], bounds[:-1][filled], dtype=np.int64) / PER_BIT
        return out


def learn(labelled: DataFrame, per_language: int = 2000, contexts: int = 16384, symbols: int = 127) -> LanguageModel | None:
    """Learns from ``doc_id``, ``text`` and ``lang``; None without any labelled text.

    The sample is bounded: about ``per_language`` whole documents of each language, chosen by a hash of doc_id.
    The ``symbols`` most frequent bytes are told apart, rarer ones count as one; of the three-byte contexts the
    ``contexts`` most frequent are kept. Rows with null or empty text or null lang are left out.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, BYTE_SLICE):
            data, bounds = text_bytes(texts)
            if not len(data):
                continue
            names = rows.column(1).dictionary_encode()
            lang = np.repeat(names.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
            found, n = np.unique((lang << 32) | (_contexts(data.astype(np.int64), bounds, 256) << 8) | data, return_counts=True)
            yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(found >> 32)), pa.array(found & 0xFFFFFFFF), pa.array(n)], ["lang", "gram", "n"])

    labelled = labelled.select("doc_id", "lang", "text").filter("lang IS NOT NULL AND text <> ''")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row per language, and at most as many grams as the sample has bytes, come to the driver.
    shares = {r["lang"]: r["share"] for r in share.collect()}
    if not shares:
        return None
    chosen = F.lit(False)
    for name, part in shares.items():
        chosen |= (F.col("lang") == name) & (luck < part)
    counted = (labelled.filter(chosen).select("text", "lang").mapInArrow(grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return _freeze(counted, contexts, symbols) if len(counted) else None


def _freeze(counted, contexts: int, symbols: int) -> LanguageModel:
    """The code lengths that follow from the counts of all runs of four bytes."""
    languages = sorted(counted["lang"].unique())
    lang = counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    gram, n = counted["gram"].to_numpy(), counted["n"].to_numpy()
    often = np.argsort(-np.bincount(gram & 0xFF, n, 256), kind="stable")[:symbols]
    symbol_of = np.zeros(256, np.int64)  # 0: rarer bytes, and what stands before a text
    symbol_of[often] = np.arange(1, len(often) + 1)
    size = len(often) + 1
    a, b, c, d = (symbol_of[gram >> shift & 0xFF] for shift in (24, 16, 8, 0))

    triple = (a * size + b) * size + c
    seen = np.bincount(triple, n)
    top = np.argsort(-seen, kind="stable")[:min(contexts, np.count_nonzero(seen))]
    row_of = np.tile(np.arange(size * size, dtype=np.int32), size)
    row_of[top] = size * size + np.arange(len(top))
    deep = row_of[triple] >= size * size

    def followed(longer: np.ndarray, shape: tuple, rows: np.ndarray, *at: np.ndarray) -> np.ndarray:
        """Probabilities in a longer context, given those in the context one shorter."""
        counts = np.zeros(shape)
        np.add.at(counts, tuple(x[rows] for x in at), n[rows])
        kinds = (counts > 0).sum(-1, keepdims=True)
        total = np.maximum(counts.sum(-1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / total, 1.0)
        return np.where(counts > 0, counts / total, escape * longer)

    lengths = np.zeros((len(languages), (size * size + len(top)) * size), np.uint16)
    for i in range(len(languages)):  # one at a time, as these tables fill the driver's memory otherwise
        own = lang == i
        p = followed(np.full(size, 1 / 256), (size,), own, d)
        p = followed(p, (size, size), own, c, d)
        p = followed(p, (size, size, size), own, b, c, d).reshape(size * size, size)
        longest = followed(p[top % (size * size)], (len(top), size), own & deep, row_of[triple] - size * size, d)
        lengths[i] = np.minimum(np.rint(-np.log2(np.concatenate([p, longest])) * PER_BIT), 65535).reshape(-1)
    return LanguageModel(languages, symbol_of, row_of, lengths)


def predict(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of each row, from its whole text alone.

    lang_pred is ``und``, with score 0, where the text is null or has no letter or nothing was learned. Otherwise
    score is the language's probability among those learned, all equally likely before. Ties go to the name that
    sorts first. Repeated rows each get a row; other columns are left out.
    """
    rows = documents.select("doc_id", "text")
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the parameters of learn()

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, BYTE_SLICE):
            bits = sent.value.score(texts)
            best = bits.argmin(axis=1)
            shares = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000.0))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(sent.value.languages).take(pa.array(best)), pa.array(1 / shares.sum(axis=1))],
                                             ["doc_id", "letters", "lang", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
            .mapInArrow(guess, f"doc_id {kind}, letters boolean, lang string, score double")
            .select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score")))


def held_out() -> Column:
    """A quarter of the documents, told by their doc_id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    model = learn(documents.filter(~held_out()))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
