"""Packing documents into training sequences of a fixed length with as few sequences as possible.

Best-fit decreasing places pieces from longest to shortest, each into the sequence with the least room that
still holds it. As lengths are whole numbers up to the sequence length, all pieces of one length are alike:
the plan is made once for the counts of each length, and every piece then finds its place from its number
among the pieces of its length. The plan is therefore that of the whole corpus, however large, while no task
ever holds more than its share of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.numbering import numbered
from dailyseries.llm.words import text_encoder, text_slices, vocabulary
from dailyseries.session import computed_once
from dailyseries.sources.tables import read_table

# Bytes of text encoded at once: their ids are held three times, as numbers, pieces and output.
TEXT_SLICE = 4 << 20


class OpenRooms:
    """A segment tree over the free room of open sequences: each node tells whether any below it is open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first piece, pieces, first sequence, offset).

    Piece ``first piece + i`` of a length goes to sequence ``first sequence + i``. ``counts`` has the number of
    pieces by length; the work and the plan depend on the capacity, hardly on these numbers.
    """
    rooms, spans, moves, sequences = OpenRooms(capacity), [[] for _ in range(capacity + 1)], [], 0

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            spans[room].append((first, n))
            rooms.set(room, True)

    for length in sorted(counts, reverse=True):
        piece, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                first, n = spans[room].pop()
                rooms.set(room, bool(spans[room]))
            each = room // length
            for filled, per in ((min(n, left // each), each), (1, left % each)):
                if filled and per and n and left:
                    if per < each and left >= each:
                        break  # the span is used up by full sequences; the rest goes elsewhere
                    moves += [(length, piece + i * filled, filled, first, capacity - room + i * length) for i in range(per)]
                    keep(room - per * length, first, filled)
                    piece, left, first, n = piece + filled * per, left - filled * per, first + filled, n - filled
            keep(room, first, n)
    return moves


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to each row of ``pieces``, which has its ``length`` in tokens.

    ``order`` names columns that tell the pieces apart. Sequences have no gaps: a piece begins where the one
    before it ends. Rows whose length is null, below 1 or above ``capacity`` get null in both columns. Rows
    that are repeated are placed like any others; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = computed_once(pieces)
    fits = F.col("length").between(1, capacity)
    counts = {r["length"]: r["count"] for r in pieces.filter(fits).groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity),
                                 "length long, _from long, _pieces long, _sequence long, offset long")
    # The plan's size depends on the capacity alone, so it may be sent to every task.
    placed = (numbered(pieces.filter(fits).withColumn("length", F.col("length").cast("long")), "length", order, "_number").alias("p")
              .join(F.broadcast(plan).alias("m"), (F.col("p.length") == F.col("m.length")) & (F.col("_number") >= F.col("_from"))
                    & (F.col("_number") < F.col("_from") + F.col("_pieces")))
              .select("p.*", (F.col("_sequence") + F.col("_number") - F.col("_from")).alias("sequence_id"), "offset")
              .drop("_number"))
    nowhere = F.lit(None).cast("long")
    return placed.unionByName(pieces.filter(F.coalesce(~fits, F.lit(True))).withColumn("length", F.col("length").cast("long"))
                              .withColumns({"sequence_id": nowhere, "offset": nowhere}))


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Encodes each document, ends it with ``end_id`` and cuts it where it is longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before the piece) and ids, little-endian
    unsigned 32-bit integers. All pieces but the first have ``capacity`` ids. A null text is an empty one and
    gives one piece with the end id; other columns of ``documents`` are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, TEXT_SLICE):
            ids, bounds = text_encoder(tokenizer_path).encode(texts)
            out = []
            for doc_id, begin, end in zip(rows.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                whole = np.append(ids[begin:end], np.int32(end_id)).astype("<u4")
                cuts = [0, *range(len(whole) % capacity or capacity, len(whole) + 1, capacity)]
                out += [(doc_id, i, a, whole[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                                             ["doc_id", "piece", "start", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, "doc_id long, piece int, start long, ids binary")


def packed_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences and a checksum of their ids."""
    pieces = token_pieces(documents, tokenizer_path, capacity, end_id).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, capacity, ["doc_id", "piece"])


def packed_corpus(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Packs the ``documents`` table of a folder into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_path or vocabulary("byte_bpe_50k.json"))
