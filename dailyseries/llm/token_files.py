"""Corpora of token ids as compact binary files.

A file is a row of blocks, each of which can be read alone. A block holds, little-endian:

    documents (u32), ids (u64), distinct ids (u32)
    the distinct ids, most frequent first (u32 each)
    the doc_id (i64) and the number of ids (u32) of each document
    control bytes: two bits for each id's rank, which say whether it takes 1, 2, 3 or 4 bytes
    data bytes: the ranks
    a line feed

Frequent ids have small ranks, so most take one byte. As lengths stand apart from the data, a reader looks
them up four at a time and finds all places with one running sum, without a loop over the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.llm.words import text_encoder, text_slices, vocabulary
from dailyseries.session import new_work_dir
from dailyseries.sources.tables import read_table

HEAD = np.dtype([("documents", "<u4"), ("ids", "<u8"), ("distinct", "<u4")])
# For each control byte, the bytes that its four ranks take.
SIZES = np.array([[1 + (c >> shift & 3) for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def encode_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block with the ids of some documents, ``counts`` of them each."""
    often = np.bincount(ids) if len(ids) else np.zeros(0, int)
    by_rank = np.argsort(-often, kind="stable")[:np.count_nonzero(often)]
    rank_of = np.zeros(len(often), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[ids] if len(ids) else np.zeros(0, np.uint32)
    extra = (ranks > 0xFF).view(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    ends = np.cumsum(extra, dtype=np.int64) + np.arange(1, len(ranks) + 1)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    begins = ends - extra - 1
    data[begins] = ranks & 0xFF
    for byte in range(1, int(extra.max(initial=0)) + 1):
        longer = extra >= byte
        data[begins[longer] + byte] = ranks[longer] >> (8 * byte) & 0xFF
    head = np.array([(len(doc_ids), len(ids), len(by_rank))], HEAD)
    parts = (head, by_rank.astype("<u4"), doc_ids.astype("<i8"), counts.astype("<u4"), control, data)
    return b"".join(x.tobytes() for x in parts)


def decode_blocks(content: bytes, with_ids: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """The blocks of a file as (doc_ids, counts, ids); without ids, they are skipped."""
    at, whole = 0, np.frombuffer(content, np.uint8)

    def take(n: int, kind: str) -> np.ndarray:
        nonlocal at
        size = n * np.dtype(kind).itemsize
        at += size
        return whole[at - size:at].view(kind) if (at - size) % 8 == 0 else np.frombuffer(content[at - size:at], kind)

    while at < len(content):
        head = np.frombuffer(content, HEAD, 1, at)[0]
        at += HEAD.itemsize
        n = int(head["ids"])
        by_rank, doc_ids, counts = take(int(head["distinct"]), "<u4"), take(int(head["documents"]), "<i8"), take(int(head["documents"]), "<u4")
        sizes = SIZES[take(-(-n // 4), "u1")].reshape(-1)[:n]
        ends = np.cumsum(sizes, dtype=np.int64)
        data = take(int(ends[-1]) if n else 0, "u1")
        at += 1  # the line feed
        ids = None
        if with_ids:
            begins = ends - sizes
            ranks = data[begins].astype(np.uint32)
            for byte in range(1, int(sizes.max(initial=1))):
                longer = sizes > byte
                ranks[longer] |= data[begins[longer] + byte].astype(np.uint32) << (8 * byte)
            ids = by_rank[ranks]
        yield doc_ids, counts, ids


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encodes all documents, each ended by ``end_id``, into a new folder of token files in doc_id order.

    The files' names order them. Spark's own text writer stores the blocks, so only finished tasks leave
    files, in any file system that Spark can write. A null text is an empty one; rows without doc_id are left out;
    repeated rows are all written; an empty table gives no blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids, bounds = text_encoder(tokenizer_path).encode(texts)
            counts = np.diff(bounds) + 1
            block = encode_block(rows.column(0).to_numpy(), counts, np.insert(ids, bounds[1:], end_id))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    (documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("lineSep", "\n").text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all documents before it) and ids.

    ids are little-endian unsigned 32-bit integers.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sum(int(counts.sum()) for _, counts, _ in decode_blocks(x.as_py(), with_ids=False)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64())], ["path", "ids"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for doc_ids, counts, ids in decode_blocks(content.as_py()):
                    bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                    texts = pa.BinaryArray.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.tobytes())])
                    yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(doc_ids)), pa.array(doc_ids), pa.array(before + bounds[:-1]), texts],
                                                     ["path", "doc_id", "begin", "ids"])
                    before += int(bounds[-1])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    # One row per file; their running total needs them together.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = files.mapInArrow(totals, "path string, ids long").select("path", before.alias("before"))
    return (files.mapInArrow(documents, "path string, doc_id long, begin long, ids binary").join(begins, "path")
            .select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "ids"))


def stored_corpus(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the ``documents`` table of a folder as token files and lists what they hold, read back."""
    tokenizer_path = tokenizer_path or vocabulary("word_bpe_49k.json")
    files = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_path, files, end_id)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
