"""Byte-pair encoding of a corpus through a table of its distinct words, and decoding by id.

Words repeat, so the corpus is split into words first, every distinct word is encoded once, and its ids are
put back at each place where the word stands. Documents travel in blocks: a block lists its distinct words and
writes its texts as numbers in that list, so a word crosses the network once per block, not once per use. The words are
dealt over parts by their hash, and those of a block and a part travel together in compressed form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.llm.words import encode_words, load_tokenizer, split_words, text_bytes, text_slices, vocabulary
from dailyseries.sources.tables import read_table


# The larger a block, the fewer words are sent for a text.
BLOCK_BYTES = 8 << 20
# Ids decoded at once.
DECODED_AT_ONCE = 1 << 20
WORDS = "block long, part int, bytes long, lengths binary, words binary"
IDS = "block long, part int, n long, lengths binary, ids binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, compressed plane by plane: most high bytes are equal."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1)


def _parts(words: pa.StringArray, parts: int) -> np.ndarray:
    """The part of each word, by a hash of its bytes."""
    data, bounds = text_bytes(words)
    view = memoryview(data)
    return np.array([xxhash.xxh3_64_intdigest(view[a:b]) % parts for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], np.int32)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple]:
    """A block per slice of text: key, doc_ids, first word of each, word numbers, distinct words and their parts.

    The key is a hash of the content, so that it is the same if a lost task runs again. Frequent words have small numbers.
    """
    for rows, texts in text_slices(batches, BLOCK_BYTES):
        words, first = split_words(texts)
        doc_ids = rows.column(0)
        key = xxhash.xxh3_64_intdigest(text_bytes(texts)[0].tobytes() + repr(doc_ids.to_pylist()).encode()) - (1 << 63)
        codes = words.indices.to_numpy()
        by_rank = np.argsort(-np.bincount(codes, minlength=len(words.dictionary)), kind="stable")
        rank = np.empty(len(by_rank), np.uint32)
        rank[by_rank] = np.arange(len(by_rank))
        distinct = words.dictionary.take(pa.array(by_rank))
        yield key, doc_ids, first, rank[codes], distinct, _parts(distinct, parts)


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The ids of each document: doc_id and ids (array of int), as the tokenizer gives them for the whole text.

    A null text is an empty one and has no ids. Repeated rows each give a row; other columns are left out. The
    documents are read twice and must come in the same order, as those of a stored table do; otherwise the job fails.
    There are as many parts of words as shuffle partitions, and a task remembers the words of one part.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one = lambda value, kind: pa.array([value], kind)

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc_ids, first, codes, _, part in _blocks(batches, parts):
            yield pa.RecordBatch.from_arrays([one(key, pa.int64()), one(doc_ids.to_pylist(), pa.list_(pa.int64())), one(first, pa.list_(pa.int64())),
                                              one(_pack(codes), pa.binary()), one(_pack(part), pa.binary())], ["block", "doc_ids", "first", "codes", "parts"])

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, _, _, distinct, part in _blocks(batches, parts):
            order = np.argsort(part, kind="stable")
            data, bounds = text_bytes(distinct.take(pa.array(order)))
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
            rows = [(key, int(part[order[a]]), int(bounds[b] - bounds[a]), _pack(np.diff(bounds[a:b + 1])),
                     pa.compress(data[bounds[a]:bounds[b]].tobytes(), codec="zstd", asbytes=True)) for a, b in zip(cuts, cuts[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                                                 ["block", "part", "bytes", "lengths", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known, last = load_tokenizer(tokenizer_path), {}, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["part"] != last:
                known, last = {}, row["part"]
            ends = np.cumsum(np.append(0, _unpack(row["lengths"])), dtype=np.int32)
            data = pa.decompress(row["words"], row["bytes"], codec="zstd")
            words = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), data).to_pylist()
            new = [w for w in words if w not in known]
            known.update(zip(new, encode_words(tokenizer, new)))
            ids = [known[w] for w in words]
            yield pa.RecordBatch.from_arrays([one(row["block"], pa.int64()), one(row["part"], pa.int32()), one(len(ids), pa.int64()),
                                              one(_pack(np.array([len(x) // 4 for x in ids])), pa.binary()), one(_pack(np.frombuffer(b"".join(ids), "<u4")), pa.binary())],
                                             ["block", "part", "n", "lengths", "ids"])

    def put_back(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = pc.sort_indices(words["part"])
        rows = words.take(order).select(["part", "lengths", "ids"]).to_pylist()
        # Repeated blocks bring their words once each; one of them serves all.
        encoded = [row for row, before in zip(rows, [{"part": None}, *rows]) if row["part"] != before["part"]]
        lengths = np.concatenate([np.zeros(0, np.int64), *(_unpack(row["lengths"]) for row in encoded)])
        flat = np.concatenate([np.zeros(0, np.int32), *(_unpack(row["ids"]) for row in encoded)])
        begins = np.cumsum(lengths) - lengths
        out = []
        for row in texts.to_pylist():
            order = np.argsort(_unpack(row["parts"]), kind="stable")
            if len(order) != len(lengths):
                raise RuntimeError("the documents came in another order when read again; store them first")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            number = place[_unpack(row["codes"])]
            size = lengths[number]
            ends = np.append(0, np.cumsum(size))
            at = np.arange(ends[-1]) + np.repeat(begins[number] - ends[:-1], size)
            out.append(pa.table([pa.array(row["doc_ids"], pa.int64()), pa.ListArray.from_arrays(pa.array(ends[row["first"]], pa.int32()), pa.array(flat[at], pa.int32()))], ["doc_id", "ids"]))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    texts = rows.mapInArrow(texts_of, "block long, doc_ids array<long>, first array<long>, codes binary, parts binary")
    words = (rows.mapInArrow(words_of, WORDS).repartition(parts, "part").sortWithinPartitions("part").mapInArrow(encode, IDS))
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(put_back, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``: each id is joined to its piece in the vocabulary.

    For vocabularies without a decoder of their own, whose pieces are joined by spaces. Null ids give a null
    text, no ids an empty one; ids outside the vocabulary are left out.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        if tokenizer.decoder is not None:
            raise ValueError("this vocabulary has a decoder of its own")
        by_piece = tokenizer.get_vocab(with_added_tokens=True)
        pieces = [None] * (max(by_piece.values()) + 1)
        for piece, i in by_piece.items():
            pieces[i] = piece
        pieces = pa.array(pieces, pa.string())
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy())
            first = 0
            while first < len(batch):  # bounds the text held at once
                part = batch.slice(first, max(1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + DECODED_AT_ONCE, side="right")) - first))
                first += len(part)
                ids = part["ids"]
                flat = ids.flatten()
                known = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))), flat, None)
                bounds = pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]), pa.int32())
                words = pa.ListArray.from_arrays(bounds, pieces.take(known))
                text = pc.if_else(ids.is_valid(), _joined(words), None)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField("text", T.StringType())]))


def _joined(words: pa.ListArray) -> pa.StringArray:
    """The words of each list with spaces between them; missing words are left out."""
    if words.values.null_count:
        return pa.array([" ".join(w for w in x if w is not None) for x in words.to_pylist()], pa.string())
    return pc.binary_join(words, " ")


def round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes and decodes the ``documents`` table of a folder, with checksums of the ids and the decoded texts."""
    tokenizer_path = tokenizer_path or vocabulary("word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer_path)
    return decode_documents(encoded, tokenizer_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
