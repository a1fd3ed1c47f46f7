"""Groups of documents whose sets of word shingles are nearly equal.

Two sets whose Jaccard similarity is high enough differ in few shingles, and the bound on their number follows
from their sizes. So the shingles are dealt over more partitions than can all be touched twice by differences:
one partition then holds at most one difference, and of its three parts two are equal. Every pair of parts gives
a signature, and similar sets of about equal size share at least one (PartEnum). No similar pair is missed.

Sets that share a signature are compared exactly, but never all with each other: each is compared with one of
the smallest group it might belong to, and only documents that are still in different groups are looked at again.
Of these, counts of shingles by cell rule out nearly all that are not similar before whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.llm.blocks import compared_in_blocks
from dailyseries.llm.broadcasting import sent_if_small
from dailyseries.llm.components import components
from dailyseries.llm.words import BYTE_SLICE, text_bytes, text_slices
from dailyseries.session import computed_once
from dailyseries.sources.tables import read_table

BLOCK = 512  # documents compared with each other at once
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers so that each bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Letters A to Z count as a to z; words end at ASCII white space. A text of fewer words is one shingle.
    """
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    starts = np.zeros(len(data) + 1, bool)  # a word also ends where its text ends
    starts[begins] = True
    edges = bounds[bounds < len(data)]
    starts[edges[inside[1:-1][edges]]] = True
    begins = np.flatnonzero(starts)
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if len(ends) != len(begins):
        cut = np.zeros(len(data) + 1, bool)
        cut[ends] = True
        inner = bounds[(bounds > 0)]
        cut[inner[inside[1:-1][inner - 1]]] = True
        ends = np.flatnonzero(cut)
    # The sum of byte * power of its place, moved to place 0, hashes a word.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(BASE), len(data))[:len(data)])])
    back = _powers(pow(int(BASE), -1, 1 << 64), len(data))
    word = mixed((sums[ends] - sums[begins]) * back[begins])
    first = np.searchsorted(begins, bounds)
    weights = mixed(np.arange(1, words + 1, dtype=np.uint64))
    whole = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        whole += mixed(word[i:i + len(whole)] * (weights[i] | np.uint64(1)) + weights[i])
    whole = mixed(whole)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(whole[a:b - words + 1])
        else:
            short = word[a:b]
            yield mixed((short * weights[:b - a] + weights[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else short


def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The bands of set sizes in which a set of ``size`` may meet similar ones, as (first size, last size)."""
    found, low = [], 1
    while low * percent <= size * 100:
        high = max(low, low * 3 // 2 - 1)
        if high >= size:
            found.append((low, high))
        low = high + 1
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Of two sets with at least ``percent`` similarity that are not equal, at least one signature is the same."""
    out = [np.zeros(0, np.uint64)]
    for low, high in bands(len(shingles), percent):
        differences = 2 * high * (100 - percent) // (100 + percent)
        if not differences:
            continue  # only equal sets are similar
        partitions = differences // 2 + 1
        parts = np.zeros(3 * partitions, np.uint64)
        np.add.at(parts, (shingles >> np.uint64(20)) % np.uint64(len(parts)), mixed(shingles))
        parts = parts.reshape(-1, 3)
        pairs = (parts.sum(axis=1, keepdims=True) - parts).reshape(-1)
        out.append(mixed(pairs + mixed(np.arange(len(pairs), dtype=np.uint64) + np.uint64(low << 32))))
    return np.concatenate(out)


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                similar.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return compare


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over pairs of similar documents.

    Documents are similar when their sets of ``words``-word shingles share at least ``percent`` of their union.
    Documents without words, or with null text, have no shingles and are alone. Rows without doc_id are left
    out, as are other columns; rows with the same doc_id are one document for its group and each give a row.
    """
    def key_of(shingles: np.ndarray) -> bytes | None:
        return np.array([shingles.sum(), mixed(shingles + BASE).sum()], np.uint64).tobytes() if len(shingles) else None

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, BYTE_SLICE):
            found = [(len(x), key_of(x)) for x in shingle_sets(texts, words)]
            sizes, keys = zip(*found)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "n_shingles", "key"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for rows, texts in text_slices(batches, BYTE_SLICE):
            doc_ids, found = [], [np.zeros(0, np.uint64)]
            for doc_id, shingles in zip(rows.column(0).to_pylist(), shingle_sets(texts, words)):
                key = key_of(shingles)
                if key and key not in seen:  # copies need no signatures of their own
                    found.append(signatures(shingles, percent))
                    doc_ids.append(np.full(len(found[-1]), doc_id))
                    seen.add(key)
            if len(seen) > 100_000:
                seen.clear()
            flat = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(np.concatenate([np.zeros(0, np.int64), *doc_ids]))], ["signature", "doc_id"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, BYTE_SLICE):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([x.tobytes() for x in shingle_sets(texts, words)], pa.binary())], ["doc", "shingles"])

    documents = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    summary = computed_once(documents.mapInArrow(summaries, "doc_id long, n_shingles long, key binary"))
    # Documents with equal sets are one class, which its smallest doc_id stands for. A class may hold a large share of
    # all documents, so it is dealt over buckets, and only one row for each bucket meets in a task.
    dealt = summary.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    firsts = (dealt.filter("key IS NOT NULL").groupBy("key", "bucket").agg(F.min("doc_id").alias("doc"))
              .withColumn("doc", F.min("doc").over(Window.partitionBy("key"))))
    classes = computed_once(dealt.join(firsts, ["key", "bucket"], "left").select("doc_id", "n_shingles", F.coalesce("doc", "doc_id").alias("doc")))

    of_signature = Window.partitionBy("signature")
    shared = (documents.mapInArrow(signed, "signature long, doc_id long")
              .withColumns({"low": F.min("doc_id").over(of_signature), "high": F.max("doc_id").over(of_signature)})
              .filter("low < high").select("signature", "doc_id"))
    members = computed_once(shared.join(classes.select("doc_id", "doc").distinct(), "doc_id").select("signature", "doc").distinct())

    def shingles_of(docs: DataFrame) -> DataFrame:
        some = sent_if_small(computed_once(docs.select(F.col("doc").alias("doc_id")).distinct()))
        return documents.join(some, "doc_id", "left_semi").mapInArrow(sets, "doc long, shingles binary").filter("octet_length(shingles) > 0")

    outlines = computed_once(shingles_of(members).mapInArrow(_outlines, "doc long, size long, outline binary"))
    links = _links(members, outlines, shingles_of, percent)
    found = components(links).select(F.col("id").alias("doc"), "component")
    return classes.join(found, "doc", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc").alias("component_id"))


def _links(members: DataFrame, outlines: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Pairs of similar documents that connect all documents which similar pairs connect."""
    def both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
        """Adds a column of the rows of both documents to each pair."""
        for side in ("a", "b"):
            pairs = pairs.join(rows.select(F.col("doc").alias(side), F.col(column).alias(f"{side}_{column}")), side)
        return pairs.select("a", "b", f"a_{column}", f"b_{column}")

    def similar(pairs: DataFrame) -> DataFrame:
        # Outlines are short and rule out most pairs; only the others need whole sets.
        possible = computed_once(both(pairs, outlines.select("doc", F.struct("size", "outline").alias("outline")), "outline")
                                 .select("a", "b", "a_outline.*", F.col("b_outline.size").alias("b_size"), F.col("b_outline.outline").alias("b_outline"))
                                 .mapInArrow(_possible_pairs(percent), "a long, b long"))
        shingles = computed_once(shingles_of(possible.select(F.explode(F.array("a", "b")).alias("doc"))))
        return computed_once(both(possible, shingles, "shingles").mapInArrow(_compare(percent), "a long, b long"))

    spark = members.sparkSession
    links = compared = spark.createDataFrame([], "a long, b long")
    grouped = members.withColumn("label", F.col("doc"))
    of_signature = Window.partitionBy("signature")
    while True:
        # What shares a signature but not yet a group; each document meets the smallest group it may belong to.
        grouped = computed_once(grouped.withColumns({"low": F.min(F.struct("label", "doc")).over(of_signature), "high": F.max("label").over(of_signature)})
                                .filter(F.col("low.label") < F.col("high")))
        pairs = (grouped.filter(F.col("label") > F.col("low.label")).groupBy(F.col("doc").alias("a"), F.col("low.doc").alias("b")).count()
                 .join(compared, ["a", "b"], "left_anti").groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
        pairs = computed_once(pairs)
        new = similar(pairs)
        compared, links = compared.union(pairs), links.union(new)
        if 10 * new.count() <= pairs.count():
            break
        labels = components(links).select(F.col("id").alias("doc"), "component")
        grouped = (grouped.select("signature", "doc").join(labels, "doc", "left")
                   .select("signature", "doc", F.coalesce("component", "doc").alias("label")))
    # What is left mostly shares signatures with documents that it is not similar to. Outlines rule nearly all of these out.
    rest = grouped.select("signature", "doc", "label", F.count("*").over(of_signature).alias("held")).join(outlines, "doc")
    member = F.struct("doc", "label", "size", "outline")
    few = (rest.filter(F.col("held") <= BLOCK).groupBy("signature").agg(F.collect_list(member).alias("members")).select("members")
           .mapInArrow(_possible_in_groups(percent), "a long, b long"))
    many = compared_in_blocks(rest.filter(F.col("held") > BLOCK).drop("held"), "signature", ["doc"], BLOCK, _possible_in_blocks(percent), "a long, b long")
    return links.union(similar(computed_once(few.union(many).distinct().join(compared, ["a", "b"], "left_anti"))))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of each document fall into each of some cells, about eight for a cell.

    The outlines of two sets differ by no more than the sets do. Numbers of cells are powers of two, so a finer outline
    can be folded to a coarser one.
    """
    for batch in batches:
        sizes, outlines = [], []
        for x in batch.column(1):
            x = np.frombuffer(x.as_py(), np.uint64)
            cells = 1 << max(6, (len(x) // 8).bit_length())
            counts = np.bincount((x & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
            sizes.append(len(x))
            outlines.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(outlines, pa.binary())], ["doc", "size", "outline"])


def _folded(outlines: list[bytes], cells: int) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.uint8).reshape(-1, cells).sum(axis=0, dtype=np.int32) for x in outlines])


def _possible_pairs(percent: int):
    """Leaves the pairs whose outlines allow that they are similar."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keep = batch.column(2).to_numpy() + batch.column(4).to_numpy(), []
            for size, a, b in zip(sizes, batch.column(3).to_pylist(), batch.column(5).to_pylist()):
                a, b = _folded([a], min(len(a), len(b))), _folded([b], min(len(a), len(b)))
                keep.append(np.abs(a - b).sum() * (100 + percent) <= size * (100 - percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return possible


def _met(left: tuple, right: tuple, percent: int) -> np.ndarray:
    """Pairs from two blocks, in different groups, whose outlines allow that they are similar.

    A block is its documents, their groups, their sizes and their outlines.
    """
    cells = min(map(len, left[3] + right[3]))
    theirs, found = _folded(right[3], cells), [np.zeros((2, 0), np.int64)]
    for doc, label, size, outline in zip(*left[:3], _folded(left[3], cells)):
        near = np.abs(theirs - outline).sum(axis=1) * (100 + percent) <= (right[2] + size) * (100 - percent)
        other = right[0][near & (right[1] != label)]
        found.append(np.stack([np.maximum(other, doc), np.minimum(other, doc)]))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _possible_in_blocks(percent: int):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = _met(*((*(side[c].to_numpy() for c in ("doc", "label", "size")), side["outline"].to_pylist()) for side in (left, right)), percent)
        return pa.table({"a": a, "b": b})

    return compare


def _possible_in_groups(percent: int):
    """The same for rows that each hold a whole group."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, found = batch.column(0), [np.zeros((2, 0), np.int64)]
            docs, labels, sizes, outlines = lists.flatten().flatten()
            docs, labels, sizes, outlines = docs.to_numpy(), labels.to_numpy(), sizes.to_numpy(), outlines.to_pylist()
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            for i, j in zip(ends[:-1], ends[1:]):
                group = docs[i:j], labels[i:j], sizes[i:j], outlines[i:j]
                found.append(_met(group, group, percent))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the ``documents`` table of a folder by sets of three-word shingles that are 90 % alike."""
    return similar_groups(read_table(spark, folder, "documents", ["doc_id", "text"]), words=3, percent=90)
