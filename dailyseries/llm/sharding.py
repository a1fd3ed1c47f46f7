"""Dealing documents over shards of nearly equal size, with equal texts always in one shard.

The sizes are balanced by largest differencing: a partial partition splits some groups over all shards; the two
with the greatest spread are combined again and again, the fullest shard of one with the emptiest of the other.
Each task combines the groups it holds into one partial partition. Only the shard sizes of these, a few numbers
per task, are then combined on the driver in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.numbering import numbered
from dailyseries.session import computed_once
from dailyseries.sources.tables import read_table


def combine_partitions(partials: list[list[int]]) -> list[list[int]]:
    """For each partial partition, given as the sizes of its shards, the final shard of each of its shards."""
    heap = []
    for i, sizes in enumerate(partials):
        order = sorted(range(len(sizes)), key=lambda k: -sizes[k])
        heap.append((min(sizes) - max(sizes), i, [sizes[k] for k in order], [(i, k) for k in order]))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        (_, _, a, in_a), (_, _, b, in_b) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sorted(zip([x + y for x, y in zip(a, reversed(b))], zip(in_a, reversed(in_b))), key=lambda x: -x[0])
        sizes = [x[0] for x in joined]
        heapq.heappush(heap, (sizes[-1] - sizes[0], number, sizes, [x[1] for x in joined]))
        number += 1
    final = [[0] * len(sizes) for sizes in partials]
    for shard, members in enumerate(heap[0][3] if heap else []):
        waiting = [members]
        while waiting:
            a, b = waiting.pop()
            if isinstance(a, tuple):
                waiting += [a, b]
            else:
                final[a][b] = shard
    return final


def deal(items: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` (from 0) to rows with ``group`` and ``size`` so that sizes are nearly equal and groups stay whole.

    A group larger than a shard's share fills a shard alone, as it cannot be divided. Rows with a null group or
    size are kept and weigh nothing; null groups form one group. An empty table gives an empty result.
    """
    spark = items.sparkSession
    items = computed_once(items)

    def within_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({"group": [], "size": []}), *frames])
        if len(held):
            places = combine_partitions([[int(x)] + [0] * (shards - 1) for x in held["size"]])
            yield pd.DataFrame({"part": TaskContext.get().partitionId(), "group": held["group"], "place": [x[0] for x in places], "size": held["size"]})

    kind = items.schema["group"].dataType.simpleString()
    groups = items.groupBy("group").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("size"))
    split = computed_once(groups.mapInPandas(within_task, f"part int, group {kind}, place int, size long"))
    # As many rows as tasks times shards.
    sums = split.groupBy("part", "place").agg(F.sum("size").alias("size")).collect()
    sizes = {part: [0] * shards for part in {r["part"] for r in sums}}
    for r in sums:
        sizes[r["part"]][r["place"]] = r["size"]
    final = combine_partitions(list(sizes.values()))
    places = spark.createDataFrame([(part, place, shard) for part, row in zip(sizes, final) for place, shard in enumerate(row)],
                                   "part int, place int, shard int")
    of_group = split.join(places, ["part", "place"]).select(F.col("group").alias("_group"), "shard")
    return items.join(of_group, F.col("group").eqNullSafe(F.col("_group"))).drop("_group")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deals the ``documents`` table of a folder over shards of nearly equal bytes, copies together.

    A document weighs the bytes of its text and 16 more. ``slot`` numbers the documents of a shard from 0.
    A null text is stored as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    items = read_table(spark, folder, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("group"))
    return numbered(deal(items, shards), "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
