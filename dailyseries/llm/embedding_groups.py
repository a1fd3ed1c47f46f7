"""Near-duplicate embeddings, found by hashing to lattice points.

Each table projects the vectors at random to eight dimensions and takes the nearest point of the E8 lattice as
their cell. Close vectors fall into one cell or into neighbouring ones, so a vector also looks into the nearest cell
of the lattice's other half. What meets in a cell is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.blocks import compared_in_blocks
from dailyseries.llm.components import components
from dailyseries.llm.vectors import as_matrix, is_usable
from dailyseries.session import computed_once
from dailyseries.sources.tables import read_table


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates that have an even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def lattice_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of the E8 lattice, and the nearest one of its other half; twice their coordinates."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    first = (((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1))[:, None]
    return (2 * np.where(first, whole, half)).astype(np.int64), (2 * np.where(first, half, whole)).astype(np.int64)


def embedding_groups(embeddings: DataFrame, least_cosine: float = 0.93, tables: int = 8, scale: float = 1.5, block: int = 2048) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row: which vectors of its label are near duplicates.

    Vectors of one label and length link when their cosine is at least ``least_cosine``. Null and zero vectors,
    those with null or non-finite components and those without label link with nothing. component_id is the
    smallest vec_id reachable by links, and kept marks it. Equal vectors are compared once for all. More
    ``tables`` and a smaller ``scale`` find more links and compare more; cells are compared in blocks of ``block`` vectors.
    Rows without vec_id are left out; other columns too.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2))
            for length in pc.unique(lengths).to_pylist():
                rows = batch.filter(pc.equal(lengths, length))
                vectors, labels = as_matrix(rows.column(2)), rows.column(1).to_pylist()
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                for table in range(tables):
                    # The same projection in every task.
                    axes = np.linalg.qr(np.random.default_rng(table).normal(size=(max(8, length), 8)))[0][:length]
                    for own, cell in zip((True, False), lattice_cells(vectors @ axes * scale * np.sqrt(length / 8))):
                        names = [f"{label}/{length}/{table}/".encode() + c.tobytes() for label, c in zip(labels, cell.astype(np.int16))]
                        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), rows.column(0), pa.array([own] * len(rows)), rows.column(2)], ["cell", "id", "own", "vector"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        x, y = (as_matrix(side["vector"]) for side in (left, right))
        x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
        # Two vectors that both only look into this cell have another cell to meet in, or are not close.
        near = (x @ y.T >= least_cosine) & (left["own"].to_numpy()[:, None] | right["own"].to_numpy())
        i, j = np.nonzero(near)
        a, b = left["id"].to_numpy()[i], right["id"].to_numpy()[j]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label"), "embedding").filter("vec_id IS NOT NULL")
    usable = is_usable("embedding") & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    rows = computed_once(rows.withColumn("vector", F.when(usable, F.transform("embedding", lambda x: x.cast("double") + 0.0))).drop("embedding"))
    # Equal vectors are one class, which the smallest vec_id stands for.
    classes = computed_once(rows.filter("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = computed_once(classes.select("id", "label", "vector").mapInArrow(cells, "cell binary, id long, own boolean, vector array<double>"))
    return _grouped(rows, classes, computed_once(compared_in_blocks(found, "cell", ["id", "own"], block, compare, "a long, b long").distinct()))


def _grouped(rows: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The result for each row, given the linked pairs of classes."""
    copies = classes.select("id", "copies")
    both = pairs.union(pairs.select("b", "a")).select(F.col("a"), F.col("b").alias("id"))
    linked = both.join(copies, "id").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    found = (classes.join(linked, "id", "left").join(components(pairs), "id", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the near duplicates in the ``embeddings`` table of a folder."""
    return embedding_groups(read_table(spark, folder, "embeddings", ["vec_id", "label", "embedding"]))
