"""From raw documents to packed training sequences.

The stages run in the order of STAGES. Each takes the documents that the one before kept and, but for the last,
returns documents with the same columns. Its result is stored and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.broadcasting import sent_if_small
from dailyseries.llm.language import UNKNOWN, learn, predict
from dailyseries.llm.line_runs import without_repeated_runs
from dailyseries.llm.near_duplicates import similar_groups
from dailyseries.llm.packing import packed_pieces
from dailyseries.llm.words import vocabulary
from dailyseries.session import computed_once, new_work_dir
from dailyseries.sources.tables import read_table


def _told_apart(docs: DataFrame) -> DataFrame:
    """The documents with a doc_id of their own each, in the order of the given ones, which ``_given`` keeps.

    Null ones come last. Of rows equal in doc_id and text one stays. Where doc_id tells all apart, it is used as it is.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("_given", F.col("doc_id"))
    ordered = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return computed_once(ordered.withColumn("_given", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()))


def _as_given(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_given")).drop("_given")


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not listed."""
    return docs.join(sent_if_small(computed_once(doc_ids.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: those with null text or without a letter."""
    own = _told_apart(docs)
    languages = predict(own, learn(docs))
    return _as_given(_without(own, languages.filter(F.col("lang_pred") == UNKNOWN)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages of 50 words or more that an earlier document has, and documents of which nothing is left."""
    own = {name: f"_own_{name}" for name in ("lines", "removed_lines") if name in docs.columns}  # would be replaced by counts
    cleaned = without_repeated_runs(docs.withColumnsRenamed(own).withColumn("_length", F.length("text")))
    empty = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    kept = cleaned.filter(~F.coalesce(empty, F.lit(False))).drop("lines", "removed_lines").withColumnsRenamed({b: a for a, b in own.items()})
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.length("text") < F.col("_length"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of similar ones."""
    own = _told_apart(docs)
    return _as_given(_without(own, similar_groups(own).filter("doc_id <> component_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents and places them in sequences of 2,048 tokens."""
    return packed_pieces(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_language),
    ("repeated lines", remove_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder and returns the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
