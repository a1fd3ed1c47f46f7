"""The feed tables as stored Parquet files in one folder.

Each table lives at ``<folder>/<name>.parquet``. Readers select only the
columns a job uses, so the Parquet scan reads no more than it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("states", "units", "feed_files", "case_feed", "dose_feed", "feed_runs")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One table of the folder, optionally narrowed to some columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def case_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_feed")


def dose_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dose_feed")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_runs")


def units(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "units")


def states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "states")
