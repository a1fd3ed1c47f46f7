"""Session settings and the shared work folder.

Jobs that store collections, checkpoint lineage or keep streaming progress need
a folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
folder of its own, so the same code runs unchanged in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry; deployments may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dailyseries",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line use."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder; a cluster session without it is an error, as a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dailyseries-"))
    # The setting itself is fixed once a session runs, so the folder is kept in its context.
    return re.sub("^file:/+", "/", spark.sparkContext.getCheckpointDir())


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def short_lived_shuffles(spark: SparkSession):
    """Within it, the shuffle files of a job go as soon as the job has ended.

    Otherwise they stay until the driver collects its garbage, so a run of many writes holds the shuffles of all of them
    on disk at once.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def open_writers(spark: SparkSession, parts: int = 32):
    """Within it, a task that writes up to so many parts of a partitioned table keeps their files open and sorts no rows."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(parts))


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder.

    For plans that read one intermediate in several branches: Catalyst prunes
    each branch to its own columns, so their shuffles differ and are not
    reused, and the intermediate would otherwise be recomputed per branch.
    The reliable checkpoint also cuts the lineage, so a lost executor does
    not send the job back to the raw feeds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as a compressed table, for large results that several branches read.

    Does what ``computed_once`` does in a fraction of the space, and each branch reads only the columns it needs.
    """
    folder = new_work_dir(df.sparkSession, "stored")
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
