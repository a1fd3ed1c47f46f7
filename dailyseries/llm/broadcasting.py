"""Sending one side of a join to every task only where its size is known to allow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sent_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df``, whose rows must be short, marked for broadcast if it has at most ``rows`` of them; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df
