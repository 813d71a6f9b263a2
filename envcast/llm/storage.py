"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcast.workspace import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    A written table is computed once however often it is read, cuts the
    lineage, and survives the loss of any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Narrow rows (ids, hashes, a few numbers) that fit every executor as a broadcast table.
BROADCAST_ROWS = 500_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has few rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
