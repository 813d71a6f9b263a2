"""Latest-fetch-wins upserts of landed feed rows into a current-forecast table.

Each micro-batch is merged into a versioned table: only the forecast weeks
that the batch touches are read and written anew, and readers see them with the
commit.  A row replaces the target row of its key when its fetch is later, or
equally late with a larger run_id, so the result does not depend on arrival
order, late rows of older runs never win, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envcast.functions import week_number
from envcast.sinks.versions import VersionedTable
from envcast.sources.tables import nan_as_null

UPSERT_KEY = ["location_id", "date", "utc_offset_seconds"]


def latest_per_key(rows: DataFrame, measures: list[str]) -> DataFrame:
    """The row of the latest fetch (then largest run_id) for every key; a map-side aggregate."""
    best = rows.groupBy(*UPSERT_KEY).agg(F.max(F.struct("fetched_at", "run_id", *measures)).alias("_w"))
    return best.select(*UPSERT_KEY, "_w.run_id", "_w.fetched_at", *[F.col(f"_w.{m}").alias(m) for m in measures])


def current_table(spark: SparkSession, path: str, measures: list[str]) -> VersionedTable:
    """The current-forecast table, cut into forecast weeks."""
    fields = [("location_id", T.LongType()), ("date", T.TimestampNTZType()), ("utc_offset_seconds", T.IntegerType()), ("run_id", T.LongType()), ("fetched_at", T.TimestampType())]
    fields += [(m, T.DoubleType()) for m in measures] + [("week", T.IntegerType())]
    return VersionedTable(spark, path, T.StructType([T.StructField(*f) for f in fields]), "week")


def merge_batch(batch: DataFrame, number: int, table: VersionedTable, measures: list[str]) -> None:
    """Merge one batch of landed rows into the table as commit ``number``."""

    def latest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, measures).withColumn("week", week_number("date"))

    table.merge(latest(nan_as_null(batch.select(*UPSERT_KEY, "run_id", "fetched_at", *measures))), number, latest)


def upsert_writer(path: str, measures: list[str]):
    """``foreachBatch`` function merging each micro-batch into the table below ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, current_table(batch.sparkSession, path, measures), measures)

    return write
