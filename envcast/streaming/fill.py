"""A continuously maintained, gap-filled scored series per location and run.

Each micro-batch of newly matched hours is appended to the scored store;
then every series the batch touched is re-filled from its complete stored
rows and written as a new version.  The current series is the newest version
of each hour, so a late row also corrects the filled values after it.  A
series is one fetch run, so the re-fill reads a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from envcast.operators.cleaning import FILL_COLUMNS, forward_fill
from envcast.schemas import SERIES_KEYS


def series_order():
    """Within a series the earlier instant comes first: date, then the larger offset."""
    return [F.col("date").asc(), F.col("utc_offset_seconds").desc()]


FETCH_WEEK = "fetch_week"


def fetch_week(fetched_at: str = "fetched_at"):
    """UTC week number of the fetch; the scored store is partitioned by it.

    A week keeps the partition count low while a micro-batch, whose late rows
    reach back days rather than months, still touches only a few partitions.
    """
    return F.floor(F.unix_seconds(F.col(fetched_at)) / (7 * 86400)).cast("int")


def fill_writer(scored_store: str, filled_changelog: str):
    """``foreachBatch`` function: store the batch, then re-fill and version its series.

    Batch rows carry ``fetch_week``; the store is partitioned by it, so the
    re-fill reads only the fetch weeks of the series the batch touched.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Matched hours lie together by forecast week, so a task has few fetch weeks to write.
        batch.write.mode("overwrite").partitionBy(FETCH_WEEK).parquet(f"{scored_store}/_batch={batch_id}")
        # The schema is stated because a batch without matches leaves no file to infer it from.
        mine = spark.read.schema(batch.schema).parquet(f"{scored_store}/_batch={batch_id}")
        touched = mine.select(*SERIES_KEYS, FETCH_WEEK).distinct()
        stored = spark.read.schema(StructType([*batch.schema, StructField("_batch", LongType())])).parquet(scored_store)
        # The few touched weeks become a partition filter, so other weeks are not read.
        weeks = [row[0] for row in touched.select(FETCH_WEEK).distinct().collect()]
        series = stored.filter(F.col(FETCH_WEEK).isin(weeks)).join(touched.select(*SERIES_KEYS), SERIES_KEYS, "left_semi")
        cols = [c for c in batch.columns if c != FETCH_WEEK]
        filled = forward_fill(series.select(*cols), FILL_COLUMNS, SERIES_KEYS, series_order())
        filled.write.mode("overwrite").parquet(f"{filled_changelog}/_batch={batch_id}")

    return write
