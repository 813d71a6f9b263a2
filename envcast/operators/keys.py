"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead each row is
tagged with ``monotonically_increasing_id`` (partition index in the upper
bits, position in the partition in the lower 33 bits) and the tagged rows
are written once to a fresh folder under the shared checkpoint directory, so
the tags are fixed by a single computation.  Each partition's row count then
gives a running offset per partition - a table with one row per partition -
which is broadcast back.  Keys are 1..n without gaps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def write_in_order(df: DataFrame, order_by: list[str], path: str) -> DataFrame:
    """Write ``df`` as files that hold its rows in order when they are read by name, and return them.

    Rows are dealt by ranges of ``order_by``, so equally large files keep the
    order of the whole table however many rows share the first column.  Column
    ``_mid`` grows in that order; ``numbered`` turns it into positions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _tagged_copy(df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by), path)


def _tagged_copy(df: DataFrame, path: str | None = None) -> DataFrame:
    from envcast.workspace import job_dir

    path = path or job_dir(df.sparkSession, "keys", uuid.uuid4().hex)
    df.withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sequential_ids(df: DataFrame, id_col: str, order_by: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n.

    With ``order_by`` the numbers follow that (unique) ordering: rows are
    range-partitioned and sorted within partitions before tagging, so the
    partition index and the position inside it give the global order.
    Without it the numbering follows the physical layout.
    """
    if order_by:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    return numbered(_tagged_copy(df), id_col)


def numbered(tagged: DataFrame, id_col: str) -> DataFrame:
    """``id_col`` from 1 without gaps, in the order of the written tags."""
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small and bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        id_col, (F.col("_offset") + row_in_part + 1).cast("bigint")
    )
    return out.drop("_mid", "_part", "_offset")
