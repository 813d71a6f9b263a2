"""Cleanup of scored hourly rows: full-row deduplication and gap filling.

Gaps are filled within one series, the rows of one (location_id, run_id)
ordered by date with the measures as tie-breakers.  A series is one fetch run,
so its length is bounded by the forecast horizon however large the table
grows, and the window partitions stay small even for a hot location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envcast.schemas import MEASURES, SCORES, SERIES_KEYS

FILL_COLUMNS = MEASURES + SCORES


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL.  Partial aggregation collapses
    copies inside each task before the shuffle, so a hot group of copies never
    reaches one task whole."""
    return df.dropDuplicates()


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each group of identical rows."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def series_order(order_cols: list[str] | None = None, descending: bool = False) -> list[Column]:
    """date, then the measures in source order; ascending with NULLs first
    (or the exact reverse)."""
    cols = ["date"] + (MEASURES if order_cols is None else order_cols)
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def _window(partition: list[str], order: list[Column]):
    return Window.partitionBy(*partition).orderBy(*order)


def forward_fill(
    df: DataFrame,
    columns: list[str] = FILL_COLUMNS,
    partition: list[str] = SERIES_KEYS,
    order: list[Column] | None = None,
) -> DataFrame:
    """Each NULL takes the nearest earlier non-NULL value of its series."""
    order = series_order() if order is None else order
    running = _window(partition, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fill = set(columns)
    return df.select(*[F.last(c, True).over(running).alias(c) if c in fill else F.col(c) for c in df.columns])


def backward_fill(
    df: DataFrame,
    columns: list[str] = FILL_COLUMNS,
    partition: list[str] = SERIES_KEYS,
    order: list[Column] | None = None,
) -> DataFrame:
    """Each NULL takes the nearest later non-NULL value of its series.

    Written as a running frame over the reversed order: linear per series,
    where a ``currentRow..unboundedFollowing`` frame is quadratic.
    """
    order = series_order(descending=True) if order is None else order
    running = _window(partition, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fill = set(columns)
    return df.select(*[F.last(c, True).over(running).alias(c) if c in fill else F.col(c) for c in df.columns])


def fill_gaps(
    df: DataFrame,
    columns: list[str] = FILL_COLUMNS,
    partition: list[str] = SERIES_KEYS,
    order: list[Column] | None = None,
) -> DataFrame:
    """Forward fill, then backward fill of what is left.

    After the forward fill only leading gaps remain, and each takes the first
    non-NULL value of the series.  Both windows share one partitioning and one
    ordering, so the whole fill costs one sort per series.
    """
    order = series_order() if order is None else order
    w = _window(partition, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fill = set(columns)
    return df.select(
        *[
            F.coalesce(F.last(c, True).over(running), F.first(c, True).over(whole)).alias(c) if c in fill else F.col(c)
            for c in df.columns
        ]
    )
