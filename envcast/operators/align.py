"""Aligning the two hourly feeds.

The feeds meet on the local wall-clock hour of a fetch run.  The default key
(location_id, run_id, date) is a wall-clock join: when clocks go
back, the repeated local hour pairs 2 x 2.  ``utc=True`` adds
``utc_offset_seconds`` to the key so each occurrence pairs with its own
counterpart.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcast.schemas import AIR_MEASURES, HOUR_KEYS, MEASURES, WEATHER_MEASURES


def merge_keys(utc: bool = False) -> list[str]:
    return HOUR_KEYS + (["utc_offset_seconds"] if utc else [])


COPIES = "copies"


def counted(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies.

    Rows that lie together by series are counted where they lie.  Others are
    counted inside each task first, so that copies move as one row per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


SERIES = ["location_id", "run_id"]


def allow_series_copartitioning(spark) -> None:
    """Let a join on (location_id, run_id, date, ...) reuse a partitioning by (location_id, run_id).

    Both feeds are then shuffled once, by series, and the join, the
    per-series windows after it and the aggregates on the series keys run
    without moving the merged rows again.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def by_series(df: DataFrame) -> DataFrame:
    """Rows dealt out by series over all shuffle partitions.

    The stated number keeps adaptive execution from joining partitions into
    few large ones: hourly rows pack so well in a shuffle that tasks of a usual
    packed size would need gigabytes for the hash tables and sorts that follow.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *SERIES)


def merge_counted(weather: DataFrame, air: DataFrame, utc: bool = False, measures: list[str] = MEASURES, carry: list[str] = []) -> DataFrame:
    """Distinct merged hours with ``copies``, the number of times each occurs in the merge.

    The join pairs distinct feed rows only; a merged row stands for
    (weather copies) x (air copies) identical rows, so copies never pair up
    one by one.  Both sides are partitioned by series (one fetch run of one
    location, bounded by the forecast horizon), so a hot location still
    spreads over all tasks and the merged rows stay grouped by series for
    the fill that follows.  Only ``measures`` and the weather columns in
    ``carry`` are read and kept; rows that differ in others then count as copies.
    """
    keys = merge_keys(utc)
    allow_series_copartitioning(weather.sparkSession)
    w = counted(by_series(weather.select(*keys, *carry, *(m for m in WEATHER_MEASURES if m in measures)))).withColumnRenamed(COPIES, "_cw")
    a = counted(by_series(air.select(*keys, *(m for m in AIR_MEASURES if m in measures)))).withColumnRenamed(COPIES, "_ca")
    joined = w.join(a, keys, "inner")
    return joined.select(*keys, *carry, *(m for m in MEASURES if m in measures), (F.col("_cw") * F.col("_ca")).alias(COPIES))


def expand_copies(df: DataFrame) -> DataFrame:
    """One output row per copy, dropping the ``copies`` column."""
    cols = [c for c in df.columns if c != COPIES]
    return df.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES).cast("bigint"))).alias("_i")).drop("_i")


def merge_feeds(weather: DataFrame, air: DataFrame, utc: bool = False, measures: list[str] = MEASURES) -> DataFrame:
    """Inner equi-join of the feeds; hours missing from either side drop out.

    Exact copies are kept and multiply: a row occurs (weather copies) x (air
    copies) times.
    """
    return expand_copies(merge_counted(weather, air, utc, measures))


def feed_coverage_gaps(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Run hours present in exactly one feed, with the feed that lacks them.

    A full outer join of the two distinct hour sets; partial aggregation
    collapses copies before the shuffle.
    """
    keys = HOUR_KEYS + ["utc_offset_seconds"]
    w = weather.select(*keys).distinct().withColumn("_w", F.lit(True))
    a = air.select(*keys).distinct().withColumn("_a", F.lit(True))
    both = w.join(a, keys, "full_outer")
    return both.filter(F.col("_w").isNull() | F.col("_a").isNull()).select(
        *keys, F.when(F.col("_a").isNull(), F.lit("air")).otherwise(F.lit("weather")).alias("missing_from")
    )


def repeated_local_hours(feed: DataFrame) -> DataFrame:
    """Local hours of a run that occur under two or more UTC offsets (clocks went back).

    Only a run that has several offsets can repeat an hour, and few have, so
    the hours of all other runs are left out before hours are grouped.
    """
    offset = "utc_offset_seconds"
    runs = feed.groupBy(*SERIES).agg(F.min(offset).alias("_min"), F.max(offset).alias("_max")).filter("_min < _max")
    runs = runs.select(*(F.col(c).alias(f"_{c}") for c in SERIES))
    same_run = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SERIES))
    return (
        feed.join(runs, same_run, "left_semi")
        .groupBy(*HOUR_KEYS)
        .agg(F.count_distinct(offset).alias("offsets"), F.min(offset).alias("min_offset"), F.max(offset).alias("max_offset"))
        .filter(F.col("offsets") >= 2)
    )
