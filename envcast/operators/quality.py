"""Profiling and data-quality checks.

Every statistic is a distributed aggregate.  Moments come from one wide
aggregation with map-side partial aggregation.  Exact interpolated quartiles
avoid gathering a column into one task: values are first counted per distinct
(column, value), so a value repeated by a third of all rows collapses to one
row inside each task, the counts are range-partitioned and sorted, and each
value's position in its column comes from per-partition running counts plus a
small offset table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from envcast.functions import wall_clock_epoch_seconds
from envcast.schemas import FLAGS, MEASURES, SCORES

QUARTILES = (0.25, 0.5, 0.75)
PROFILED_COLUMNS = MEASURES + SCORES + FLAGS + ["date"]

# Physical ranges, inclusive, of the landed measures: (column, low, high); None is unbounded.
PHYSICAL_RANGES = [
    ("temperature_2m", -80.0, 140.0),
    ("relative_humidity_2m", 0.0, 100.0),
    ("precipitation_probability", 0.0, 100.0),
    ("precipitation", 0.0, None),
    ("wind_speed_10m", 0.0, None),
    ("soil_temperature_0cm", -80.0, 140.0),
    ("soil_moisture_0_to_1cm", 0.0, 1.0),
    ("pm10", 0.0, None),
    ("pm2_5", 0.0, None),
    ("carbon_monoxide", 0.0, None),
    ("ozone", 0.0, None),
    ("nitrogen_dioxide", 0.0, None),
    ("sulphur_dioxide", 0.0, None),
    ("us_aqi", 0.0, 500.0),
    ("us_aqi_pm2_5", 0.0, 500.0),
    ("us_aqi_pm10", 0.0, 500.0),
    ("us_aqi_nitrogen_dioxide", 0.0, 500.0),
    ("us_aqi_carbon_monoxide", 0.0, 500.0),
    ("us_aqi_ozone", 0.0, 500.0),
    ("us_aqi_sulphur_dioxide", 0.0, 500.0),
    ("grass_pollen", 0.0, None),
    ("ragweed_pollen", 0.0, None),
    ("olive_pollen", 0.0, None),
    ("mugwort_pollen", 0.0, None),
    ("birch_pollen", 0.0, None),
    ("alder_pollen", 0.0, None),
]

STAT_SCHEMA = "column_name string, count bigint, mean double, stddev double, min double, p25 double, p50 double, p75 double, max double"


def _profile_value(name: str) -> Column:
    """The profiled numeric value of a column; date as epoch seconds of its wall clock."""
    if name == "date":
        return wall_clock_epoch_seconds("date").cast("double")
    return F.col(name).cast("double")


def value_counts(long: DataFrame) -> DataFrame:
    """(column_name, value, cnt): total weight of every distinct value of every column.

    Partial aggregation collapses repeated values inside each task, so a
    value held by a third of all rows moves as one row per task.  Moments and
    quantiles are both derived from this table.
    """
    return long.groupBy("column_name", "value").agg(F.sum("w").alias("cnt"))


def _landed(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh folder under the shared checkpoint directory and read back.

    The value counts feed several aggregates and joins; landing them means
    the profiled rows are unpivoted and counted exactly once.
    """
    import uuid

    from envcast.workspace import job_dir

    path = job_dir(df.sparkSession, "profile", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def moments(freq: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, max per column from its value counts.

    Two aggregates: the weighted mean first, then the weighted sum of squared
    deviations from it, which keeps full precision where a one-pass sum of
    squares would cancel.  Every profiled column gets a row, also without values.
    """
    first = freq.groupBy("column_name").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # One row per profiled column.
    centred = freq.join(F.broadcast(first.select("column_name", "mean")), "column_name")
    second = centred.groupBy("column_name").agg(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2).alias("ss"))
    stats = first.join(second, "column_name").select(
        "column_name",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1))).alias("stddev"),
        "min",
        "max",
    )
    names = freq.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(F.broadcast(stats), "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "stddev",
        "min",
        "max",
    )


def long_values(df: DataFrame, columns: list[str], weight: str | None = None, keep: list[str] = []) -> DataFrame:
    """(column_name, value, w), after the columns in ``keep``, for every non-NULL profiled value; w is the row's weight (1 by default)."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _profile_value(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(pairs), w.alias("w")).filter(F.col("value").isNotNull())


def exact_quantiles(long: DataFrame, qs=QUARTILES, freq: DataFrame | None = None) -> DataFrame:
    """(column_name, q, value): quantiles with linear interpolation at (n - 1) * q.

    Distributed and exact; no column or value group is gathered in one task.
    ``freq`` may pass in the value counts when they are already built.
    """
    spark = long.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    freq = value_counts(long) if freq is None else freq
    # Landed with its range number: both uses below must see the same ranges.
    ordered = _landed(
        freq.repartitionByRange(parts, "column_name", "value").select(F.spark_partition_id().alias("pid"), "column_name", "value", "cnt")
    )
    # Running count inside one range partition and column: each window holds
    # at most one range partition's distinct values.
    within = Window.partitionBy("pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("local_end", F.sum("cnt").over(within))
    totals = ordered.groupBy("pid", "column_name").agg(F.sum("cnt").alias("part_n"))
    before = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "pid",
        "column_name",
        F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("offset"),
        F.sum("part_n").over(Window.partitionBy("column_name")).alias("n"),
    )
    # offsets has one row per (range partition, column): bounded by partitions x columns.
    ranked = local.join(F.broadcast(offsets), ["pid", "column_name"]).select(
        "column_name",
        "value",
        (F.col("offset") + F.col("local_end") - F.col("cnt")).alias("start"),
        (F.col("offset") + F.col("local_end")).alias("end"),
        "n",
    )
    targets = (
        offsets.select("column_name", "n")
        .distinct()
        .select("column_name", "n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
        .select("column_name", "q", ((F.col("n") - 1) * F.col("q")).alias("pos"))
        .select("column_name", "q", "pos", F.floor("pos").alias("lo"), F.ceil("pos").alias("hi"))
    )
    # targets is columns x quantiles rows.
    r, t = ranked.alias("r"), targets.alias("t")
    at_lo = (F.col("r.start") <= F.col("t.lo")) & (F.col("t.lo") < F.col("r.end"))
    at_hi = (F.col("r.start") <= F.col("t.hi")) & (F.col("t.hi") < F.col("r.end"))
    hits = r.join(F.broadcast(t), (F.col("r.column_name") == F.col("t.column_name")) & (at_lo | at_hi)).select(
        F.col("t.column_name").alias("column_name"),
        F.col("t.q").alias("q"),
        F.col("t.pos").alias("pos"),
        F.col("t.lo").alias("lo"),
        F.when(at_lo, F.col("r.value")).alias("v_lo"),
        F.when(at_hi, F.col("r.value")).alias("v_hi"),
    )
    return hits.groupBy("column_name", "q").agg(
        (F.max("v_lo") + (F.max("pos") - F.max("lo")) * (F.max("v_hi") - F.max("v_lo"))).alias("value")
    )


def summary_statistics(
    df: DataFrame, columns: list[str] = PROFILED_COLUMNS, approximate: bool = False, weight: str | None = None
) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per column.

    ``weight`` names a column giving how many identical rows each row stands for.
    The exact profile derives everything from landed per-value counts; the
    approximate one is a single aggregate with quantile sketches and no
    shuffle of distinct values.
    """
    long = long_values(df, columns, weight)
    if approximate:
        return _approximate_profile(long, columns)
    freq = _landed(value_counts(long))
    stats = moments(freq, columns)
    quant = exact_quantiles(long, freq=freq)
    wide_q = quant.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(f"p{int(q * 100)}") for q in QUARTILES]
    )
    # Both sides have one row per profiled column.
    return stats.join(F.broadcast(wide_q), "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def _approximate_profile(long: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """One pass: moments and sketch quartiles per column, each weighted row fed once per unit of weight."""
    expanded = long.select("column_name", F.explode(F.array_repeat("value", F.col("w").cast("int"))).alias("value"))
    stats = expanded.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("qs"),
        F.max("value").alias("max"),
    )
    names = long.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    # One row per profiled column.
    return names.join(F.broadcast(stats), "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "stddev",
        "min",
        *[F.col("qs")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUARTILES)],
        "max",
    )


def null_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """(column_name, null_count) for every column, from one global aggregate.

    ``weight`` names a column giving how many identical rows each row stands for.
    """
    cols = [c for c in df.columns if c != weight]
    w = F.col(weight) if weight else F.lit(1)
    wide = df.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), w).otherwise(0)), F.lit(0)).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def range_violations(feed: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """One row per feed row and measure outside its physical range (NULL is missing, not a violation)."""
    present = [r for r in PHYSICAL_RANGES if r[0] in feed.columns]
    checks = []
    for c, lo, hi in present:
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < lo)
        if hi is not None:
            bad = bad | (F.col(c) > hi)
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))))
    found = feed.select(*keys, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_v"))
    return found.select(F.lit(table_name).alias("table_name"), *keys, F.inline("_v"))


def rows_in_range(feed: DataFrame) -> Column:
    """Predicate: no measure of the row lies outside its physical range."""
    ok = F.lit(True)
    for c, lo, hi in PHYSICAL_RANGES:
        if c not in feed.columns:
            continue
        if lo is not None:
            ok = ok & ~F.coalesce(F.col(c) < lo, F.lit(False))
        if hi is not None:
            ok = ok & ~F.coalesce(F.col(c) > hi, F.lit(False))
    return ok


def primary_key_violations(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values occurring more than once, and keys with a NULL part, with their row counts."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter((F.col("occurrences") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"), *keys, "occurrences"
    )


def foreign_key_orphans(child: DataFrame, parent: DataFrame, key: str, table_name: str) -> DataFrame:
    """Distinct non-NULL child keys without a parent row, with the child's row count.

    The child is counted per key first (partial aggregation), so the anti join
    sees one row per key however many rows carry it.
    """
    counted = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = counted.join(parent.select(key).distinct(), key, "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), F.col(key).alias(key), "rows")


def late_arrivals(feed: DataFrame, table_name: str, late_after_seconds: int = 86400) -> DataFrame:
    """Runs with rows landed more than ``late_after_seconds`` after their fetch."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("fetched_at")
    per_run = feed.groupBy("run_id").agg(
        F.first("location_id", True).alias("location_id"),
        F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
        F.max(delay_us).alias("_max_us"),
    )
    return per_run.filter(F.col("late_rows") > 0).select(
        F.lit(table_name).alias("table_name"),
        "run_id",
        "location_id",
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def key_metrics(enriched: DataFrame, keys: list[str] = ["location_id"]) -> DataFrame:
    """Mean temperature and AQI, best hours and high-pollen hours per key (no key: overall)."""
    return enriched.groupBy(*keys).agg(
        F.avg("temperature_2m").alias("avg_temperature"),
        F.avg("us_aqi").alias("avg_us_aqi"),
        F.count_if(F.col("best_overall_day_flag") == 1).cast("bigint").alias("best_hours"),
        F.count_if(F.col("high_pollen_flag") == 1).cast("bigint").alias("high_pollen_hours"),
    )


def date_coverage(enriched: DataFrame, keys: list[str] = ["location_id"]) -> DataFrame:
    """Earliest and latest hour and number of distinct hours per key."""
    return enriched.groupBy(*keys).agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("date").cast("bigint").alias("distinct_hours"),
    )


