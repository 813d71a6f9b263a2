"""A profile of all scored hours that grows by one small state per fetch day.

A state holds what is needed to merge profiles: count, mean, squared deviations,
extremes and a quantile sketch per column.  Days are profiled once; the profile
up to any day merges the states up to it and reads no hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envcast.operators.quality import PROFILED_COLUMNS, QUARTILES, long_values

#: Size of the quantile sketches; the rank error stays near 0.3 %.
SKETCH_SIZE = 1000

DAY_STATE = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("mean", "squares", "min", "max")]
    + [T.StructField("sketch", T.BinaryType()), T.StructField("fetch_day", T.DateType())]
)


def day_states(hours: DataFrame, weight: str, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """The state of every ``fetch_day`` and column; ``weight`` says how many equal rows a row stands for."""
    days = [r[0] for r in hours.select("fetch_day").distinct().collect()]
    values = long_values(hours, columns, weight, keep=["fetch_day"])
    values = values.select("fetch_day", "column_name", F.explode(F.array_repeat("value", F.col("w").cast("int"))).alias("value"))
    states = values.groupBy("fetch_day", "column_name").agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("squares"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    # A column without values on a day has a state too, so that each day lists every column.
    spark = hours.sparkSession
    all_days = spark.createDataFrame([(d,) for d in days], "fetch_day date")
    names = all_days.select("fetch_day", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(states, ["fetch_day", "column_name"], "left").withColumn("count", F.coalesce("count", F.lit(0))).select(*DAY_STATE.names)


def running_profile(states: DataFrame) -> DataFrame:
    """The profile over all rows fetched on or before each day; one row per day and column.

    The windows merge one state per day and column, in order.  Means are summed
    up as distances from the first day's, which keeps their squares exact.
    """
    column = Window.partitionBy("column_name").orderBy("fetch_day")
    so_far = column.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    off = F.col("mean") - F.col("origin")
    merged = states.withColumn("origin", F.first("mean", True).over(whole)).select(
        "fetch_day", "column_name", "origin", F.sum("count").over(so_far).alias("count"), F.sum(F.col("count") * off).over(so_far).alias("offs"),
        F.sum(F.col("squares") + F.col("count") * off * off).over(so_far).alias("squares"), F.min("min").over(so_far).alias("min"),
        F.max("max").over(so_far).alias("max"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"),
    )
    n, offs = F.col("count"), F.col("offs")
    deviation = F.sqrt(F.greatest(F.col("squares") - offs * offs / n, F.lit(0.0)) / (n - 1))
    quartiles = F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(q) for q in QUARTILES])))
    rows = merged.select("*", quartiles.alias("quartiles"))
    return rows.select(
        "fetch_day", "column_name", "count", F.when(n > 0, F.col("origin") + offs / n).alias("mean"), F.when(n > 1, deviation).alias("stddev"), "min",
        *[F.col("quartiles")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUARTILES)], "max",
    )
