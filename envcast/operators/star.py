"""Star schema: time dimension, location dimension and the fact table.

Dimensions are keyed densely (see ``keys``); the fact looks its keys up with
equi-joins.  The time dimension holds one row per distinct local hour, so it
is bounded by the calendar span, not by the data volume; the location
dimension is one row per registered location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcast.functions import round_half_even, weekday_name
from envcast.operators.keys import sequential_ids
from envcast.operators.quality import foreign_key_orphans
from envcast.schemas import FLAGS, POLLEN_COLUMNS, SCORES

FACT_MEASURES = [
    "temperature_2m",
    "wind_speed_10m",
    "precipitation_probability",
    "soil_temperature_0cm",
    "soil_moisture_0_to_1cm",
]
# Pollen columns in the order the fact table stores them.
FACT_POLLEN = ["grass_pollen", "ragweed_pollen", "birch_pollen", "alder_pollen", "mugwort_pollen", "olive_pollen"]

FOREIGN_KEYS = [
    # (constraint, table, column, foreign table, foreign column)
    (
        "fact_environmental_conditions_datetime_id_fkey",
        "fact_environmental_conditions",
        "datetime_id",
        "dim_datetime",
        "datetime_id",
    ),
    (
        "fact_environmental_conditions_env_id_fkey",
        "fact_environmental_conditions",
        "env_id",
        "dim_environmental_factors",
        "env_id",
    ),
]

assert sorted(FACT_POLLEN) == sorted(POLLEN_COLUMNS)


def dim_datetime(hours: DataFrame) -> DataFrame:
    """One row per distinct local hour, keyed 1..n in time order, with calendar parts."""
    distinct = hours.select(F.col("date").alias("timestamp_local")).filter(F.col("timestamp_local").isNotNull()).distinct()
    keyed = sequential_ids(distinct, "datetime_id", order_by=["timestamp_local"])
    ts = F.col("timestamp_local")
    return keyed.select(
        "datetime_id",
        "timestamp_local",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        weekday_name(ts).alias("weekday"),
    )


def dim_location(locations: DataFrame) -> DataFrame:
    """One row per registered location, keyed 1..n in location_id order; names as given."""
    keyed = sequential_ids(locations.select("location_id", "latitude", "longitude", "location_name"), "env_id", ["location_id"])
    return keyed.select("location_id", "env_id", "latitude", "longitude", "location_name")


def fact_environmental_conditions(staging: DataFrame, dim_time: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Fact rows: staging rows with a known location, keys looked up, flags as BOOLEAN.

    A NULL date has no time key and drops out with the inner join, as does a
    location without a dimension row.
    """
    time_keys = dim_time.select(F.col("timestamp_local").alias("date"), "datetime_id")
    loc_keys = dim_loc.select("location_id", "env_id")
    joined = staging.join(time_keys, "date", "inner").join(loc_keys, "location_id", "inner")
    rows = joined.select(
        "datetime_id",
        "env_id",
        "run_id",
        *FACT_MEASURES,
        F.col("pm2_5").alias("pm25"),
        "ozone",
        round_half_even("us_aqi").alias("us_aqi"),
        *FACT_POLLEN,
        *SCORES,
        *[(F.col(c) == 1).alias(c) for c in FLAGS],
    )
    keyed = sequential_ids(rows, "fact_id")
    return keyed.select("fact_id", *rows.columns)


def foreign_key_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The declared foreign keys with checked and orphan row counts."""
    out = None
    for constraint, table, column, ftable, fcolumn in FOREIGN_KEYS:
        checked = fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        parent = dims[ftable].select(F.col(fcolumn).alias(column)).distinct().withColumn("_found", F.lit(True))
        looked_up = checked.join(parent, column, "left")
        row = looked_up.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        ).select(
            F.lit(constraint).alias("constraint_name"),
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(ftable).alias("foreign_table"),
            F.lit(fcolumn).alias("foreign_column"),
            "checked_rows",
            "orphan_rows",
        )
        out = row if out is None else out.unionByName(row)
    return out


def fact_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan keys of the fact against both dimensions (empty for a correct build)."""
    out = None
    for _, table, column, ftable, fcolumn in FOREIGN_KEYS:
        parent = dims[ftable].select(F.col(fcolumn).alias(column))
        o = foreign_key_orphans(fact, parent, column, f"{table}.{column}").withColumnRenamed(column, "key")
        out = o if out is None else out.unionByName(o)
    return out
