"""Loading the star schema month by month with keys that never change.

Both dimensions and the fact are versioned tables that only grow.  A load takes
the runs that the fact lacks, gives the next free keys to hours and locations
that have none yet, and commits the dimensions before the fact.  A load that is
stopped in between keeps the keys it gave, and its runs are still open for the
next one; a repeated load finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envcast.functions import instant_to_utc_ntz, round_half_even, weekday_name
from envcast.operators.keys import sequential_ids
from envcast.operators.quality import foreign_key_orphans, primary_key_violations
from envcast.operators.star import FACT_MEASURES, FACT_POLLEN
from envcast.plans.enrich import run_enrichment
from envcast.plans.star_load import _require_empty
from envcast.schemas import FLAGS, SCORES, SERIES_KEYS
from envcast.sinks.versions import VersionedTable
from envcast.sources.tables import read_air, read_table, read_weather
from envcast.workspace import job_dir, run_dir, source_name

MONTH = "load_month"

_LONG, _DOUBLE, _INT = T.LongType(), T.DoubleType(), T.IntegerType()
TABLES = {
    "dim_datetime": [("datetime_id", _LONG), ("timestamp_local", T.TimestampNTZType()), *((part, _INT) for part in ("year", "month", "day", "hour")), ("weekday", T.StringType())],
    "dim_environmental_factors": [("env_id", _LONG), ("location_id", _LONG), ("latitude", _DOUBLE), ("longitude", _DOUBLE), ("location_name", T.StringType())],
    "fact_environmental_conditions": [
        ("fact_id", _LONG), ("datetime_id", _LONG), ("env_id", _LONG), ("run_id", _LONG), *((m, _DOUBLE) for m in [*FACT_MEASURES, "pm25", "ozone"]), ("us_aqi", _INT),
        *((m, _DOUBLE) for m in [*FACT_POLLEN, *SCORES]), *((f, T.BooleanType()) for f in FLAGS),
    ],
}


def star_tables(spark: SparkSession, star_dir: str) -> dict[str, VersionedTable]:
    """The star's tables below ``star_dir``, cut into load months."""
    return {name: VersionedTable(spark, f"{star_dir}/{name}", T.StructType([T.StructField(*f) for f in [*fields, (MONTH, T.DateType())]]), MONTH) for name, fields in TABLES.items()}


def run_months(weather: DataFrame) -> DataFrame:
    """The load month of every run: the UTC month of its first fetch."""
    first = weather.groupBy(*SERIES_KEYS).agg(F.min("fetched_at").alias("first"))
    return first.select(*SERIES_KEYS, F.trunc(F.to_date(instant_to_utc_ntz("first")), "month").alias(MONTH))


def _new_keys(values: DataFrame, table: VersionedTable, key: str, value: str, number: int) -> DataFrame:
    """Keys for the values that ``table`` lacks, after its last one, by month of first use and then by value."""
    known = table.read()
    fresh = values.groupBy(value).agg(F.min(MONTH).alias(MONTH)).join(known.select(value), value, "left_anti")
    last = known.agg(F.max(key)).first()[0] or 0
    return sequential_ids(fresh, key, [MONTH, value]).withColumn(key, F.col(key) + last)


def load_star_months(staging: DataFrame, months: DataFrame, locations: DataFrame, star_dir: str) -> dict[str, DataFrame]:
    """Add all runs of ``staging`` that the star lacks, in order of their load month, and return its tables.

    A run is loaded whole or not at all, so load a month when it is complete.
    Runs that land after their month was loaded are added by the next load.
    """
    spark = staging.sparkSession
    tables = star_tables(spark, star_dir)
    hours, places, facts = tables.values()
    number = max([0, *(n + 1 for table in tables.values() for n in table.commits())])
    loaded = facts.read().select("env_id", "run_id").distinct().join(places.read(), "env_id").select(*SERIES_KEYS)
    rows = staging.join(months, SERIES_KEYS).join(loaded, SERIES_KEYS, "left_anti").join(locations.select("location_id"), "location_id", "left_semi")
    if rows.isEmpty():
        return {name: table.read() for name, table in tables.items()}

    at = F.col("timestamp_local")
    new_hours = _new_keys(rows.select(F.col("date").alias("timestamp_local"), MONTH), hours, "datetime_id", "timestamp_local", number)
    parts = {"year": F.year(at), "month": F.month(at), "day": F.dayofmonth(at), "hour": F.hour(at), "weekday": weekday_name(at)}
    hours.add(new_hours.withColumns(parts), number)
    new_places = _new_keys(rows.select("location_id", MONTH), places, "env_id", "location_id", number)
    places.add(new_places.join(locations, "location_id"), number)

    keyed = rows.join(hours.read().select(F.col("timestamp_local").alias("date"), "datetime_id"), "date", "left")
    keyed = keyed.join(places.read().select("location_id", "env_id"), "location_id", "left").withColumn("pm25", F.col("pm2_5"))
    keyed = keyed.withColumns({"us_aqi": round_half_even("us_aqi"), **{f: F.col(f) == 1 for f in FLAGS}})
    last = facts.read().agg(F.max("fact_id")).first()[0] or 0
    columns = [c for c in facts.schema.names if c != "fact_id"]
    new_facts = sequential_ids(keyed.select(*columns), "fact_id", [MONTH, "env_id", "run_id", "datetime_id"]).withColumn("fact_id", F.col("fact_id") + last)
    for table, key in ((hours, "datetime_id"), (places, "env_id")):
        _require_empty(primary_key_violations(table.read(), [key], key), f"repeated {key}")
        _require_empty(foreign_key_orphans(new_facts, table.read(), key, "fact"), f"facts without {key}")
        _require_empty(new_facts.filter(F.col(key).isNull()), f"facts without {key}")
    facts.add(new_facts, number)
    return {name: table.read() for name, table in tables.items()}


def incremental_star_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star schema's facts, loaded month by month with keys that every later load keeps."""
    weather = read_weather(spark, base_dir)
    staging, _ = run_enrichment(weather, read_air(spark, base_dir), run_dir(spark, "incremental_star_load"), with_diagnostics=False)
    star = load_star_months(staging, run_months(weather), read_table(spark, base_dir, "locations"), job_dir(spark, "star_months", source_name(base_dir)))
    facts = star["fact_environmental_conditions"]
    return facts.select(MONTH, *(c for c in facts.columns if c != MONTH))
