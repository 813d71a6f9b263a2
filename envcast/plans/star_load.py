"""Loading the star schema from the enriched hourly staging rows.

Dimensions are written first, then the fact, each replacing the earlier
load.  Keys are checked before anything is written: primary keys must be
unique and not NULL, and every fact key must have its dimension row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from envcast.operators import star
from envcast.operators.align import merge_counted
from envcast.operators.quality import foreign_key_orphans, primary_key_violations
from envcast.plans.enrich import enrich
from envcast.schemas import ENRICHED_COLUMNS
from envcast.sinks.writers import write_jdbc, write_table
from envcast.sources.tables import read_air, read_table, read_weather
from envcast.workspace import job_dir, run_dir

log = logging.getLogger(__name__)


class KeyCheckError(RuntimeError):
    """A primary or foreign key check failed; nothing was written."""


def _require_empty(df: DataFrame, what: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise KeyCheckError(f"{what}: {[r.asDict() for r in bad]}")


def build_star(staging: DataFrame, locations: DataFrame, out_dir: str) -> tuple[dict[str, DataFrame], dict[str, object]]:
    """Build, check and write dim_datetime, dim_environmental_factors and the fact.

    The staging rows are landed first so that keys computed in two passes see
    the same rows.  All primary keys are checked in one job and all foreign
    keys in another; nothing is written when a check fails.  Row counts and
    the date range are observed while the tables are written.  Returns the
    written tables and the load report.
    """
    spark = staging.sparkSession
    staged_obs = Observation("staging")
    staging.observe(
        staged_obs, F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date")
    ).write.mode("overwrite").parquet(f"{out_dir}/staging")
    staging = spark.read.parquet(f"{out_dir}/staging")
    dim_time = star.dim_datetime(staging)
    dim_loc = star.dim_location(locations)
    fact = star.fact_environmental_conditions(staging, dim_time, dim_loc)
    tables = {"dim_datetime": dim_time, "dim_environmental_factors": dim_loc, "fact_environmental_conditions": fact}
    keys = {"dim_datetime": "datetime_id", "dim_environmental_factors": "env_id", "fact_environmental_conditions": "fact_id"}
    violations = [
        primary_key_violations(tables[name].select(F.col(key).alias("key")), ["key"], name) for name, key in keys.items()
    ]
    _require_empty(violations[0].unionByName(violations[1]).unionByName(violations[2]), "primary key violations")
    _require_empty(star.fact_orphans(fact, tables), "foreign key orphans")
    written, counts = {}, {}
    for name in ["dim_datetime", "dim_environmental_factors", "fact_environmental_conditions"]:
        obs = Observation(name)
        tables[name].observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written[name] = spark.read.parquet(f"{out_dir}/{name}")
        counts[name] = obs.get["rows"]
    report = {
        "staging_rows": staged_obs.get["rows"],
        "dim_datetime_rows": counts["dim_datetime"],
        "fact_rows": counts["fact_environmental_conditions"],
        "min_date": staged_obs.get["min_date"],
        "max_date": staged_obs.get["max_date"],
    }
    log.info("star load: %s", report)
    return written, report


def load_counts(staging: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: staging, time dimension and fact row counts."""
    parts = [
        staging.agg(F.count(F.lit(1)).alias("n")).select(F.lit("staging_rows").alias("k"), "n"),
        dim_time.agg(F.count(F.lit(1)).alias("n")).select(F.lit("dim_datetime_rows").alias("k"), "n"),
        fact.agg(F.count(F.lit(1)).alias("n")).select(F.lit("fact_rows").alias("k"), "n"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy().pivot("k", ["staging_rows", "dim_datetime_rows", "fact_rows"]).agg(F.first("n"))


def _staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(read_weather(spark, base_dir), read_air(spark, base_dir))


def build_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table of a checked star load from the enriched rows."""
    written, _ = build_star(_staging(spark, base_dir), read_table(spark, base_dir, "locations"), job_dir(spark, "star"))
    return written["fact_environmental_conditions"]


def load_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of staging, time dimension and fact after a star load."""
    _, report = build_star(_staging(spark, base_dir), read_table(spark, base_dir, "locations"), run_dir(spark, "star_counts"))
    cols = ["staging_rows", "dim_datetime_rows", "fact_rows"]
    return spark.createDataFrame([tuple(int(report[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def foreign_key_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared foreign keys of the star with checked and orphan row counts."""
    out = run_dir(spark, "star_report")
    written, _ = build_star(_staging(spark, base_dir), read_table(spark, base_dir, "locations"), out)
    return star.foreign_key_report(written["fact_environmental_conditions"], written)


def dim_datetime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time dimension over the distinct local hours of the merged feeds."""
    return star.dim_datetime(merge_counted(read_weather(spark, base_dir), read_air(spark, base_dir), measures=[]))


def dim_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location dimension with dense keys."""
    return star.dim_location(read_table(spark, base_dir, "locations"))


def foreign_key_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location references without a location row, per referring table."""
    locations = read_table(spark, base_dir, "locations")
    out = None
    for name in ["weather_hourly", "air_hourly", "forecast_responses"]:
        o = foreign_key_orphans(read_table(spark, base_dir, name), locations, "location_id", name)
        out = o if out is None else out.unionByName(o)
    return out


def primary_key_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (run_id, date, utc_offset_seconds) keys of the hourly feeds."""
    keys = ["run_id", "date", "utc_offset_seconds"]
    w = primary_key_violations(read_table(spark, base_dir, "weather_hourly"), keys, "weather_hourly")
    a = primary_key_violations(read_table(spark, base_dir, "air_hourly"), keys, "air_hourly")
    return w.unionByName(a)


def attach_raw_payload(spark: SparkSession, table: str) -> DataFrame:
    """Add a nullable VARIANT column raw_data to a catalog table when it is absent.

    Existing rows read it as NULL; a second run changes nothing.
    """
    if "raw_data" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (raw_data VARIANT)")
    return spark.table(table)


def attach_raw_payload_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging table with a raw JSON payload column attached (NULL for existing rows)."""
    table = "envcast.staging_environmental_raw_json"
    staging = _staging(spark, base_dir).select(*ENRICHED_COLUMNS)
    write_table(staging, table, job_dir(spark, "tables", "staging_environmental_raw_json"))
    attach_raw_payload(spark, table)
    return attach_raw_payload(spark, table)


def table_sink(spark: SparkSession, base_dir: str, table: str = "spark_catalog.envcast.hourly_enriched") -> DataFrame:
    """The enriched table published as a catalog table and read back."""
    return write_table(_staging(spark, base_dir), table, job_dir(spark, "tables", *table.split(".")))


def jdbc_sink(spark: SparkSession, base_dir: str, table: str = "hourly_enriched", options: dict | None = None) -> DataFrame:
    """The enriched table written to a database table (dropped and recreated) and read back.

    Connection settings come from ``options`` or the DB_* environment
    variables only.
    """
    from envcast.sinks.writers import read_jdbc

    write_jdbc(_staging(spark, base_dir), table, options)
    return read_jdbc(spark, table, options)
