"""Jobs over raw JSON records (api_records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcast.sources import raw_json
from envcast.sources.tables import read_table
from envcast.workspace import fresh_name, job_dir, run_dir, source_name


def land_records(records: DataFrame, landing_dir: str) -> DataFrame:
    """Append parseable records to the landing table; ids already landed are skipped.

    The landing table keeps the payload as VARIANT.  Records whose JSON does
    not parse go to a quarantine folder beside it.  The anti join against
    the landed ids makes a rerun add nothing.
    """
    spark = records.sparkSession
    raw_json.json_session(spark)
    rows = raw_json.landing_rows(records)
    table = f"{landing_dir}/api_data"
    try:
        landed_ids = spark.read.parquet(table).select("id")
        rows = rows.join(landed_ids, "id", "left_anti")
    except Exception as e:  # first run: no landing table yet
        if "PATH_NOT_FOUND" not in str(e):
            raise
    rows.write.mode("append").parquet(table)
    raw_json.quarantined_records(records).write.parquet(f"{landing_dir}/quarantine/{fresh_name()}")
    return spark.read.parquet(table)


def raw_json_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose JSON parses, landed with their type and time zone."""
    records = read_table(spark, base_dir, "api_records")
    landed = land_records(records, job_dir(spark, "raw_json_landing", source_name(base_dir)))
    landed = landed.join(records.select(F.col("record_id").alias("id")).distinct(), "id", "left_semi")
    return landed.select("id", "extracted_at", "some_value", "json_type", "timezone")


def json_field_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, coordinates, zone and series sizes from JSON object records."""
    raw_json.json_session(spark)
    return raw_json.extract_fields(read_table(spark, base_dir, "api_records"))


def land_hourly_values(records: DataFrame, out_dir: str) -> DataFrame:
    """Write the hourly values of all usable JSON responses, and a report of the others, below ``out_dir``.

    ``hourly`` has one row per response, variable and hour; ``unusable`` has one
    row per response, or whole record, that gave none, with the reason.
    """
    spark = raw_json.json_session(records.sparkSession)
    responses = raw_json.json_responses(records)
    raw_json.hourly_values(responses).write.parquet(f"{out_dir}/hourly")
    responses.filter("reason IS NOT NULL").select("record_id", "response_no", "reason").write.parquet(f"{out_dir}/unusable")
    return spark.read.parquet(f"{out_dir}/hourly")


def raw_json_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts kept as raw JSON as a typed table of hourly values."""
    return land_hourly_values(read_table(spark, base_dir, "api_records"), run_dir(spark, "raw_json_hourly"))


def api_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and parseable records per normalised source label."""
    raw_json.json_session(spark)
    return raw_json.label_counts(read_table(spark, base_dir, "api_records"))


