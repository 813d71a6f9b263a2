"""Jobs over landed CSV export lines and the CSV round trip of the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from envcast.operators.frames import chronological_order
from envcast.operators.keys import numbered, write_in_order
from envcast.operators.scoring import score_hours
from envcast.plans.enrich import enrich, run_enrichment
from envcast.schemas import AIR_MEASURES, ENRICHED_SCHEMA, FLAGS, MEASURES, SCORES, WEATHER_MEASURES
from envcast.sinks.writers import read_csv, write_csv, write_table
from envcast.sources import csv_exports
from envcast.sources.tables import read_air, read_table, read_weather
from envcast.workspace import fresh_name, job_dir, run_dir, source_name, written_files


# The scored CSV rows: export keys, measures and scores as DOUBLE, flags as INT.
CSV_SCORED_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("export", T.StringType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in MEASURES + SCORES]
    + [T.StructField(c, T.IntegerType(), True) for c in FLAGS]
)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_export_lines")


def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw header names and their canonical form."""
    return csv_exports.normalize_columns(_lines(spark, base_dir))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure cell of the exports as a number or NULL."""
    return csv_exports.coerce_numeric(_lines(spark, base_dir))


def csv_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed export lines with the reason, written to a quarantine table."""
    out = run_dir(spark, "csv_line_validation") + "/quarantine"
    csv_exports.line_problems(_lines(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out).drop("line")


def csv_scan_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed hourly rows of the weather exports; unparseable lines are quarantined."""
    rows, quarantined = csv_exports.scan_feed(_lines(spark, base_dir), "weather_soil")
    quarantined.write.parquet(run_dir(spark, "csv_scan_weather") + "/quarantine")
    return rows.select("file_name", "line_no", "location_id", "date", *WEATHER_MEASURES)


def csv_staged(lines: DataFrame, out_dir: str) -> DataFrame:
    """Scan both export feeds, match them on (location_id, export, date), score and flag.

    No deduplication or filling: repeated lines multiply rows.  Quarantined
    lines and the scored rows are written to a new run folder under ``out_dir``.
    """
    spark = lines.sparkSession
    out_dir = f"{out_dir}/{fresh_name()}"
    weather, bad_w = csv_exports.scan_feed(lines, "weather_soil", keep_lines=False)
    air, bad_a = csv_exports.scan_feed(lines, "air_quality_pollen", keep_lines=False)
    bad_w.unionByName(bad_a).write.parquet(f"{out_dir}/quarantine")
    keys = ["location_id", "export", "date"]
    merged = weather.select(*keys, *WEATHER_MEASURES).join(air.select(*keys, *AIR_MEASURES), keys, "inner")
    scored = score_hours(merged.select(*keys, *MEASURES)).select(*keys, *MEASURES, *SCORES, *FLAGS)
    write_csv(scored, f"{out_dir}/scored_csv")
    return read_csv(spark, f"{out_dir}/scored_csv", CSV_SCORED_SCHEMA)


def csv_staged_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV exports joined on local time, scored and flagged, written back as CSV."""
    return csv_staged(_lines(spark, base_dir), run_dir(spark, "csv_staged_scoring"))


STAGING_TABLE = "envcast.staging_environmental_raw"


def _export_dir(spark: SparkSession, base_dir: str) -> str:
    return job_dir(spark, "csv_sink", source_name(base_dir), "enriched_csv")


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched table written as headed CSV and read back with its schema."""
    path = _export_dir(spark, base_dir)
    write_csv(enrich(read_weather(spark, base_dir), read_air(spark, base_dir)), path)
    return read_csv(spark, path, ENRICHED_SCHEMA)


def load_staging(spark: SparkSession, csv_dir: str, table: str = STAGING_TABLE) -> DataFrame:
    """Load exported CSV files into the typed staging table; a value that does not fit its column fails the load."""
    typed = read_csv(spark, csv_dir, ENRICHED_SCHEMA, fail_on_bad=True)
    return write_table(typed, table, job_dir(spark, "tables", table.split(".")[-1]))


def staging_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV files of ``csv_sink`` loaded into the staging table; they are exported first if there are none yet."""
    if not written_files(spark, _export_dir(spark, base_dir) + "/_SUCCESS"):
        csv_sink(spark, base_dir)
    return load_staging(spark, _export_dir(spark, base_dir))


def sort_chronological(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched table published in time order per location, as files that can be read from top to bottom."""
    work, out = run_dir(spark, "enrich_hourly"), run_dir(spark, "sort_chronological")
    # The order's ranges are found from a sample first, so the rows are landed before they are dealt.
    enriched, _ = run_enrichment(read_weather(spark, base_dir), read_air(spark, base_dir), work, with_diagnostics=False)
    ordered = write_in_order(enriched, chronological_order(ENRICHED_SCHEMA.names), f"{out}/hours")
    return numbered(ordered, "position").select("position", *ENRICHED_SCHEMA.names)
