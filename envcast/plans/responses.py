"""Jobs over landed source responses (forecast_responses), including the
whole fetch-to-table run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcast.plans.enrich import run_enrichment
from envcast.sinks.writers import check_destination, write_jdbc, write_table
from envcast.sources import payloads
from envcast.sources.tables import read_table
from envcast.workspace import fresh_name, run_dir

log = logging.getLogger(__name__)


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecast_responses")


def decode_weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good forecast responses decoded to typed hourly rows, landed as a table."""
    out = run_dir(spark, "decode_weather_payloads")
    payloads.decode_feed(_responses(spark, base_dir), "forecast").write.parquet(out)
    return spark.read.parquet(out)


def decode_air_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good air-quality responses decoded to typed hourly rows, landed as a table."""
    out = run_dir(spark, "decode_air_payloads")
    payloads.decode_feed(_responses(spark, base_dir), "air_quality").write.parquet(out)
    return spark.read.parquet(out)


def decode_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """One value per good response, variable and hour."""
    return payloads.decode_hourly(_responses(spark, base_dir))


def time_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly instants of each response's half-open window."""
    return payloads.time_axis(_responses(spark, base_dir))


def request_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested forecast window of each run and feed."""
    return payloads.request_windows(_responses(spark, base_dir), read_table(spark, base_dir, "locations"))


def location_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location as its latest good response describes it."""
    return payloads.location_metadata(_responses(spark, base_dir))


def source_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable responses with the reason."""
    return payloads.source_errors(_responses(spark, base_dir))


def dedup_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One kept response per run and feed, with the number of extra copies."""
    return payloads.dedup_responses(_responses(spark, base_dir))


def usable_runs(responses: DataFrame) -> DataFrame:
    """run_id of runs with a good forecast and a good air-quality response."""
    good = payloads.good_responses(responses).select("run_id", "feed")
    per_run = good.groupBy("run_id").agg(
        F.count_if(F.col("feed") == "forecast").alias("_f"), F.count_if(F.col("feed") == "air_quality").alias("_a")
    )
    return per_run.filter((F.col("_f") > 0) & (F.col("_a") > 0)).select("run_id")


def forecast_etl(
    responses: DataFrame,
    work_dir: str,
    destination: str = "none",
    table: str | None = None,
    jdbc_options: dict | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Decode both feeds, merge, score, clean and publish the enriched hourly table.

    Decoded hours are landed (in a new run folder under ``work_dir``) before
    scoring, so every later stage reads one fixed forecast.  Runs with a failed or malformed response are reported
    and yield no rows.  ``destination`` is ``none``, ``database`` or
    ``catalog``; the destination is replaced on every run.  ``table_path``
    places a catalog table's files (an external table).
    """
    check_destination(destination)
    spark = responses.sparkSession
    work_dir = f"{work_dir}/{fresh_name()}"
    errors = payloads.source_errors(responses)
    errors.write.parquet(f"{work_dir}/source_errors")
    reported = spark.read.parquet(f"{work_dir}/source_errors")
    log.info("responses not usable: %s", reported.groupBy("reason").count().collect())
    runs = usable_runs(responses)
    for feed, name in (("forecast", "weather"), ("air_quality", "air")):
        decoded = payloads.decode_feed(responses, feed).join(runs, "run_id", "left_semi")
        decoded.write.parquet(f"{work_dir}/{name}_decoded")
    weather = spark.read.parquet(f"{work_dir}/weather_decoded")
    air = spark.read.parquet(f"{work_dir}/air_decoded")
    enriched, _ = run_enrichment(weather, air, f"{work_dir}/enrich")
    if destination == "database":
        if not table:
            raise ValueError("a database destination needs a table name")
        write_jdbc(enriched, table, jdbc_options)
    elif destination == "catalog":
        if not table:
            raise ValueError("a catalog destination needs a table name")
        return write_table(enriched, table, table_path)
    return enriched


def forecast_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole fetch-to-table job over landed responses, without a sink."""
    return forecast_etl(_responses(spark, base_dir), run_dir(spark, "forecast_etl_run"), destination="none")


class FetchFailed(RuntimeError):
    """A source response failed and the run was asked to stop rather than exclude it."""


def fetch_and_load(
    requests: DataFrame,
    transport,
    work_dir: str,
    destination: str = "none",
    table: str | None = None,
    fail_on_error: bool = False,
    concurrency: int = 8,
    **sink_options,
) -> DataFrame:
    """Fetch every request through ``transport``, land the responses, then run ``forecast_etl``.

    Responses are landed before anything reads them, so the source is called
    once per request however many actions follow.  With ``fail_on_error`` a
    single failed fetch stops the run before any sink is written; otherwise
    failed runs are reported and excluded.
    """
    from envcast.sources.fetch import fetch_responses

    check_destination(destination)
    spark = requests.sparkSession
    landing = f"{work_dir}/{fresh_name()}/responses"
    fetch_responses(requests, transport, concurrency).write.parquet(landing)
    landed = spark.read.parquet(landing)
    if fail_on_error:
        failed = landed.filter(F.col("error").isNotNull()).select("run_id", "feed", "error").limit(5).collect()
        if failed:
            raise FetchFailed(f"source fetch failed: {[r.asDict() for r in failed]}")
    return forecast_etl(landed, work_dir, destination, table, **sink_options)


def fetch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete source requests of one fetch for every registered location, as ``fetch_and_load`` sends them."""
    from envcast.sources.fetch import build_requests

    return build_requests(read_table(spark, base_dir, "locations")).select(
        "location_id", "feed", "latitude", "longitude", "variables", "timezone", "temperature_unit", "wind_speed_unit",
        "precipitation_unit", "domains", "start_date", "end_date",
    )


def resume_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requests that interrupted or partly failed fetch runs must still send, as ``finish_fetch`` takes them."""
    from envcast.sources.fetch import open_requests

    return open_requests(_responses(spark, base_dir), read_table(spark, base_dir, "locations")).select(
        "location_id", "run_id", "feed", "latitude", "longitude", "variables", "timezone", "temperature_unit", "wind_speed_unit",
        "precipitation_unit", "domains", "start_date", "end_date",
    )
