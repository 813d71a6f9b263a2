"""Forecast analytics and data-quality reports over the landed feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcast.functions import wall_clock_epoch_seconds
from envcast.operators import analytics
from envcast.operators.align import repeated_local_hours
from envcast.operators.history import freshest_values
from envcast.operators.outlook import ESTIMATED, air_estimates, estimate_errors, hours_of_both_feeds
from envcast.operators.quality import late_arrivals, range_violations, rows_in_range
from envcast.operators.scoring import score_hours
from envcast.plans.enrich import enrich
from envcast.schemas import FEED_MEASURES
from envcast.sources.payloads import decode_feed
from envcast.sources.tables import read_air, read_table, read_weather
from envcast.workspace import run_dir

log = logging.getLogger(__name__)

FEED_KEYS = ["location_id", "run_id", "date", "utc_offset_seconds"]


def validate_hourly_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside physical ranges; offending rows are quarantined, clean rows passed on."""
    out = run_dir(spark, "validate_hourly_ranges")
    found = None
    for name, feed in (("weather_hourly", read_weather(spark, base_dir)), ("air_hourly", read_air(spark, base_dir))):
        ok = rows_in_range(feed)
        feed.filter(~ok).write.parquet(f"{out}/quarantine/{name}")
        feed.filter(ok).write.parquet(f"{out}/clean/{name}")
        v = range_violations(feed, name, FEED_KEYS)
        found = v if found is None else found.unionByName(v)
    return found


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs with rows landed more than a day after their fetch, per feed."""
    w = late_arrivals(read_table(spark, base_dir, "weather_hourly"), "weather_hourly")
    a = late_arrivals(read_table(spark, base_dir, "air_hourly"), "air_hourly")
    return w.unionByName(a)


def forecast_revision_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature change of each location-hour between its first and latest fetch."""
    return analytics.revision_drift(read_weather(spark, base_dir))


def forecast_error_by_lead_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature forecast error by lead day against the freshest earlier forecast."""
    return analytics.error_by_lead_day(read_weather(spark, base_dir))


def forecast_skill_by_variable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute revision of each weather measure by lead day: which forecasts are stable."""
    return analytics.revision_by_variable(read_weather(spark, base_dir))


def flag_reliability_by_lead_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each flag forecast some days ahead still held in the freshest forecast."""
    weather, air = (analytics.one_row_per_hour(read(spark, base_dir)) for read in (read_weather, read_air))
    hours = weather.drop("ingested_at").join(air.drop("fetched_at", "ingested_at"), FEED_KEYS)
    return analytics.flag_outcomes_by_lead_day(score_hours(hours))


def poor_air_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poor-air hours per location and the pollutant that drives them."""
    return analytics.poor_air_causes(read_air(spark, base_dir))


def pollen_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each pollen season starts, peaks and ends at every location."""
    return analytics.pollen_seasons(read_air(spark, base_dir))


def hourly_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything ever landed as one hourly history per location, with the freshest usable value of each measure."""
    rows = read_weather(spark, base_dir).unionByName(read_air(spark, base_dir), allowMissingColumns=True)
    responses = read_table(spark, base_dir, "forecast_responses")
    offset = (wall_clock_epoch_seconds("date") - F.unix_seconds("time_utc")).cast("int")
    for feed in FEED_MEASURES:
        decoded = decode_feed(responses, feed, carry=["fetched_at"]).withColumn("utc_offset_seconds", offset)
        rows = rows.unionByName(decoded.drop("response_id", "time_utc"), allowMissingColumns=True)
    return freshest_values(rows)


def air_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated air quality of hours that only the weather feed covers, so that the last days of a forecast aren't lost.

    Every fifth run is held out: its hours are estimated without their own air
    rows, and the estimates' errors against these are logged.
    """
    work = run_dir(spark, "air_outlook")
    hours = hours_of_both_feeds(read_weather(spark, base_dir), read_air(spark, base_dir), F.col("run_id") % 5 == 0)
    hours.write.parquet(f"{work}/hours")
    air_estimates(spark.read.schema(hours.schema).parquet(f"{work}/hours")).write.parquet(f"{work}/estimates")
    estimates = spark.read.parquet(f"{work}/estimates")
    for row in estimate_errors(estimates).collect():
        log.info("air outlook, held-out error: %s", row.asDict())
    return estimates.select(*FEED_KEYS, "held_out", *ESTIMATED)


def daily_best_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's longest stretch of best hours per local day, for planning outdoor work."""
    return analytics.daily_best_windows(enrich(read_weather(spark, base_dir), read_air(spark, base_dir)))


def daily_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location, run and local day summary of the enriched rows."""
    return analytics.daily_summary(enrich(read_weather(spark, base_dir), read_air(spark, base_dir)))


def flag_rates_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged hours per location and calendar month."""
    return analytics.monthly_flag_rates(enrich(read_weather(spark, base_dir), read_air(spark, base_dir)))


def best_hour_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken stretches of best hours per fetch run."""
    return analytics.best_hour_stretches(enrich(read_weather(spark, base_dir), read_air(spark, base_dir)))


def repeated_local_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local hours of a run seen under two UTC offsets."""
    return repeated_local_hours(read_table(spark, base_dir, "weather_hourly"))


def location_name_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations grouped by normalised name."""
    return analytics.location_name_groups(read_table(spark, base_dir, "locations"))


def top_planting_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's three best local days by mean planting readiness."""
    return analytics.top_days_by_readiness(enrich(read_weather(spark, base_dir), read_air(spark, base_dir)))


def pollen_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak count and first peak hour per location and pollen type."""
    return analytics.pollen_peaks(read_air(spark, base_dir))


def approx_distinct_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct forecast hours per location."""
    return analytics.approx_distinct_hours(read_table(spark, base_dir, "weather_hourly"))


def current_scored_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scored row per location-hour from the latest fetch of each feed.

    Each feed keeps, per (location_id, date, utc_offset_seconds), the row of
    its latest fetch (then largest run_id); the two are matched on that true
    hour and scored and flagged.  This is the forecast a dashboard shows now.
    """
    from envcast.operators.scoring import score_hours
    from envcast.schemas import AIR_MEASURES, FLAGS, MEASURES, SCORES, WEATHER_MEASURES
    from envcast.streaming.upsert import UPSERT_KEY, latest_per_key

    w = latest_per_key(read_weather(spark, base_dir), WEATHER_MEASURES).select(*UPSERT_KEY, *WEATHER_MEASURES)
    a = latest_per_key(read_air(spark, base_dir), AIR_MEASURES).select(*UPSERT_KEY, *AIR_MEASURES)
    merged = w.join(a, UPSERT_KEY, "inner").select(*UPSERT_KEY, *MEASURES)
    return score_hours(merged).select(*UPSERT_KEY, *MEASURES, *SCORES, *FLAGS)
