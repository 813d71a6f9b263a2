"""Strict parsing, separate landing tables per source, empty micro-batches and pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from envcast.operators.quality import exact_quantiles, long_values
from envcast.plans import enrich, star_load
from envcast.plans.records import raw_json_landing
from envcast.sources.csv_exports import local_timestamp
from envcast.sources.raw_json import json_session, parsed
from envcast.sources.tables import read_table
from envcast.streaming.fill import fill_writer


def test_text_after_a_json_value_is_not_json(spark):
    good = ['{"a":1}', " [1, 2] ", "1", "null", '"x"', '{"a":"]"}']
    bad = ['{"a":1} junk', "1 2", '{"a":1}}', '{"a":1}, 2', "1] [2", "", None, "{"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parsed(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r["t"] for r in rows if r["ok"]} == set(good)


def test_each_source_lands_on_its_own(spark, data_dir):
    json_session(spark)
    for size in ("sf0.001", "sf0.01"):
        wanted = read_table(spark, f"{data_dir}/{size}", "api_records").filter(parsed(F.col("nested_value")).isNotNull())
        got = raw_json_landing(spark, f"{data_dir}/{size}")
        assert sorted(r[0] for r in got.select("id").collect()) == sorted(r[0] for r in wanted.select("record_id").collect())


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2025-01-01 00:00:59",), ("2025-01-01 00:00:60",)], "t string")
    assert [r[0] is None for r in rows.select(local_timestamp(F.col("t"))).collect()] == [False, True]


def test_a_batch_without_matches_is_written(spark, data_dir, scratch):
    scored = enrich.scored_hours(*(read_table(spark, f"{data_dir}/sf0.001", t) for t in ("weather_hourly", "air_hourly")))
    batch = scored.withColumn("fetched_at", F.current_timestamp()).withColumn("utc_offset_seconds", F.lit(0)).withColumn("fetch_week", F.lit(1))
    write = fill_writer(f"{scratch}/store", f"{scratch}/filled")
    write(batch.limit(0), 0)
    write(batch, 1)
    write(batch.limit(0), 2)
    assert spark.read.parquet(f"{scratch}/filled/_batch=1").count() > 0


@pytest.mark.parametrize("job,unread", [
    (enrich.planting_readiness_job, "pm10"), (enrich.allergy_risk_job, "us_aqi"), (enrich.pollen_mean_job, "ozone"),
    (enrich.risk_flags_job, "pm10"), (enrich.date_coverage_job, "temperature_2m"), (star_load.dim_datetime_job, "temperature_2m"),
])
def test_scans_read_only_the_measures_they_need(spark, data_dir, job, unread):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert not any(re.search(rf"\b{unread}\b", schema) for schema in schemas)


def test_quartiles_without_exchange_reuse(spark, data_dir):
    feed = read_table(spark, f"{data_dir}/sf0.01", "weather_hourly").select(F.nanvl("temperature_2m", F.lit(None)).alias("temperature_2m"), "wind_speed_10m")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {(r["column_name"], r["q"]): r["value"] for r in exact_quantiles(long_values(feed, ["temperature_2m"])).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = feed.agg(F.percentile("temperature_2m", [0.25, 0.5, 0.75])).first()[0]
    assert [got["temperature_2m", q] for q in (0.25, 0.5, 0.75)] == pytest.approx(want)
