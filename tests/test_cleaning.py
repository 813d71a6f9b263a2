"""Deduplication and gap filling, including the order of scoring and filling."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from envcast.operators.cleaning import backward_fill, drop_duplicates, duplicate_count, fill_gaps, forward_fill
from envcast.plans.enrich import enrich
from tests.rows import air_rows, weather_rows

T0 = datetime(2025, 1, 1)


def _series(spark, values, location_id=1, run_id=10):
    rows = [{"location_id": location_id, "run_id": run_id, "date": T0 + timedelta(hours=i), "temperature_2m": v} for i, v in enumerate(values)]
    return weather_rows(spark, rows).select("location_id", "run_id", "date", "temperature_2m")


def _temps(df):
    return [r["temperature_2m"] for r in df.orderBy("location_id", "run_id", "date").collect()]


def test_fill_within_series_only(spark):
    df = _series(spark, [None, 2, None, None, 5, None]).unionByName(_series(spark, [None, None, None], location_id=2))
    order = [F.col("date").asc()]
    filled = fill_gaps(df, ["temperature_2m"], order=order)
    assert _temps(filled) == [2, 2, 2, 2, 5, 5, None, None, None]
    assert _temps(forward_fill(df, ["temperature_2m"], order=order)) == [None, 2, 2, 2, 5, 5, None, None, None]
    back = backward_fill(df, ["temperature_2m"], order=[F.col("date").desc()])
    assert _temps(back) == [2, 2, 5, 5, 5, None, None, None, None]


def test_fill_is_idempotent(spark):
    df = _series(spark, [None, 1, None, 3, None])
    order = [F.col("date").asc()]
    once = fill_gaps(df, ["temperature_2m"], order=order)
    assert _temps(fill_gaps(once, ["temperature_2m"], order=order)) == _temps(once)


def test_scores_before_fill(spark):
    # The ideal hour with wind 20, then the same hour an hour later with wind missing.
    base = dict(precipitation_probability=0, soil_temperature_0cm=80, soil_moisture_0_to_1cm=0, temperature_2m=70)
    w = weather_rows(spark, [dict(base, date=T0, wind_speed_10m=20), dict(base, date=T0 + timedelta(hours=1))])
    air = dict(pm2_5=0, ozone=0, us_aqi=20)
    a = air_rows(spark, [dict(air, date=T0), dict(air, date=T0 + timedelta(hours=1))])
    rows = enrich(w, a).orderBy("date").collect()
    second = rows[1]
    assert second["wind_speed_10m"] == 20
    assert second["planting_readiness"] == 80
    assert second["high_wind_flag"] == 0
    assert second["best_overall_day_flag"] == 0


def test_duplicates_with_nulls(spark):
    df = _series(spark, [None, None, None])
    df = df.withColumn("date", F.lit(T0).cast("timestamp_ntz"))
    assert duplicate_count(df).first()["duplicate_rows"] == 2
    assert drop_duplicates(df).count() == 1


def test_repeated_local_hour_joins_four_ways(spark):
    # When clocks go back a local hour occurs twice in one run.
    w = weather_rows(spark, [{"date": T0, "utc_offset_seconds": -14400}, {"date": T0, "utc_offset_seconds": -18000}])
    a = air_rows(spark, [{"date": T0, "utc_offset_seconds": -14400}, {"date": T0, "utc_offset_seconds": -18000}])
    from envcast.operators.align import merge_feeds

    assert merge_feeds(w, a).count() == 4
    assert merge_feeds(w, a, utc=True).count() == 2
