"""Time axis, local time, request windows, names, rounding and key checks."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from envcast.functions import normalize_name, parse_number, round_half_even, weekday_name
from envcast.operators.quality import exact_quantiles, foreign_key_orphans, long_values
from envcast.schemas import RESPONSE_SCHEMA, WEATHER_MEASURES


def _response(spark, **kw):
    base = dict(
        response_id=1, run_id=1, location_id=1, feed="forecast", fetched_at=datetime(2024, 11, 2, 12), latitude=0.0, longitude=0.0,
        elevation=0.0, timezone="America/New_York", timezone_abbreviation="EDT", utc_offset_seconds=-14400, time_start=0, time_end=7200,
        interval_seconds=3600, variables=list(WEATHER_MEASURES), series=[[1.0, 2.0] for _ in WEATHER_MEASURES], error=None,
    )
    base.update(kw)
    return spark.createDataFrame([tuple(base[f.name] for f in RESPONSE_SCHEMA.fields)], RESPONSE_SCHEMA)


def test_normalize_names(spark):
    df = spark.createDataFrame([(" Wind - Speed ",), ("PM2__5",), ("pm2_5",)], "n string")
    assert [r[0] for r in df.select(normalize_name("n")).collect()] == ["wind_speed", "pm2_5", "pm2_5"]


def test_parse_number(spark):
    df = spark.createDataFrame([("1.5",), ("abc",), ("1e3",), (" 12.5 ",), ("N/A",), ("",), ("nan",), ("1d",), ("-2",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [1.5, None, 1000.0, 12.5, None, None, None, None, -2.0]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    q = {r["q"]: r["value"] for r in exact_quantiles(long_values(df, ["x"])).collect()}
    assert q == {0.25: pytest.approx(1.75), 0.5: pytest.approx(2.5), 0.75: pytest.approx(4.75)}


def test_round_half_even_and_weekday(spark):
    df = spark.createDataFrame([(50.5,), (51.5,), (100.6,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [50, 52, 101]
    day = spark.createDataFrame([(datetime(2024, 1, 1, 5),)], "d timestamp_ntz").select(weekday_name("d")).first()[0]
    assert day == "Monday   "


def test_boolean_flags_and_orphans(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "f int")
    assert [r[0] for r in df.select(F.col("f") == 1).collect()] == [True, False, False, None]
    child = spark.createDataFrame([(1,), (99,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert [r["k"] for r in foreign_key_orphans(child, parent, "k", "t").collect()] == [99]
