"""Raw JSON landing and CSV export parsing on small hand-built rows."""

from datetime import datetime

from envcast.plans.records import land_records
from envcast.sources import csv_exports, raw_json
from envcast.schemas import API_RECORDS_SCHEMA, CSV_LINES_SCHEMA


def _records(spark):
    # Made-up JSON fragments for the test: a repeated key, truncated text, an escaped accent.
    rows = [
        (1, datetime(2025, 1, 1), "Forecast", '{"timezone": "Europe/Paris", "timezone": "Europe/Rome", "hourly": {"time": [1, 2], "t": [1, null]}}'),
        (2, None, " air-quality ", '{"timezone": "caf\\u00e9"'),
        (3, None, "AIR_QUALITY", "[1, 2]"),
        (4, None, None, ""),
        (5, None, "x", None),
        (6, None, "x", '{"timezone": "caf\\u00e9", "location_id": 7, "latitude": "12"}'),
        (7, None, "x", "null"),
    ]
    return spark.createDataFrame(rows, API_RECORDS_SCHEMA)


def test_landing_quarantines_and_is_repeatable(spark, scratch):
    recs = _records(spark)
    first = {r["id"]: r for r in land_records(recs, scratch).collect()}
    assert sorted(first) == [1, 3, 6, 7]
    assert first[1]["timezone"] == "Europe/Rome"
    assert first[6]["timezone"] == "café"
    assert first[3]["json_type"] == "array" and first[7]["json_type"] == "null"
    assert land_records(recs, scratch).count() == 4


def test_field_extract(spark):
    raw_json.json_session(spark)
    out = {r["record_id"]: r for r in raw_json.extract_fields(_records(spark)).collect()}
    assert out[1]["hours"] == 2 and out[1]["variables"] == 1
    assert out[6]["location_id"] == 7 and out[6]["latitude"] is None and out[6]["hours"] is None


def test_label_counts(spark):
    raw_json.json_session(spark)
    out = {r["label"]: (r["records"], r["valid_json"]) for r in raw_json.label_counts(_records(spark)).collect()}
    assert out["air_quality"] == (2, 1)
    assert out[None] == (1, 0)


def _lines(spark):
    f = "exports/weather_soil/location_id=7/e1.csv"
    rows = [
        (f, 1, "﻿Date, Temperature 2m ,wind-speed--10m"),
        (f, 2, "2025-01-01 00:00:00+01:00, 12.5 ,1e3"),
        (f, 3, "2025-01-01 01:00:00,abc"),
        (f, 4, "not a date,1,2"),
        (f, 5, "2025-01-01 02:00:00,1,5,0"),
        (f, 6, "2025-01-01 01:00:00,abc"),
    ]
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def test_scan_binds_by_header_name(spark):
    rows, bad = csv_exports.scan_feed(_lines(spark), "weather_soil")
    got = {r["line_no"]: r for r in rows.collect()}
    assert sorted(got) == [2, 3, 6]
    assert got[2]["temperature_2m"] == 12.5 and got[2]["wind_speed_10m"] == 1000.0
    assert got[3]["temperature_2m"] is None and got[3]["wind_speed_10m"] is None
    assert got[2]["location_id"] == 7 and got[2]["date"] == datetime(2025, 1, 1, 0, 0)
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]


def test_line_problems(spark):
    out = {r["line_no"]: r["reason"] for r in csv_exports.line_problems(_lines(spark)).collect()}
    assert out == {3: "too_few_fields", 4: "bad_date", 5: "too_many_fields", 6: "too_few_fields"}
