"""The JSON jobs against Python's json module over every landed record."""

import json

import pytest

from envcast.plans.records import land_records
from envcast.sources import raw_json
from envcast.sources.tables import read_table


def _parse(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_landing_and_fields_match_python_json(spark, data_dir, scratch, tables):
    records = read_table(spark, str(data_dir / tables), "api_records")
    rows = records.collect()
    landed = {r["id"]: r for r in land_records(records, scratch).collect()}
    fields = {r["record_id"]: r for r in raw_json.extract_fields(records).collect()}
    want_landed, want_fields = {}, {}
    for r in rows:
        ok, v = _parse(r["nested_value"])
        if not ok:
            continue
        tz = v.get("timezone") if isinstance(v, dict) and isinstance(v.get("timezone"), str) else None
        want_landed[r["record_id"]] = (_kind(v), tz, r["some_value"])
        if isinstance(v, dict):
            h = v.get("hourly")
            lid = v.get("location_id")
            want_fields[r["record_id"]] = (
                lid if isinstance(lid, int) and not isinstance(lid, bool) else None,
                float(v["latitude"]) if _is_number(v.get("latitude")) else None,
                tz,
                len(h["time"]) if isinstance(h, dict) and isinstance(h.get("time"), list) else None,
                len([k for k in h if k != "time"]) if isinstance(h, dict) else None,
            )
    assert set(landed) == set(want_landed)
    for k, (kind, tz, label) in want_landed.items():
        assert (landed[k]["json_type"], landed[k]["timezone"], landed[k]["some_value"]) == (kind, tz, label), k
    assert set(fields) == set(want_fields)
    for k, want in want_fields.items():
        f = fields[k]
        assert (f["location_id"], f["latitude"], f["timezone"], f["hours"], f["variables"]) == want, k


def _responses(text):
    """(response_no, response or None) of a record, by Python's parser; the last of repeated keys counts."""
    valid, value = _parse(text)
    return enumerate(value if isinstance(value, list) else [value]) if valid else []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hourly_values_match_python_json(spark, data_dir, scratch, tables):
    import re
    from datetime import datetime

    from envcast.plans.records import land_hourly_values

    records = read_table(spark, str(data_dir / tables), "api_records")
    # Made up for the test: responses with mixed values, odd times and arrays that do not fit.
    own = ['[{"location_id": 7, "hourly": {"time": ["2025-01-01T00:00", "2025-02-30T00:00", 5], "a b": [1, "2", true]}}, 3, {"hourly": {"time": 1}}]',
           '{"location_id": 7.5, "hourly": {"time": ["x"], "t": [1, 2]}}', '{"hourly": {"t": [1]}}', "[]", '{"hourly": {"time": []}}', '{"hourly": [1]}', "1 2"]
    made = spark.createDataFrame([(-1 - i, None, None, t) for i, t in enumerate(own)], records.schema)
    records = records.unionByName(made)
    want, usable = set(), 0
    for record in records.collect():
        for number, response in _responses(record["nested_value"]):
            hourly = response.get("hourly") if isinstance(response, dict) else None
            time = hourly.get("time") if isinstance(hourly, dict) else None
            if not isinstance(time, list) or any(not isinstance(v, list) or len(v) != len(time) for v in hourly.values()):
                continue
            usable += 1
            location = response.get("location_id")
            location = location if isinstance(location, int) and not isinstance(location, bool) else None
            for key, values in hourly.items():
                for i, (t, v) in enumerate(zip(time, values) if key != "time" else ()):
                    try:
                        stated = datetime.strptime(t, "%Y-%m-%dT%H:%M") if isinstance(t, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d", t) else None
                    except ValueError:
                        stated = None
                    want.add((record["record_id"], number, location, key, i, stated, float(v) if _is_number(v) else None))
    rows = land_hourly_values(records, scratch)
    assert rows.count() == len(want) and set(map(tuple, rows.collect())) == want
    unusable = spark.read.parquet(f"{scratch}/unusable")
    assert {r["reason"] for r in unusable.collect()} >= {"not_json", "not_an_object", "no_hourly_values", "no_time_axis", "length_mismatch"}
