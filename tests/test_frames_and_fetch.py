"""Column-name normalisation, coercion, output order and fetching through an injected transport."""

from datetime import date, datetime

import pytest

from envcast.operators.frames import coerce_numeric, normalize_columns
from envcast.sources.fetch import build_requests, fetch_responses


def test_normalize_columns_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "` Wind - Speed ` int, `PM2__5` int")
    assert normalize_columns(df).columns == ["wind_speed", "pm2_5"]
    clash = spark.createDataFrame([(1, 2)], "`pm2_5` int, `PM2__5` int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_coerce_numeric_frame(spark):
    df = spark.createDataFrame([("2025-01-01", "1.5", 1), ("2025-01-02", "abc", 0), ("2025-01-03", "1e3", 1)], "date string, pm10 string, f int")
    out = coerce_numeric(df).collect()
    assert [r["pm10"] for r in out] == [1.5, None, 1000.0]
    assert [r["date"] for r in out] == ["2025-01-01", "2025-01-02", "2025-01-03"]
    assert dict(coerce_numeric(df).dtypes)["f"] == "int"


def test_fetch_and_load_end_to_end(spark, scratch):
    from envcast.plans.responses import FetchFailed, fetch_and_load

    # A made-up transport: forecast and air responses with two hours each; location 2 fails.
    def transport(req):
        if req["location_id"] == 2:
            raise ConnectionError("refused")
        n = len(req["variables"])
        return {
            "latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "timezone": "UTC", "timezone_abbreviation": "UTC",
            "utc_offset_seconds": 0, "time_start": 1735689600, "time_end": 1735696800, "interval_seconds": 3600,
            "series": [[10.0, 11.0] for _ in range(n)],
        }

    schema = "response_id long, run_id long, location_id long, feed string, latitude double, longitude double, timezone string, start_date date, end_date date"
    rows = []
    for loc, run in ((1, 100), (2, 200)):
        for i, feed in enumerate(("forecast", "air_quality")):
            rows.append((run * 10 + i, run, loc, feed, 0.0, 0.0, "UTC", date(2025, 1, 1), date(2025, 1, 8)))
    requests = spark.createDataFrame(rows, schema)
    out = fetch_and_load(requests, transport, scratch)
    assert sorted((r["location_id"], r["date"].hour) for r in out.collect()) == [(1, 0), (1, 1)]
    with pytest.raises(FetchFailed):
        fetch_and_load(requests, transport, scratch + "/strict", fail_on_error=True)


def test_transport_gets_complete_requests(spark):
    # A made-up transport that answers with what it was asked for, as the error text.
    def transport(req):
        raise ValueError(" ".join(str(req[k]) for k in ("temperature_unit", "domains", "start_date", "end_date")) + f" {len(req['variables'])}")

    locations = spark.createDataFrame([(1, 40.0, -74.0, "America/New_York")], "location_id long, latitude double, longitude double, timezone string")
    rows = {r["feed"]: r for r in fetch_responses(build_requests(locations), transport).collect()}
    assert rows["forecast"]["error"] == "ValueError: fahrenheit None 2026-05-31 2026-06-07 7"
    assert rows["air_quality"]["error"] == "ValueError: None cams_global 2026-05-31 2026-06-05 19"
    assert rows["forecast"]["run_id"] == rows["air_quality"]["run_id"]
    assert build_requests(locations, datetime(2026, 7, 1)).count() == 1  # past the last air-quality date


class _Source:
    """A made-up source that answers every request of one location with an error and stops altogether after some calls."""

    def __init__(self, folder, most):
        self.folder, self.most = folder, most

    def __call__(self, request):
        import os
        import uuid

        if len(os.listdir(self.folder)) >= self.most:
            os.abort()
        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
        return {"time_start": 0, "time_end": 3600, "interval_seconds": 3600, "series": [[1.0]] * len(request["variables"]), "latitude": request["latitude"]}


def test_stopped_fetch_calls_only_for_what_has_not_landed(spark, scratch):
    import os

    import pytest

    from envcast.sources.fetch import build_requests, finish_fetch

    locations = spark.createDataFrame([(i, f"L{i}", 40.0, 5.0, 1.0, "Europe/Paris") for i in range(30)], "location_id long, location_name string, latitude double, longitude double, elevation double, timezone string")
    requests = build_requests(locations, datetime(2026, 3, 1))
    total, calls, landing = requests.count(), f"{scratch}/calls", f"{scratch}/landing"
    os.mkdir(calls)
    with pytest.raises(Exception):
        finish_fetch(requests, _Source(calls, 30), landing, calls_per_landing=10, concurrency=1)
    landed = spark.read.parquet(landing).count()
    made = len(os.listdir(calls))
    assert 0 < landed < total and landed <= made
    done = finish_fetch(requests, _Source(calls, 10_000), landing, calls_per_landing=10, concurrency=2)
    assert len(os.listdir(calls)) - made == total - landed
    assert done.count() == total == done.select("run_id", "feed").distinct().count()
    finish_fetch(requests, _Source(calls, 0), landing)
