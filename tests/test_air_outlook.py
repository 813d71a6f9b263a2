"""Estimated air quality of hours without air rows."""

from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from pyspark.sql import functions as F

from envcast.operators.outlook import ESTIMATED, KEYS, air_estimates, hours_of_both_feeds
from envcast.operators.quality import PHYSICAL_RANGES
from envcast.plans.analytics import air_outlook
from tests.rows import air_rows, weather_rows

START = datetime(2025, 3, 1)


def _hours(run_id, n=48):
    """Made-up hours of one run: ozone follows the hour of the day, pm2_5 nothing."""
    rows = ({"run_id": run_id, "date": START + timedelta(hours=h)} for h in range(n))
    return [r | {"temperature_2m": 9.0, "ozone": 10.0 * r["date"].hour, "pm2_5": float((7 * k + run_id) % 10), "us_aqi": 40.0} for k, r in enumerate(rows)]


def _estimates(spark, weather, air):
    hours = hours_of_both_feeds(weather_rows(spark, weather), air_rows(spark, air), F.col("run_id") % 5 == 0)
    return {(r["run_id"], r["date"]): r for r in air_estimates(hours).collect()}


def test_similar_hours_guess_the_missing_ones(spark):
    runs = [r for run in range(1, 90) if run % 5 for r in _hours(run)]
    held_out = _hours(90)
    late = {"run_id": 1, "date": START + timedelta(hours=48 + 13)}
    odd = [{"run_id": None, "date": START}, {"run_id": 2, "date": None}, late, late | {"temperature_2m": 30.0}]
    found = _estimates(spark, runs + held_out + odd[:1] + odd[2:], runs + held_out)
    assert len(found) == len(held_out) + 2
    assert {found[90, r["date"]]["ozone"] for r in held_out if r["date"].hour == 7} == {70.0}
    assert found[1, late["date"]]["ozone"] == 130.0 and found[1, late["date"]]["us_aqi"] == 40.0
    assert found[None, START]["ozone"] == 0.0 and not found[None, START]["held_out"]

    changed = [r | {"ozone": 900.0, "pm2_5": None, "us_aqi": 700.0} for r in held_out]
    again = _estimates(spark, runs + held_out, runs + changed)
    assert all(again[key][m] == found[key][m] for key in again for m in ESTIMATED)


def test_unusable_values_give_no_estimate(spark):
    weather = [{"run_id": 1, "date": START}, {"run_id": 5, "date": START}, {"run_id": 2, "date": START}]
    air = [{"run_id": 1, "date": START, "ozone": -1.0, "us_aqi": 600.0, "pm2_5": 3.0}, {"run_id": 5, "date": START, "ozone": 8.0}]
    found = _estimates(spark, weather, air)
    assert {key[0] for key in found} == {2, 5}
    assert {(r["pm2_5"], r["ozone"], r["us_aqi"]) for r in found.values()} == {(3.0, None, None)}
    assert _estimates(spark, [], []) == {}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_open_hour_is_estimated_better_than_by_the_median(spark, data_dir, tables):
    base = str(data_dir / tables)
    read = lambda name, *more: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*KEYS, *more).distinct().collect()]
    weather, air = set(read("weather_hourly")), read("air_hourly", *ESTIMATED)
    rows = [tuple(r) for r in air_outlook(spark, base).collect()]
    with_air = {r[:4] for r in air if r[1] is None or r[1] % 5}
    held_out = {key for key in weather if key[1] is not None and key[1] % 5 == 0}
    assert sorted(map(str, (r[:4] for r in rows))) == sorted(map(str, weather - with_air))
    assert all(r[4] == (r[:4] in held_out) for r in rows)
    for k, measure in enumerate(ESTIMATED):
        low, high = next(r[1:] for r in PHYSICAL_RANGES if r[0] == measure)
        usable = [r for r in air if r[4 + k] is not None and r[4 + k] >= low and (high is None or r[4 + k] <= high)]
        guess, estimate = median(r[4 + k] for r in usable if r[:4] in with_air), {r[:4]: r[5 + k] for r in rows}
        assert all(v is not None and v >= low and (high is None or v <= high) for v in estimate.values())
        actual = [(r[:4], r[4 + k]) for r in usable if r[:4] in held_out]
        if len(air) >= 10_000:
            error, plain = mean(abs(v - estimate[key]) for key, v in actual), mean(abs(v - guess) for _, v in actual)
            print(measure, error / plain)
            assert error <= (0.6 if measure == "ozone" else 1.0) * plain
