"""What the plans of hourly jobs shuffle and hold in memory, besides their results."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from envcast.operators.align import merge_counted, repeated_local_hours
from envcast.operators.outlook import hours_of_both_feeds
from envcast.plans.enrich import enrich, preview
from tests.rows import air_rows, weather_rows

T0 = datetime(2025, 3, 3)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _weather(spark, n=8):
    return weather_rows(spark, [{"run_id": run, "date": T0 + timedelta(hours=i)} for run in (1, 2) for i in range(n)])


def _air(spark, n=8):
    return air_rows(spark, [{"run_id": run, "date": T0 + timedelta(hours=i)} for run in (1, 2) for i in range(n)])


def test_merge_shuffles_each_feed_once(spark):
    merged = merge_counted(_weather(spark), _air(spark))
    assert _plan(merged).count("Exchange hashpartitioning") == 2
    assert merged.count() == 16


def test_preview_picks_hours_before_it_moves_them_by_location(spark):
    first = preview(enrich(_weather(spark), _air(spark)))
    above, below = _plan(first).split("Exchange hashpartitioning(location_id#", 1)
    assert "WindowGroupLimit" in below
    assert sorted((r["date"].hour, r["run_id"]) for r in first.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1)]


def test_air_outlook_hours_are_grouped_after_the_shuffle_only(spark):
    hours = hours_of_both_feeds(_weather(spark), _air(spark, 3), F.lit(False))
    assert "Aggregate" not in _plan(hours).split("Exchange", 1)[1]
    assert hours.count() == 16 and hours.filter("has_air").count() == 6


def test_repeated_hours_are_looked_for_in_runs_with_several_offsets_only(spark):
    columns = "location_id long, run_id long, date timestamp_ntz, utc_offset_seconds int"
    rows = [(None, 1, T0, 0), (None, 1, T0, 3600), (None, 1, T0, None), (2, 1, T0, 0), (2, 1, T0, 0), (3, 1, T0, 0), (3, 1, T0 + timedelta(hours=1), 3600)]
    repeated = repeated_local_hours(spark.createDataFrame(rows, columns))
    assert "LeftSemi" in _plan(repeated)
    assert [tuple(r) for r in repeated.collect()] == [(None, 1, T0, 2, 0, 3600)]
