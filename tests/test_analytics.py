"""Analytics on small hand-built rows: name grouping laws, stretches, preview ties, coverage gaps."""

import unicodedata
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from envcast.operators.align import feed_coverage_gaps, repeated_local_hours
from envcast.operators.analytics import best_hour_stretches, location_name_groups
from envcast.plans.enrich import preview
from envcast.schemas import ENRICHED_SCHEMA, FLAGS, MEASURES, SCORES
from tests.rows import air_rows, weather_rows

T0 = datetime(2025, 3, 9, 0, 0)


def test_location_name_groups_laws(spark):
    composed = "Zürich, ZH"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [
        (1, composed, 0.0, 0.0, None, "Europe/Zurich"),
        (2, "  zürich ,  zh ", 0.0, 0.0, None, "Europe/Zurich"),
        (3, decomposed.upper(), 0.0, 0.0, None, "Europe/Zurich"),
        (4, "Zurich, ZH", 0.0, 0.0, None, "Europe/Zurich"),
        (5, None, 0.0, 0.0, None, "UTC"),
        (6, "Big   Town, ST", 0.0, 0.0, None, "UTC"),
    ]
    locs = spark.createDataFrame(rows, "location_id long, location_name string, latitude double, longitude double, elevation double, timezone string")
    got = {r["name_key"]: (r["locations"], r["first_location_id"]) for r in location_name_groups(locs).collect()}
    assert got == {"zürich, zh": (3, 1), "zurich, zh": (1, 4), "big town, st": (1, 6)}


def _enriched(spark, rows):
    base = {c: None for c in MEASURES + SCORES}
    data = []
    for r in rows:
        d = dict(base, location_id=r.get("location_id", 1), run_id=r["run_id"], date=r["date"])
        for f in FLAGS:
            d[f] = 0
        d["best_overall_day_flag"] = r.get("best", 0)
        data.append(tuple(d[f.name] for f in ENRICHED_SCHEMA.fields))
    return spark.createDataFrame(data, ENRICHED_SCHEMA)


def test_stretches_break_at_skipped_hour(spark):
    # Clocks went forward: local 02:00 does not exist, so 01:00 and 03:00 are two stretches.
    hours = [T0, T0 + timedelta(hours=1), T0 + timedelta(hours=3), T0 + timedelta(hours=4), T0 + timedelta(hours=6)]
    rows = [{"run_id": 1, "date": h, "best": 1} for h in hours] + [{"run_id": 1, "date": T0 + timedelta(hours=5), "best": 0}]
    rows.append({"run_id": 1, "date": T0, "best": 1})
    out = sorted((r["start_date"].hour, r["end_date"].hour, r["hours"]) for r in best_hour_stretches(_enriched(spark, rows)).collect())
    assert out == [(0, 1, 2), (3, 4, 2), (6, 6, 1)]


def test_preview_keeps_ties_with_fifth(spark):
    rows = [{"run_id": r, "date": T0 + timedelta(hours=h)} for h in range(4) for r in (1,)]
    rows += [{"run_id": 2, "date": T0 + timedelta(hours=4)}, {"run_id": 2, "date": T0 + timedelta(hours=4)}, {"run_id": 3, "date": T0 + timedelta(hours=4)}]
    rows += [{"run_id": 1, "date": T0 + timedelta(hours=9)}]
    out = preview(_enriched(spark, rows)).collect()
    assert len(out) == 6
    assert sorted((r["date"].hour, r["run_id"]) for r in out)[-2:] == [(4, 2), (4, 2)]


def test_coverage_gaps_and_repeated_hours(spark):
    w = weather_rows(spark, [{"date": T0}, {"date": T0}, {"date": T0 + timedelta(hours=1)}, {"date": T0 + timedelta(hours=2), "utc_offset_seconds": 3600}, {"date": T0 + timedelta(hours=2), "utc_offset_seconds": 0}])
    a = air_rows(spark, [{"date": T0}, {"date": T0 + timedelta(hours=3)}])
    gaps = sorted((r["date"].hour, r["utc_offset_seconds"], r["missing_from"]) for r in feed_coverage_gaps(w, a).collect())
    assert gaps == [(1, 0, "air"), (2, 0, "air"), (2, 3600, "air"), (3, 0, "weather")]
    rep = repeated_local_hours(w).collect()
    assert [(r["date"].hour, r["offsets"], r["min_offset"], r["max_offset"]) for r in rep] == [(2, 2, 0, 3600)]
    assert w.filter(F.col("date") == T0).count() == 2


def test_daily_best_windows_equal_a_plain_search(spark, data_dir):
    from itertools import groupby

    from envcast.operators.analytics import daily_best_windows
    from envcast.plans.enrich import enrich
    from envcast.sources.tables import read_air, read_weather

    base = f"{data_dir}/sf0.001"
    enriched = enrich(read_weather(spark, base), read_air(spark, base)).select("location_id", "run_id", "date", "best_overall_day_flag")
    hours = sorted({(r["location_id"], r["run_id"], r["date"]) for r in enriched.collect() if r["best_overall_day_flag"] == 1})
    want = {}
    for (location, _, day), rows in groupby(hours, lambda h: (h[0], h[1], h[2].date())):
        dates = [r[2] for r in rows]
        for start in dates:
            n = 1
            while start + timedelta(hours=n) in dates:
                n += 1
            want[location, day] = min(want.get((location, day), (0, start)), (-n, start))
    got = {(r["location_id"], r["day"]): (-r["hours"], r["start_date"]) for r in daily_best_windows(enriched).collect()}
    assert got == want and got
