"""Properties: approximate quartiles stay within their rank tolerance; a location's result
does not depend on the other locations or on partitioning."""

import math

from pyspark.sql import functions as F

from envcast.operators.align import COPIES
from envcast.operators.quality import summary_statistics
from envcast.plans.enrich import enrich, scored_counted
from envcast.sources.tables import read_air, read_weather


def test_approx_quartiles_within_tolerance(spark, data_dir):
    base = str(data_dir / "sf0.001")
    counted = scored_counted(read_weather(spark, base), read_air(spark, base))
    exact = {r["column_name"]: r for r in summary_statistics(counted, weight=COPIES).collect()}
    approx = {r["column_name"]: r for r in summary_statistics(counted, approximate=True, weight=COPIES).collect()}
    expanded = counted.select("*", F.explode(F.sequence(F.lit(1), F.col(COPIES).cast("int"))).alias("_i"))
    for name, e in exact.items():
        a = approx[name]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        for key in ("mean", "stddev"):
            if e[key] is None:
                assert a[key] is None
            else:
                assert math.isclose(a[key], e[key], rel_tol=1e-9, abs_tol=1e-12), (name, key)
        if e["count"] == 0:
            assert a["p50"] is None
            continue
        col = F.col(name).cast("double") if name != "date" else F.unix_timestamp(F.col("date").cast("timestamp"))
        values = sorted(r[0] for r in expanded.select(col.alias("v")).filter("v is not null").collect())
        n = len(values)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target, slack = (n - 1) * q, 0.01 * n
            ranks = [i for i, v in enumerate(values) if v == a[key]]
            assert ranks, (name, key)
            assert min(abs(i - target) for i in ranks) <= slack + 1, (name, key)


def test_location_result_independent_of_others(spark, data_dir):
    base = str(data_dir / "sf0.001")
    w, a = read_weather(spark, base), read_air(spark, base)
    loc = w.select("location_id").first()[0]
    alone = enrich(w.filter(F.col("location_id") == loc), a.filter(F.col("location_id") == loc))
    together = enrich(w.repartition(3), a.repartition(5)).filter(F.col("location_id") == loc)
    assert sorted(alone.collect()) == sorted(together.collect())


def test_approx_distinct_hours_tolerance(spark, data_dir):
    from envcast.operators.analytics import approx_distinct_hours
    from envcast.sources.tables import read_table

    feed = read_table(spark, str(data_dir / "sf0.01"), "weather_hourly")
    exact = {r[0]: r[1] for r in feed.groupBy("location_id").agg(F.count_distinct("date", "utc_offset_seconds")).collect()}
    approx = {r[0]: r[1] for r in approx_distinct_hours(feed).collect()}
    assert set(approx) == set(exact)
    for loc, n in exact.items():
        if n <= 100:
            assert approx[loc] == n
        assert abs(approx[loc] - n) <= 0.05 * n


def test_attach_raw_payload_is_repeatable(spark, scratch):
    from envcast.plans.star_load import attach_raw_payload
    from envcast.sinks.writers import write_table

    write_table(spark.range(3).withColumnRenamed("id", "x"), "envcast_test.staging", f"{scratch}/staging")
    first = attach_raw_payload(spark, "envcast_test.staging")
    second = attach_raw_payload(spark, "envcast_test.staging")
    assert first.columns == second.columns == ["x", "raw_data"]
    assert second.filter(F.col("raw_data").isNotNull()).count() == 0
    assert second.count() == 3


def test_range_validation_splits_rows_exactly(spark, data_dir):
    from envcast.operators.quality import range_violations, rows_in_range
    from envcast.sources.tables import read_weather

    feed = read_weather(spark, str(data_dir / "odd"))
    ok = rows_in_range(feed)
    clean, quarantined = feed.filter(ok).count(), feed.filter(~ok).count()
    assert clean + quarantined == feed.count()
    keys = ["location_id", "run_id", "date", "utc_offset_seconds"]
    flagged = range_violations(feed, "weather_hourly", keys).select(*keys).distinct().count()
    assert flagged == feed.filter(~ok).select(*keys).distinct().count()
