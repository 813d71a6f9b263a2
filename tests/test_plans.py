"""Physical plan checks: pruned scans, no Python in the hourly path, bounded windows."""

from envcast.plans.enrich import enrich
from envcast.sources.tables import read_air, read_weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_plan_stays_in_the_jvm(spark, data_dir):
    base = str(data_dir / "sf0.001")
    plan = _plan(enrich(read_weather(spark, base), read_air(spark, base)))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Window" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    base = str(data_dir / "sf0.001")
    w = read_weather(spark, base).select("location_id", "temperature_2m").filter("temperature_2m > 80")
    plan = _plan(w)
    assert "ReadSchema: struct<location_id:bigint,temperature_2m:double>" in plan
    assert "PushedFilters" in plan


def test_no_single_partition_or_python_in_hourly_jobs(spark, data_dir):
    from envcast.operators import analytics
    from envcast.operators.align import merge_counted
    from envcast.plans.enrich import preview, scored_counted
    from envcast.operators.quality import summary_statistics

    base = str(data_dir / "sf0.001")
    w, a = read_weather(spark, base), read_air(spark, base)
    enriched = enrich(w, a)
    frames = {
        "merge": merge_counted(w, a),
        "enrich": enriched,
        "profile": summary_statistics(scored_counted(w, a), weight="copies"),
        "preview": preview(enriched),
        "lead_day": analytics.error_by_lead_day(w),
        "stretches": analytics.best_hour_stretches(enriched),
        "top_days": analytics.top_days_by_readiness(enriched),
        "drift": analytics.revision_drift(w),
    }
    for name, df in frames.items():
        plan = _plan(df)
        assert "SinglePartition" not in plan, name
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan, name
