"""Builders of small feed rows for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from envcast.schemas import AIR_MEASURES, AIR_SCHEMA, WEATHER_MEASURES, WEATHER_SCHEMA

FETCHED = datetime(2025, 1, 1, 6, 0, tzinfo=timezone.utc)


def weather_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Weather rows from dicts; unspecified measures are NULL."""
    return spark.createDataFrame([_row(r, WEATHER_MEASURES) for r in rows], WEATHER_SCHEMA)


def air_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Air rows from dicts; unspecified measures are NULL."""
    return spark.createDataFrame([_row(r, AIR_MEASURES) for r in rows], AIR_SCHEMA)


def _row(r: dict, measures: list[str]) -> tuple:
    meta = (
        r.get("location_id", 1),
        r.get("run_id", 10),
        r.get("date", datetime(2025, 1, 1, 0, 0)),
        r.get("utc_offset_seconds", 0),
        r.get("fetched_at", FETCHED),
        r.get("ingested_at", FETCHED),
    )
    return meta + tuple(None if r.get(m) is None else float(r[m]) for m in measures)
