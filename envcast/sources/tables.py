"""Typed reads of the landed tables.

Every table is read with an explicit schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.  The
hourly feeds have NaN turned into NULL on read: Spark orders NaN above every
number, so an unnormalised NaN would raise flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from envcast.functions import nan_to_null
from envcast.schemas import AIR_MEASURES, TABLE_SCHEMAS, WEATHER_MEASURES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every DOUBLE column, keeping column order."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name
            for f in df.schema.fields
        ]
    )


def read_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """weather_hourly with NaN as NULL."""
    return nan_as_null(read_table(spark, base_dir, "weather_hourly"))


def read_air(spark: SparkSession, base_dir: str) -> DataFrame:
    """air_hourly with NaN as NULL."""
    return nan_as_null(read_table(spark, base_dir, "air_hourly"))


FEED_TABLES = {"weather_hourly": WEATHER_MEASURES, "air_hourly": AIR_MEASURES}
