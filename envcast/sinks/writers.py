"""Publishing the enriched hourly table.

Every sink replaces its target on each run (the forecast changes on every
fetch, so there is nothing to append to) and can be read back with an
explicit schema.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
    "emptyValue": "",
}

# Environment variables that may supply database connection settings.
DB_ENV = {
    "host": "DB_HOST",
    "port": "DB_PORT",
    "database": "DB_NAME",
    "user": "DB_USER",
    "password": "DB_PASSWORD",
}

DESTINATIONS = ("none", "database", "catalog")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files, no index column, ``yyyy-MM-dd HH:mm:ss`` timestamps, empty fields for NULL.

    Doubles are written by Spark's shortest round-trip formatting, so they
    read back exactly.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, fail_on_bad: bool = True) -> DataFrame:
    """Read a headed CSV folder with an explicit schema; a value that does not fit fails the read."""
    mode = "FAILFAST" if fail_on_bad else "PERMISSIVE"
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", mode).csv(path)


def write_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create the table's schema when absent and replace the table.

    ``table`` is ``catalog.schema.table`` or ``schema.table``.  With ``path``
    the table's files live there (an external table), so a rerun from a new
    session replaces them instead of failing on an existing folder.
    """
    spark = df.sparkSession
    parts = table.split(".")
    if len(parts) < 2:
        raise ValueError(f"table must name its schema: {table!r}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(parts[:-1])}")
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def connection_settings(options: Mapping[str, str] | None = None, env: Mapping[str, str] | None = None) -> dict[str, str]:
    """host, port, database, user and password from job options, else the environment.

    Nothing is built in: a missing setting is an error.
    """
    options = dict(options or {})
    env = os.environ if env is None else env
    out = {}
    for key, var in DB_ENV.items():
        value = options.get(key) or env.get(var)
        if not value:
            raise ValueError(f"database setting {key!r} missing: pass it as an option or set {var}")
        out[key] = str(value)
    return out


def jdbc_url(settings: Mapping[str, str], scheme: str = "postgresql") -> str:
    return f"jdbc:{scheme}://{settings['host']}:{settings['port']}/{settings['database']}"


def write_jdbc(
    df: DataFrame,
    table: str,
    options: Mapping[str, str] | None = None,
    scheme: str = "postgresql",
    url: str | None = None,
) -> None:
    """Drop and recreate ``table`` with one column per DataFrame column, then insert.

    Overwrite mode without truncation drops and recreates the table; any
    write error propagates and fails the job.
    """
    props: dict[str, str] = {}
    if url is None:
        s = connection_settings(options)
        url = jdbc_url(s, scheme)
        props = {"user": s["user"], "password": s["password"]}
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, table: str, options: Mapping[str, str] | None = None, scheme: str = "postgresql", url: str | None = None) -> DataFrame:
    props: dict[str, str] = {}
    if url is None:
        s = connection_settings(options)
        url = jdbc_url(s, scheme)
        props = {"user": s["user"], "password": s["password"]}
    return spark.read.jdbc(url, table, properties=props)


def check_destination(destination: str) -> str:
    """Reject an unknown destination instead of silently skipping the load."""
    if destination not in DESTINATIONS:
        raise ValueError(f"unknown destination {destination!r}; expected one of {DESTINATIONS}")
    return destination
