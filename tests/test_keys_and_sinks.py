"""Dense keys, sinks and their round trips."""

import pytest
from pyspark.sql import functions as F

from envcast.operators.keys import sequential_ids
from envcast.sinks.writers import check_destination, connection_settings, read_csv, write_csv, write_table


def test_sequential_ids_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, numPartitions=7).select((F.col("id") * 7 % 1000).alias("k"))
    keyed = sequential_ids(df, "key", order_by=["k"]).collect()
    assert sorted(r["key"] for r in keyed) == list(range(1, 1001))
    assert all(r["key"] == r["k"] + 1 for r in keyed)
    unordered = sequential_ids(df, "key").select("key").collect()
    assert sorted(r["key"] for r in unordered) == list(range(1, 1001))


def test_csv_round_trip_and_overwrite(spark, scratch):
    from datetime import datetime

    schema = "a long, d timestamp_ntz, x double, f int"
    df = spark.createDataFrame([(1, datetime(2025, 1, 1, 5), 0.1 + 0.2, 1), (2, None, None, 0)], schema)
    path = f"{scratch}/csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(path).filter(F.col("value").startswith("a,")).first()[0]
    assert header == "a,d,x,f"


def test_table_sink_replaces(spark, scratch):
    df = spark.range(5)
    write_table(df, "envcast_test.t", f"{scratch}/t")
    out = write_table(df.filter("id < 2"), "envcast_test.t", f"{scratch}/t")
    assert out.count() == 2


def test_database_settings_only_from_options_or_environment():
    # Made-up connection settings for the test.
    env = {"DB_HOST": "h", "DB_PORT": "5432", "DB_NAME": "n", "DB_USER": "u", "DB_PASSWORD": "p"}
    assert connection_settings(None, env)["host"] == "h"
    assert connection_settings({"host": "other"}, env)["host"] == "other"
    with pytest.raises(ValueError):
        connection_settings(None, {})


def test_unknown_destination_rejected():
    assert check_destination("catalog") == "catalog"
    with pytest.raises(ValueError):
        check_destination("postgres")


def test_fetch_to_table_publishes_and_rejects_unknown_destination(spark, data_dir, scratch):
    from envcast.plans.responses import forecast_etl
    from envcast.sources.tables import read_table

    responses = read_table(spark, str(data_dir / "sf0.001"), "forecast_responses")
    with pytest.raises(ValueError):
        forecast_etl(responses, scratch, destination="spreadsheet")
    path = f"{scratch}/hourly_table"
    first = sorted(forecast_etl(responses, scratch, destination="catalog", table="envcast_test.hourly", table_path=path).collect())
    again = forecast_etl(responses, scratch, destination="catalog", table="envcast_test.hourly", table_path=path)
    assert first == sorted(again.collect())
    assert spark.table("envcast_test.hourly").count() == again.count()
