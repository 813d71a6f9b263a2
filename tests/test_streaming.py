"""Streams survive stops and restarts, and upserts are order-independent and idempotent."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from envcast.schemas import WEATHER_MEASURES
from envcast.schemas import FLAGS
from envcast.streaming.upsert import current_table, merge_batch
from tests.rows import air_rows, weather_rows

T0 = datetime(2025, 3, 1)
F0 = datetime(2025, 2, 28, 12, tzinfo=timezone.utc)


def _hours(spark, run_id, fetched, n, temp, ingested=None):
    return weather_rows(
        spark,
        [
            {"run_id": run_id, "date": T0 + timedelta(hours=i), "fetched_at": fetched, "ingested_at": ingested or fetched, "temperature_2m": temp + i}
            for i in range(n)
        ],
    )


def _run(stream, sink, ckpt):
    q = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()


def test_upsert_latest_fetch_wins_in_any_order(spark, scratch):
    old = _hours(spark, 1, F0, 3, 10.0)
    new = _hours(spark, 2, F0 + timedelta(days=1), 2, 50.0).withColumn("temperature_2m", F.lit(None).cast("double"))
    results = []
    for order in ([new, old], [old, new], [old, new, new]):
        target = f"{scratch}/target{len(results)}"
        table = current_table(spark, target, WEATHER_MEASURES)
        for number, batch in enumerate(order):
            merge_batch(batch, number, table, WEATHER_MEASURES)
        results.append(sorted((r["date"], r["run_id"], r["temperature_2m"]) for r in table.read().collect()))
    assert results[0] == results[1] == results[2]
    # The newer run wins its two hours, NULL measure included; the third hour keeps the old run.
    assert [r[1] for r in results[0]] == [2, 2, 1]
    assert results[0][0][2] is None


def _air(spark, run_id, hours, aqi=20.0):
    return air_rows(spark, [{"run_id": run_id, "date": T0 + timedelta(hours=i), "fetched_at": F0, "ingested_at": F0, "us_aqi": aqi} for i in hours])


def _flagged(spark, run_id, fetched, wind):
    row = (1, T0, 0, run_id, fetched, *[wind if f == "high_wind_flag" else 0 for f in FLAGS])
    return spark.createDataFrame([row], "location_id long, date timestamp_ntz, utc_offset_seconds int, run_id long, fetched_at timestamp, " + ", ".join(f"{f} int" for f in FLAGS))
