"""Fetching source responses for a table of requests.

A request row names a location and a feed and says all that the source is
asked for: coordinates, variables, units, model and date window.  ``fetch_responses`` calls a transport once per request inside
the executors (``mapInPandas`` over a request table repartitioned to the
number of concurrent calls the source allows) and returns one payload row
per request in the landed ``forecast_responses`` layout.  A failed call
becomes a row with ``error`` set instead of failing the job, so the run can
be reported and excluded.  The transport is injected: a callable taking the
whole request row as a dict and returning the response fields as a dict.  Results
must be landed (written) before use, so that later actions do not call the
source again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcast.functions import instant_to_utc_ntz
from envcast.schemas import FEED_MEASURES, RESPONSE_SCHEMA
from envcast.sources.payloads import DEFAULT_AIR_CAP, HORIZON_DAYS, good_responses
from envcast.workspace import written_files

#: What the scores expect of the weather feed, and the model of the air-quality feed.
UNITS = {"temperature_unit": "fahrenheit", "wind_speed_unit": "mph", "precipitation_unit": "inch"}
AIR_MODEL = "cams_global"
FIRST_FETCH = datetime(2026, 6, 1)

Transport = Callable[[dict], dict]


def build_requests(locations: DataFrame, fetched_at: datetime = FIRST_FETCH, air_cap: date = DEFAULT_AIR_CAP) -> DataFrame:
    """One request per location and feed for a fetch at ``fetched_at`` (UTC)."""
    instant = F.lit(fetched_at.isoformat(" ")).cast("timestamp_ntz")
    run_id = F.xxhash64("location_id", instant.cast("string"))
    return requests_of_runs(locations.withColumns({"run_id": run_id, "instant": instant}), air_cap)


def requests_of_runs(runs: DataFrame, air_cap: date = DEFAULT_AIR_CAP) -> DataFrame:
    """Both feeds' requests of fetch runs: their location's columns, ``run_id`` and ``instant`` (UTC wall clock).

    The window starts on the location's own calendar date and ends a week
    later, for air quality on ``air_cap`` at the latest; a window that would
    end before it starts gives no request.
    """
    feeds = F.array(
        *[
            F.struct(
                F.lit(feed).alias("feed"),
                F.array(*[F.lit(m) for m in measures]).alias("variables"),
                *[F.lit(unit if feed == "forecast" else None).cast("string").alias(name) for name, unit in UNITS.items()],
                F.lit(AIR_MODEL if feed == "air_quality" else None).cast("string").alias("domains"),
            )
            for feed, measures in FEED_MEASURES.items()
        ]
    )
    start = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("instant")))
    rows = runs.select("run_id", "location_id", "latitude", "longitude", start.alias("start_date"), F.inline(feeds))
    week = F.date_add("start_date", HORIZON_DAYS)
    rows = rows.withColumn("end_date", F.when(F.col("feed") == "air_quality", F.least(week, F.lit(air_cap))).otherwise(week))
    return rows.filter("end_date >= start_date").select(
        F.xxhash64("run_id", "feed").alias("response_id"), "run_id", "location_id", "feed", "latitude", "longitude",
        "variables", F.lit("auto").alias("timezone"), *UNITS, "domains", "start_date", "end_date",
    )


def fetch_responses(requests: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """One landed-response row per request, fetched on the executors."""
    fields = [f.name for f in RESPONSE_SCHEMA.fields]
    feed_vars = {k: list(v) for k, v in FEED_MEASURES.items()}

    def fetch(batches):
        import datetime as _dt

        import pandas as _pd

        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                row = {k: None for k in fields}
                row.update(response_id=req["response_id"], run_id=req["run_id"], location_id=req["location_id"], feed=req["feed"])
                row["fetched_at"] = _dt.datetime.now(_dt.timezone.utc)
                row["variables"] = list(req["variables"]) if "variables" in req else feed_vars.get(req["feed"], [])
                try:
                    got = transport(dict(req, variables=row["variables"]))
                    for k in fields:
                        if k in got and k not in ("response_id", "run_id", "location_id", "feed"):
                            row[k] = got[k]
                except Exception as e:  # a failed call is reported as the response's error
                    row["error"] = f"{type(e).__name__}: {e}"
                    row["series"] = None
                out.append(row)
            yield _pd.DataFrame(out, columns=fields)

    return requests.repartition(concurrency).mapInPandas(fetch, RESPONSE_SCHEMA)


def open_requests(responses: DataFrame, locations: DataFrame, air_cap: date = DEFAULT_AIR_CAP) -> DataFrame:
    """The requests of landed fetch runs that have no good response yet.

    A run needs one good response of each feed.  Its earliest response says when
    it was fetched, so a repeated request asks for the window of the first one.
    """
    runs = responses.groupBy("location_id", "run_id").agg(F.min("fetched_at").alias("first"))
    runs = runs.join(locations, "location_id").withColumn("instant", instant_to_utc_ntz("first"))
    good = good_responses(responses).select("location_id", "run_id", "feed").distinct()
    return requests_of_runs(runs, air_cap).join(good, ["location_id", "run_id", "feed"], "left_anti")


def finish_fetch(requests: DataFrame, transport: Transport, landing_dir: str, calls_per_landing: int = 1000, concurrency: int = 8) -> DataFrame:
    """Call the source for every request without a good response in ``landing_dir``, and return all that has landed.

    Responses land after every ``calls_per_landing`` calls (about), so a run that
    is stopped repeats at most the calls since the last landing.
    """
    spark = requests.sparkSession

    def landed() -> DataFrame:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(landing_dir) if written_files(spark, f"{landing_dir}/part-*") else spark.createDataFrame([], RESPONSE_SCHEMA)

    key = ["location_id", "run_id", "feed"]
    still_open = requests.join(good_responses(landed()).select(*key), key, "left_anti")
    rounds = -(-still_open.count() // calls_per_landing)
    for number in range(rounds):
        # A request keeps its round whatever has landed since, so each is sent once.
        mine = requests.filter(F.pmod(F.xxhash64(*key), F.lit(rounds)) == number).join(good_responses(landed()).select(*key), key, "left_anti")
        fetch_responses(mine, transport, concurrency).write.mode("append").parquet(landing_dir)
    return landed()
