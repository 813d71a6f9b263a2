"""Forecast analytics over the landed feeds and the enriched table.

Every operator is a grouped aggregate or a window over a bounded partition
(one fetch run, or one location's calendar days); "first/last by" picks use
``max``/``min_by`` over structs, which aggregate map-side instead of sorting a
whole group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envcast.functions import wall_clock_epoch_seconds
from envcast.operators.quality import PHYSICAL_RANGES
from envcast.schemas import FLAGS, POLLEN_COLUMNS, WEATHER_MEASURES

DAY_SECONDS = 86400


def one_row_per_hour(feed: DataFrame) -> DataFrame:
    """Collapse exact copies: rows equal in run_id, date and offset are copies of one row."""
    return feed.dropDuplicates(["location_id", "run_id", "date", "utc_offset_seconds"])


def revision_drift(weather: DataFrame) -> DataFrame:
    """Change of each location-hour's temperature between its first and latest fetch."""
    rows = one_row_per_hour(weather).filter(F.col("temperature_2m").isNotNull())
    pick = F.struct("fetched_at", "run_id", "temperature_2m")
    agg = rows.groupBy("location_id", "date", "utc_offset_seconds").agg(
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.min(pick).alias("first"),
        F.max(pick).alias("last"),
    )
    return agg.filter(F.col("runs") >= 2).select(
        "location_id",
        "date",
        "utc_offset_seconds",
        "runs",
        F.col("first.temperature_2m").alias("first_temperature"),
        F.col("last.temperature_2m").alias("last_temperature"),
        (F.col("last.temperature_2m") - F.col("first.temperature_2m")).alias("revision"),
    )


def instant_seconds() -> Column:
    """UTC epoch seconds of a row's hour: local wall clock minus its offset."""
    return wall_clock_epoch_seconds("date") - F.col("utc_offset_seconds").cast("long")


def error_by_lead_day(weather: DataFrame, lo: float = -80.0, hi: float = 140.0) -> DataFrame:
    """Temperature error per lead day against the freshest forecast issued before each hour."""
    rows = (
        one_row_per_hour(weather)
        .filter(F.col("temperature_2m").between(lo, hi))
        .select(
            "location_id",
            "run_id",
            "temperature_2m",
            instant_seconds().alias("instant"),
            F.unix_micros("fetched_at").alias("fetched_us"),
        )
    )
    issued_before = rows.filter(F.col("fetched_us") <= F.col("instant") * 1_000_000)
    ref = issued_before.groupBy("location_id", "instant").agg(
        F.max(F.struct("fetched_us", "run_id", "temperature_2m")).alias("ref")
    )
    paired = rows.join(ref, ["location_id", "instant"], "inner").filter(F.col("run_id") != F.col("ref.run_id"))
    err = F.col("temperature_2m") - F.col("ref.temperature_2m")
    lead = F.floor((F.col("instant") * 1_000_000 - F.col("fetched_us")) / F.lit(DAY_SECONDS * 1_000_000)).cast("int")
    return (
        paired.select("location_id", lead.alias("lead_day"), err.alias("error"))
        .groupBy("location_id", "lead_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
        )
    )


def revision_by_variable(weather: DataFrame) -> DataFrame:
    """Mean absolute revision of each weather measure by lead day, against the freshest forecast before each hour.

    Values outside a measure's physical range are not used.  One window holds
    all forecasts of one location for one instant, as many as the fetches that
    reach it, so the measures share one shuffle and nothing is joined.
    """
    instant_us = instant_seconds() * 1_000_000
    rows = one_row_per_hour(weather).withColumns({"instant_us": instant_us, "fetched_us": F.unix_micros("fetched_at")})
    same_instant = Window.partitionBy("location_id", "instant_us")
    revisions = []
    for name, low, high in PHYSICAL_RANGES:
        if name not in WEATHER_MEASURES:
            continue
        value = F.col(name)
        used = value >= low if high is None else value.between(low, high)
        latest = F.max(F.when(used & (F.col("fetched_us") <= F.col("instant_us")), F.struct("fetched_us", "run_id", "date", value.alias("value")))).over(same_instant)
        other = (F.col("run_id") != latest["run_id"]) | (F.col("date") != latest["date"])
        revisions.append(F.struct(F.lit(name).alias("variable"), F.when(used & other, F.abs(value - latest["value"])).alias("revision")))
    lead = F.floor((F.col("instant_us") - F.col("fetched_us")) / F.lit(DAY_SECONDS * 1_000_000)).cast("int")
    found = rows.select(lead.alias("lead_day"), F.array(*revisions).alias("revisions")).select("lead_day", F.inline("revisions"))
    return found.filter("revision IS NOT NULL").groupBy("variable", "lead_day").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("revision").alias("mean_abs_revision")
    )


def flag_outcomes_by_lead_day(hours: DataFrame) -> DataFrame:
    """How often each flag forecast some days ahead agreed with the freshest forecast before the hour.

    ``hours`` are flagged hours with ``fetched_at``.  The window holds all
    forecasts of one location for one instant, as many as the fetches that reach
    it, so nothing is joined; outcomes are summed up before they are shuffled.
    """
    rows = hours.withColumns({"instant_us": instant_seconds() * 1_000_000, "fetched_us": F.unix_micros("fetched_at")})
    fetch = F.struct("fetched_us", "run_id", "date", *FLAGS)
    same_instant = Window.partitionBy("location_id", "instant_us")
    rows = rows.withColumn("freshest", F.max(F.when(F.col("fetched_us") <= F.col("instant_us"), fetch)).over(same_instant))
    rows = rows.filter(F.col("freshest").isNotNull() & (F.struct("fetched_us", "run_id", "date") != F.struct("freshest.fetched_us", "freshest.run_id", "freshest.date")))
    outcomes = {"hits": (1, 1), "false_alarms": (1, 0), "misses": (0, 1), "correct_negatives": (0, 0)}
    counts = [
        F.count_if((F.col(flag) == then) & (F.col(f"freshest.{flag}") == now)).alias(f"{flag}_{name}")
        for flag in FLAGS for name, (then, now) in outcomes.items()
    ]
    lead = F.floor((F.col("instant_us") - F.col("fetched_us")) / F.lit(DAY_SECONDS * 1_000_000)).cast("int")
    by_day = rows.groupBy(lead.alias("lead_day")).agg(*counts)
    per_flag = [F.struct(F.lit(flag).alias("flag"), *[F.col(f"{flag}_{name}").alias(name) for name in outcomes]) for flag in FLAGS]
    return by_day.select("lead_day", F.inline(F.array(*per_flag))).select("flag", "lead_day", *outcomes)


def poor_air_causes(air: DataFrame, above: float = 100.0) -> DataFrame:
    """Hours with an air-quality index over ``above`` per location and pollutant with the greatest sub-index.

    An hour counts for every pollutant that shares the greatest value, and for
    ``unknown`` when no sub-index is usable (NULL or negative).
    """
    prefix = "us_aqi_"
    indices = [c for c in air.columns if c.startswith(prefix)]
    usable = {c: F.when(F.col(c) >= 0, F.col(c)) for c in indices}
    greatest = F.greatest(*usable.values())
    causes = F.array_compact(F.array(*[F.when(usable[c] == greatest, F.lit(c[len(prefix) :])) for c in indices]))
    causes = F.when(greatest.isNull(), F.array(F.lit("unknown"))).otherwise(causes)
    hours = one_row_per_hour(air.filter(F.col("us_aqi") > above))
    return hours.select("location_id", F.explode(causes).alias("pollutant"), "us_aqi").groupBy("location_id", "pollutant").agg(
        F.count(F.lit(1)).alias("hours"), F.max("us_aqi").alias("max_us_aqi")
    )


def daily_summary(enriched: DataFrame) -> DataFrame:
    """Per location, run and local day: hours, temperature range, worst AQI, mean allergy risk, flag counts."""
    return enriched.groupBy("location_id", "run_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.max("us_aqi").alias("max_us_aqi"),
        F.avg("allergy_risk").alias("mean_allergy_risk"),
        F.count_if(F.col("best_overall_day_flag") == 1).cast("bigint").alias("best_hours"),
        F.count_if(F.col("poor_air_quality_flag") == 1).cast("bigint").alias("poor_air_hours"),
    )


def monthly_flag_rates(enriched: DataFrame) -> DataFrame:
    """Flagged hours per location and calendar month."""
    month = F.trunc(F.to_date("date"), "month")
    return enriched.groupBy("location_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[
            F.count_if(F.col(flag) == 1).cast("bigint").alias(name)
            for flag, name in [
                ("heat_stress_flag", "heat_stress_hours"),
                ("poor_air_quality_flag", "poor_air_hours"),
                ("high_pollen_flag", "high_pollen_hours"),
                ("rain_expected_flag", "rain_hours"),
                ("best_overall_day_flag", "best_hours"),
            ]
        ],
    )


def best_hour_stretches(enriched: DataFrame) -> DataFrame:
    """Maximal runs of consecutive best hours (exactly one wall-clock hour apart) per fetch run.

    Gaps and islands: within a run, hour minus 3600 x its row number is
    constant along a stretch.  The window is one fetch run, bounded by the
    forecast horizon.
    """
    best = enriched.filter(F.col("best_overall_day_flag") == 1).select("location_id", "run_id", "date").distinct()
    w = Window.partitionBy("location_id", "run_id").orderBy("date")
    island = wall_clock_epoch_seconds("date") - F.row_number().over(w).cast("long") * 3600
    return (
        best.withColumn("_island", island)
        .groupBy("location_id", "run_id", "_island")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("hours"))
        .drop("_island")
    )


def daily_best_windows(enriched: DataFrame) -> DataFrame:
    """The longest stretch of best hours of each location and local day in any fetch run; the earliest of equals."""
    day = F.to_date("date")
    best = enriched.filter(F.col("best_overall_day_flag") == 1).select("location_id", "run_id", "date", day.alias("day")).distinct()
    place = F.row_number().over(Window.partitionBy("location_id", "run_id", "day").orderBy("date"))
    stretches = best.withColumn("island", wall_clock_epoch_seconds("date") - place.cast("long") * 3600)
    stretches = stretches.groupBy("location_id", "run_id", "day", "island").agg(
        F.count(F.lit(1)).alias("hours"), F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )
    longest = F.min(F.struct((-F.col("hours")).alias("order"), "start_date", "end_date", "hours")).alias("w")
    return stretches.groupBy("location_id", "day").agg(longest).select("location_id", "day", "w.start_date", "w.end_date", "w.hours")


def top_days_by_readiness(enriched: DataFrame, top: int = 3) -> DataFrame:
    """Each location's local days ranked by mean planting readiness; ties share a rank; rank <= top."""
    days = (
        enriched.groupBy("location_id", F.to_date("date").alias("day"))
        .agg(F.avg("planting_readiness").alias("mean_readiness"))
        .filter(F.col("mean_readiness").isNotNull())
    )
    # One row per location and calendar day: bounded by the calendar span.
    w = Window.partitionBy("location_id").orderBy(F.col("mean_readiness").desc())
    return days.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)


def pollen_peaks(air: DataFrame) -> DataFrame:
    """Per location and pollen type: the peak count and the earliest hour it occurs."""
    pairs = F.array(*[F.struct(F.lit(c[: -len("_pollen")]).alias("pollen"), F.col(c).alias("value")) for c in POLLEN_COLUMNS])
    long = air.select("location_id", "date", F.inline(pairs)).filter(F.col("value") > 0)
    return long.groupBy("location_id", "pollen").agg(
        F.max("value").alias("peak"),
        F.min_by("date", F.struct((-F.col("value")).alias("v"), F.col("date").alias("d"))).alias("peak_date"),
    )


def pollen_seasons(air: DataFrame) -> DataFrame:
    """Start, peak and end of each pollen season, per location, calendar year and pollen type.

    A day's level is the mean of its hours' freshest counts.  The season lasts from
    the day on which the running sum of levels reaches 2.5 % of the year's total to
    the day on which it reaches 97.5 %; sums are decimals, so they do not depend on
    the order of rows.  Windows hold the days of one year.
    """
    def newest(name: str) -> Column:
        return F.max(F.when(F.col(name) >= 0, F.struct("fetched_at", "run_id", name)))[name].alias(name)

    hours = air.groupBy("location_id", "date", "utc_offset_seconds").agg(*map(newest, POLLEN_COLUMNS))
    days = hours.groupBy("location_id", F.to_date("date").alias("day")).agg(*[F.round(F.avg(c), 6).cast("decimal(18,6)").alias(c) for c in POLLEN_COLUMNS])
    levels = [F.struct(F.lit(c.removesuffix("_pollen")).alias("pollen"), F.col(c).alias("level")) for c in POLLEN_COLUMNS]
    long = days.select("location_id", F.year("day").alias("year"), "day", F.inline(F.array(*levels))).filter("level IS NOT NULL")
    season = Window.partitionBy("location_id", "year", "pollen")
    sums = long.withColumns({"so_far": F.sum("level").over(season.orderBy("day")), "total": F.sum("level").over(season)}).filter("total > 0")

    def reached(permille: int) -> Column:
        return F.min(F.when(F.col("so_far") * 1000 >= F.col("total") * permille, F.col("day")))

    return sums.groupBy("location_id", "year", "pollen").agg(
        reached(25).alias("start_day"), reached(975).alias("end_day"), F.min_by("day", F.struct(-F.col("level"), "day")).alias("peak_day"),
        F.max("level").cast("double").alias("peak_level"), F.max("total").cast("double").alias("total"), F.count("*").alias("days"),
    )


def name_key(name: Column) -> Column:
    """Location name key: NFC form, lower case, trimmed, single inner spaces, no space before a comma."""

    @F.pandas_udf("string")
    def nfc(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))

    k = F.lower(nfc(name))
    k = F.regexp_replace(k, r"^\s+|\s+$", "")
    k = F.regexp_replace(k, r"\s+", " ")
    return F.regexp_replace(k, r"\s+,", ",")


def location_name_groups(locations: DataFrame) -> DataFrame:
    """Registered locations grouped by name key, to spot duplicate registrations."""
    named = locations.filter(F.col("location_name").isNotNull())
    return named.groupBy(name_key(F.col("location_name")).alias("name_key")).agg(
        F.count(F.lit(1)).alias("locations"), F.min("location_id").alias("first_location_id")
    )


def approx_distinct_hours(weather: DataFrame) -> DataFrame:
    """Distinct (date, offset) hours per location.

    Counted exactly in one pass: distinct hours are collapsed before the
    shuffle, and the calendar bounds how many a location can have.
    """
    hours = weather.select("location_id", "date", "utc_offset_seconds").distinct()
    return hours.groupBy("location_id").agg(F.count(F.lit(1)).alias("approx_hours"))
