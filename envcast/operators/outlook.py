"""Estimates of air quality for forecast hours that only the weather feed covers.

An estimate is the median of similar hours.  Which hours count as similar is
decided for each measure by trial: medians of most runs guess the hours of the
others, and kinds of similarity that don't clearly beat the plain median are
left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.operators.align import by_series
from envcast.operators.quality import rows_in_range

KEYS = ["location_id", "run_id", "date", "utc_offset_seconds"]

#: Measures that are estimated.
ESTIMATED = ["pm2_5", "ozone", "us_aqi"]

#: What similar hours have in common: bands are 3 degrees and 20 % chance of rain wide.
SIMILAR = [["month", "hour"], ["warmth", "hour"], ["hour"], ["location_id", "rain"], ["location_id"], ["rain"]]
_BANDS = {"warmth": ("temperature_2m", 3), "rain": ("precipitation_probability", 20)}

#: Known hours that a median needs, and the share of the plain median's error that similarity may leave.
LEAST_HOURS, LEAST_GAIN = 20, 0.98


def hours_of_both_feeds(weather: DataFrame, air: DataFrame, held_out: Column) -> DataFrame:
    """One row per hour of either feed, with weather bands and the usable air values.

    Hours are told apart by location, run, wall-clock time and offset, where NULL
    equals NULL.  Of copies that differ, the largest value counts.  Air values
    that are missing or out of range are NULL.
    """
    usable = air.select(*KEYS, *(F.when(rows_in_range(air.select(m)) & (F.abs(m) < float("inf")), F.col(m)).alias(m) for m in ESTIMATED), F.lit(True).alias("has_air"))
    bands = [(F.floor(F.col(source) / width)).alias(name) for name, (source, width) in _BANDS.items()]
    rows = weather.select(*KEYS, *bands, F.lit(True).alias("has_weather")).unionByName(usable, allowMissingColumns=True)
    hours = by_series(rows).groupBy(*KEYS).agg(*(F.max(c).alias(c) for c in (*_BANDS, *ESTIMATED)), *(F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("has_weather", "has_air")))
    return hours.select("*", F.month("date").alias("month"), F.hour("date").alias("hour"), F.coalesce(held_out, F.lit(False)).alias("held_out"))


def _guess(measure: str, kind: int | str) -> str:
    return f"_{measure}_{kind}"


def _with_guesses(hours: DataFrame, known: DataFrame, kinds: list[int]) -> DataFrame:
    """Add each measure's median over all known hours and over those similar in each way."""
    plain = known.agg(*(F.percentile_approx(m, 0.5).alias(_guess(m, "all")) for m in ESTIMATED)).first()
    for kind in kinds:
        medians = known.groupBy(*SIMILAR[kind]).agg(
            *(F.when(F.count(m) >= LEAST_HOURS, F.percentile_approx(m, 0.5)).alias(_guess(m, kind)) for m in ESTIMATED)
        )
        hours = hours.join(medians, SIMILAR[kind], "left")
    return hours.withColumns({name: F.lit(value).cast("double") for name, value in plain.asDict().items()})


def _error(measure: str, guess: Column) -> Column:
    return F.avg(F.abs(F.col(measure) - guess))


def telling_similarities(known: DataFrame) -> dict[str, list[int]]:
    """For each measure the entries of ``SIMILAR`` that help to guess runs they were not learnt from, best first."""
    trial = F.pmod(F.xxhash64("run_id"), F.lit(4)) == 0
    kinds = range(len(SIMILAR))
    tried = _with_guesses(known.filter(trial), known.filter(~trial), list(kinds))
    guesses = {(m, k): F.coalesce(_guess(m, k), _guess(m, "all")) if k != "all" else F.col(_guess(m, k)) for m in ESTIMATED for k in (*kinds, "all")}
    errors = tried.agg(*(_error(m, guess).alias(_guess(m, k)) for (m, k), guess in guesses.items())).first()
    found = {}
    for m in ESTIMATED:
        plain = errors[_guess(m, "all")]
        good = [k for k in kinds if plain is not None and errors[_guess(m, k)] < LEAST_GAIN * plain]
        found[m] = sorted(good, key=lambda k: errors[_guess(m, k)])
    return found


def air_estimates(hours: DataFrame) -> DataFrame:
    """Estimate the air measures of hours without air rows and of held-out hours.

    ``hours`` comes from ``hours_of_both_feeds`` and should be a written table, as
    it is read several times.  Values of held-out hours influence nothing.  An
    estimate is NULL only if no other hour has a usable value of the measure.

    Returns the keys, ``held_out`` and for each measure the estimate under its
    name, ``<measure>_actual`` (NULL where unknown) and ``<measure>_median``, the
    plain median that the estimate has to beat.
    """
    known = hours.filter("has_air AND NOT held_out")
    similar = telling_similarities(known)
    wanted = hours.filter("has_weather AND (held_out OR NOT has_air)")
    guessed = _with_guesses(wanted, known, sorted(reduce(set.union, map(set, similar.values()), set())))
    return guessed.select(
        *KEYS, "held_out",
        *(F.coalesce(*(_guess(m, k) for k in similar[m]), _guess(m, "all")).alias(m) for m in ESTIMATED),
        *(F.col(m).alias(f"{m}_actual") for m in ESTIMATED), *(F.col(_guess(m, "all")).alias(f"{m}_median") for m in ESTIMATED),
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Mean absolute error over held-out hours per measure, beside that of the plain median."""
    rows = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"{m}_actual").alias("actual"), F.col(m).alias("estimate"), F.col(f"{m}_median").alias("median")) for m in ESTIMATED)))
    known = estimates.filter("held_out").select(rows.alias("x")).select("x.*").filter("actual IS NOT NULL")
    return known.groupBy("measure").agg(F.count("*").alias("hours"), _error("actual", F.col("estimate")).alias("error"), _error("actual", F.col("median")).alias("median_error"))
