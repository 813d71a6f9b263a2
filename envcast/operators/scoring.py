"""Planting-readiness and allergy-risk scores and the eight risk flags.

All arithmetic is in double precision and in a fixed order of
operations; flags compare the unrounded scores exactly, so the expressions
must not be simplified.  Scores are NULL when a scored input is missing
(``clip`` keeps NULL), while a flag on a missing value is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.functions import clip, flag

# Pollen columns in the order they are summed for the pollen mean.
POLLEN_SUM_ORDER = [
    "grass_pollen",
    "ragweed_pollen",
    "birch_pollen",
    "alder_pollen",
    "mugwort_pollen",
    "olive_pollen",
]


# Measures that each score and the flags read.
READINESS_MEASURES = ["soil_temperature_0cm", "precipitation_probability", "wind_speed_10m", "soil_moisture_0_to_1cm"]
ALLERGY_MEASURES = ["pm2_5", "ozone", *POLLEN_SUM_ORDER]
FLAG_MEASURES = [*READINESS_MEASURES, *ALLERGY_MEASURES, "temperature_2m", "us_aqi"]


@dataclass(frozen=True)
class Thresholds:
    """Flag thresholds; the defaults are the standard values of the flags."""

    high_wind_mph: float = 15.0  # wind_speed_10m > value
    rain_probability_pct: float = 50.0  # precipitation_probability > value
    soil_wet_fraction: float = 0.35  # soil_moisture_0_to_1cm > value
    poor_aqi: float = 100.0  # us_aqi > value
    high_pollen: float = 150.0  # pollen mean > value
    heat_stress_f: float = 85.0  # temperature_2m >= value
    respiratory_risk: float = 60.0  # allergy_risk >= value
    best_min_readiness: float = 65.0  # planting_readiness >= value
    best_max_allergy: float = 40.0  # allergy_risk <= value


DEFAULT_THRESHOLDS = Thresholds()


def pollen_mean() -> Column:
    """Mean of the six pollens with a missing count taken as 0 (divisor always 6)."""
    total = None
    for c in POLLEN_SUM_ORDER:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total / F.lit(6.0)


def planting_readiness() -> Column:
    """0-100: soil temperature 40 points, dry chance 20, calm 20, soil dryness 20."""
    t = (clip("soil_temperature_0cm", 50, 80) - F.lit(50.0)) / F.lit(30.0) * F.lit(40.0)
    r = (F.lit(1.0) - F.col("precipitation_probability") / F.lit(100.0)) * F.lit(20.0)
    v = clip(F.lit(1.0) - F.col("wind_speed_10m") / F.lit(20.0), 0, 1) * F.lit(20.0)
    m = (F.lit(1.0) - clip("soil_moisture_0_to_1cm", 0, 0.5) / F.lit(0.5)) * F.lit(20.0)
    return clip(t + r + v + m, 0, 100)


def allergy_risk(pollen: Column | None = None) -> Column:
    """0-100: fine particles 25 points, ozone 15, pollen 60."""
    pollen = pollen_mean() if pollen is None else pollen
    pm = clip(F.col("pm2_5") / F.lit(35.0), 0, 1) * F.lit(25.0)
    oz = clip(F.col("ozone") / F.lit(70.0), 0, 1) * F.lit(15.0)
    po = clip(pollen / F.lit(200.0), 0, 1) * F.lit(60.0)
    return clip(pm + oz + po, 0, 100)


def add_scores(df: DataFrame) -> DataFrame:
    """Append planting_readiness and allergy_risk."""
    return df.withColumn("_pollen_mean", pollen_mean()).select(
        *df.columns,
        planting_readiness().alias("planting_readiness"),
        allergy_risk(F.col("_pollen_mean")).alias("allergy_risk"),
        "_pollen_mean",
    )


def flag_columns(th: Thresholds = DEFAULT_THRESHOLDS, pollen: Column | None = None) -> list[Column]:
    """The eight flags as 0/1 INT columns, from measures and the two scores."""
    pollen = pollen_mean() if pollen is None else pollen
    wind = flag(F.col("wind_speed_10m") > th.high_wind_mph)
    rain = flag(F.col("precipitation_probability") > th.rain_probability_pct)
    air = flag(F.col("us_aqi") > th.poor_aqi)
    best = flag(
        (F.col("planting_readiness") >= th.best_min_readiness)
        & (F.col("allergy_risk") <= th.best_max_allergy)
        & (wind == 0)
        & (rain == 0)
        & (air == 0)
    )
    return [
        wind.alias("high_wind_flag"),
        rain.alias("rain_expected_flag"),
        flag(F.col("soil_moisture_0_to_1cm") > th.soil_wet_fraction).alias("soil_too_wet_flag"),
        air.alias("poor_air_quality_flag"),
        flag(pollen > th.high_pollen).alias("high_pollen_flag"),
        flag(F.col("temperature_2m") >= th.heat_stress_f).alias("heat_stress_flag"),
        flag(F.col("allergy_risk") >= th.respiratory_risk).alias("respiratory_risk_flag"),
        best.alias("best_overall_day_flag"),
    ]


def score_hours(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Append the two scores and the eight flags to merged hourly rows."""
    scored = add_scores(df)
    return scored.select(*df.columns, "planting_readiness", "allergy_risk", *flag_columns(th, F.col("_pollen_mean")))
