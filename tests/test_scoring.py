"""Scores and flags against hand-worked golden rows, and the missing-value rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from envcast.operators.scoring import score_hours
from envcast.schemas import FLAGS, MEASURES
from envcast.sources.tables import nan_as_null

ALL_POLLEN = ["grass_pollen", "ragweed_pollen", "olive_pollen", "mugwort_pollen", "birch_pollen", "alder_pollen"]
NAN = float("nan")

# (temp, rain %, wind, soil F, moisture, pm2_5, ozone, aqi, pollen dict) -> readiness, allergy, flags
GOLDEN = [
    ("ideal", (70, 0, 0, 80, 0, 0, 0, 20, {}), 100.0, 0.0, [0, 0, 0, 0, 0, 0, 0, 1]),
    ("on thresholds", (85, 50, 15, 65, 0.35, 35, 70, 100, {p: 150 for p in ALL_POLLEN}), 41.0, 85.0, [0, 0, 0, 0, 0, 1, 1, 0]),
    ("beyond clips", (84.5, 100, 30, 40, 0.6, 70, 140, 101, {p: 300 for p in ALL_POLLEN}), 0.0, 100.0, [1, 1, 1, 1, 1, 0, 1, 0]),
    ("best-hour limits", (70, 25, 5, 65, 0.125, 35, 70, 100, {}), 65.0, 40.0, [0, 0, 0, 0, 0, 0, 0, 1]),
    ("missing wind", (70, 0, None, 80, 0, 0, 0, 20, {}), None, 0.0, [0, 0, 0, 0, 0, 0, 0, 0]),
    ("one pollen", (70, 0, 0, 80, 0, 0, 0, 20, {"grass_pollen": 600}), 100.0, 30.0, [0, 0, 0, 0, 0, 0, 0, 1]),
    ("respiratory limit", (70, 0, 0, 80, 0, 0, 0, 20, {p: 200 for p in ALL_POLLEN}), 100.0, 60.0, [0, 0, 0, 0, 1, 0, 1, 0]),
    ("missing aqi", (70, 0, 0, 80, 0, 0, 0, None, {}), 100.0, 0.0, [0, 0, 0, 0, 0, 0, 0, 1]),
    ("hot and wet", (95, 0, 0, 80, 0.5, 0, 0, 20, {}), 80.0, 0.0, [0, 0, 1, 0, 0, 1, 0, 1]),
    ("missing pm2_5", (70, 0, 0, 80, 0, None, 0, 20, {}), 100.0, None, [0, 0, 0, 0, 0, 0, 0, 0]),
    ("NaN wind", (70, 0, NAN, 80, 0, 0, 0, 20, {}), None, 0.0, [0, 0, 0, 0, 0, 0, 0, 0]),
]


def _frame(spark, values):
    temp, rain, wind, soil, moist, pm, oz, aqi, pollen = values
    row = {m: None for m in MEASURES}
    row.update(
        temperature_2m=temp,
        precipitation_probability=rain,
        wind_speed_10m=wind,
        soil_temperature_0cm=soil,
        soil_moisture_0_to_1cm=moist,
        pm2_5=pm,
        ozone=oz,
        us_aqi=aqi,
    )
    row.update(pollen)
    schema = "location_id long, run_id long, date timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    data = [(1, 1, datetime(2025, 1, 1)) + tuple(None if row[m] is None else float(row[m]) for m in MEASURES)]
    return nan_as_null(spark.createDataFrame(data, schema))


@pytest.mark.parametrize("case,values,readiness,allergy,flags", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_rows(spark, case, values, readiness, allergy, flags):
    out = score_hours(_frame(spark, values)).first()
    assert (out["planting_readiness"] is None) == (readiness is None)
    if readiness is not None:
        assert out["planting_readiness"] == pytest.approx(readiness, abs=1e-9)
    assert (out["allergy_risk"] is None) == (allergy is None)
    if allergy is not None:
        assert out["allergy_risk"] == pytest.approx(allergy, abs=1e-9)
    assert [out[f] for f in FLAGS] == flags


def test_scores_bounded_and_flags_binary(spark, data_dir):
    from envcast.plans.enrich import scored_hours
    from envcast.sources.tables import read_air, read_weather

    base = str(data_dir / "sf0.001")
    scored = scored_hours(read_weather(spark, base), read_air(spark, base))
    bad = scored.filter(
        (F.col("planting_readiness") < 0) | (F.col("planting_readiness") > 100) | (F.col("allergy_risk") < 0) | (F.col("allergy_risk") > 100)
    )
    assert bad.count() == 0
    for f in FLAGS:
        assert scored.filter(~F.col(f).isin(0, 1) | F.col(f).isNull()).count() == 0
