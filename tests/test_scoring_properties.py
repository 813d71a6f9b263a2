"""Scores and flags against a plain-Python evaluation of the formulas on generated rows."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from envcast.operators.scoring import score_hours
from envcast.schemas import FLAGS, MEASURES
from envcast.sources.tables import nan_as_null

value = st.one_of(st.none(), st.just(float("nan")), st.just(-999.0), st.floats(min_value=-50, max_value=700, allow_nan=False))
row = st.fixed_dictionaries({m: value for m in MEASURES})


def clip(x, lo, hi):
    return None if x is None else min(max(x, lo), hi)


def expected(r):
    r = {k: (None if v is not None and math.isnan(v) else v) for k, v in r.items()}
    pollen = sum(r[c] or 0.0 for c in ["grass_pollen", "ragweed_pollen", "birch_pollen", "alder_pollen", "mugwort_pollen", "olive_pollen"]) / 6.0
    need = [r["soil_temperature_0cm"], r["precipitation_probability"], r["wind_speed_10m"], r["soil_moisture_0_to_1cm"]]
    if any(v is None for v in need):
        ready = None
    else:
        t = (clip(r["soil_temperature_0cm"], 50, 80) - 50) / 30 * 40
        rr = (1 - r["precipitation_probability"] / 100) * 20
        v = clip(1 - r["wind_speed_10m"] / 20, 0, 1) * 20
        m = (1 - clip(r["soil_moisture_0_to_1cm"], 0, 0.5) / 0.5) * 20
        ready = clip(t + rr + v + m, 0, 100)
    if r["pm2_5"] is None or r["ozone"] is None:
        allergy = None
    else:
        allergy = clip(clip(r["pm2_5"] / 35, 0, 1) * 25 + clip(r["ozone"] / 70, 0, 1) * 15 + clip(pollen / 200, 0, 1) * 60, 0, 100)

    def gt(x, t):
        return x is not None and x > t

    def ge(x, t):
        return x is not None and x >= t

    wind, rain, air = gt(r["wind_speed_10m"], 15), gt(r["precipitation_probability"], 50), gt(r["us_aqi"], 100)
    best = ge(ready, 65) and allergy is not None and allergy <= 40 and not (wind or rain or air)
    flags = [wind, rain, gt(r["soil_moisture_0_to_1cm"], 0.35), air, pollen > 150, ge(r["temperature_2m"], 85), ge(allergy, 60), best]
    return ready, allergy, [int(f) for f in flags]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60))
def test_scores_match_plain_python(spark, rows):
    schema = "location_id long, run_id long, date timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    data = [(1, i, datetime(2025, 1, 1)) + tuple(r[m] for m in MEASURES) for i, r in enumerate(rows)]
    out = {o["run_id"]: o for o in score_hours(nan_as_null(spark.createDataFrame(data, schema))).collect()}
    for i, r in enumerate(rows):
        ready, allergy, flags = expected(r)
        got = out[i]
        for name, want in (("planting_readiness", ready), ("allergy_risk", allergy)):
            if want is None:
                assert got[name] is None
            else:
                assert got[name] is not None and 0 <= got[name] <= 100
                assert math.isclose(got[name], want, rel_tol=1e-12, abs_tol=1e-12)
        assert [got[f] for f in FLAGS] == flags
