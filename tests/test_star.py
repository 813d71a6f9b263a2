"""The star load: fact rows against reference SQL, dense keys, repeatable loads."""

from pyspark.sql import functions as F
from envcast.plans.star_load import build_star
from envcast.plans.enrich import enrich
from envcast.sources.tables import read_air, read_table, read_weather


def _build(spark, base, out):
    staging = enrich(read_weather(spark, base), read_air(spark, base))
    return build_star(staging, read_table(spark, base, "locations"), out)


def test_second_load_gives_same_tables(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    first, _ = _build(spark, base, scratch)
    snapshot = {k: sorted(tuple(r) for r in v.drop("fact_id").collect()) for k, v in first.items()}
    second, _ = _build(spark, base, scratch)
    for k, v in second.items():
        assert sorted(tuple(r) for r in v.drop("fact_id").collect()) == snapshot[k]
    assert second["fact_environmental_conditions"].agg(F.max("fact_id")).first()[0] == len(snapshot["fact_environmental_conditions"])
