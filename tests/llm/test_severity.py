import numpy as np
from pyspark.sql import functions as F

from envcast.llm.severity import expected_severity, fit_ordinal, fit_severity


def test_weights_and_cuts_of_a_known_model():
    r = np.random.default_rng(0)
    x = r.random((6000, 6)) < 0.5
    true = np.array([3.0, -2.0, 1.0, 0.0, 0.0, 2.0])
    grades = (x @ true + r.logistic(size=6000) > np.array([[1.0], [3.0], [5.0]])).sum(0)
    weights, cuts = fit_ordinal(*np.nonzero(x), grades, 6, steps=800)
    assert np.abs(weights - true).max() < 0.4 and (np.diff(cuts) > 0).all()


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    grades = labels.select("doc_id", F.col("toxic").alias("grade"))
    part = F.pmod("doc_id", F.lit(4)) == 0
    model = fit_severity(docs, grades.filter(~part))
    got = docs.join(labels.filter(part), "doc_id").select("toxic", expected_severity(model, F.col("text")).alias("s")).toPandas()
    toxic = got["toxic"] == 1
    assert (got["s"][toxic] >= 0.5).mean() > 0.85 and (got["s"][~toxic] >= 0.5).mean() < 0.02


def test_nulls_and_harmless_only(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    model = fit_severity(docs, spark.createDataFrame([(3, 0), (2, None)], "doc_id long, grade int"))
    assert [r[0] for r in docs.select(expected_severity(model, F.col("text"))).collect()] == [0.0] * 3


def test_severity_does_not_follow_length_and_columns_may_clash(spark, data_dir, scratch):
    from envcast.llm.jobs import toxicity_severity

    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{data_dir}/sf0.1/{table}.parquet")
        rows = rows.withColumns({"toxic": F.lit("x"), "grade": F.lit(1), "severity": F.lit(2)}) if table == "documents" else rows
        rows.write.parquet(f"{scratch}/{table}.parquet")
    labels = spark.read.parquet(f"{scratch}/labels.parquet").filter("toxic = 1").select("doc_id")
    sizes = spark.read.parquet(f"{scratch}/documents.parquet").select("doc_id", F.length("text").alias("size"))
    got = toxicity_severity(spark, scratch).join(labels, "doc_id").join(sizes, "doc_id").toPandas()
    short = got["size"] <= got["size"].median()
    assert abs(got["severity"][short].mean() - got["severity"][~short].mean()) < 0.15
