import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from envcast.llm.quality import STATISTICS, fit_quality, fit_trees, held_out, quality_score, text_statistics


def test_statistics_of_known_texts():
    got = [dict(zip(STATISTICS, row)) for row in text_statistics(pa.array(["Aa aa\naa 11", None, "", "  ", "x x x x"]))]
    assert got[0]["upper"] == 1 / 11 and got[0]["digit"] == 2 / 11 and got[0]["words_per_line"] == 2
    assert got[0]["distinct_words"] == 0.75 and got[4]["same_as_before"] == 1 and got[4]["distinct_lines"] == 1
    assert set(got[1].values()) == set(got[2].values()) == {0} and got[3]["space"] == 1


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels)
    scored = docs.join(labels, "doc_id").filter(held_out(F.col("doc_id"))).select("doc_id", "quality", quality_score(model, F.col("text")).alias("score")).toPandas()
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in scored["doc_id"])
    ranks = scored["score"].rank()
    good = scored["quality"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95
    assert ((scored["score"] >= 0.3) == good).mean() > 0.93


def test_nulls_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (3, "a b", "s")], "doc_id long, text string, score string")
    model = fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_score(model, F.col("text"))).collect()] == [0.5] * 3
