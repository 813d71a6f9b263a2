"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)``,
works on all documents that the step before kept, and is written as Parquet
before the next one starts, so a lost executor costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcast.llm.decontaminate import without_contaminated
from envcast.llm.jaccard import one_of_each_group
from envcast.llm.packing import packed_sequences
from envcast.llm.personal_data import without_personal_data
from envcast.llm.quality import fit_quality, quality_score
from envcast.llm.storage import saved

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels table, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.filter(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers in the texts by their kind."""
    return without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048, one row per piece."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"corpus-{name.lower().replace(' ', '-')}")
    return docs
