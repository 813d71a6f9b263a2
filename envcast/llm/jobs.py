"""Corpus jobs of the form ``job(spark, base_dir) -> DataFrame`` over the tables in ``base_dir``.

Each job applies one operator to a whole table and reports its result as one
compact row per input row, with digests instead of texts.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envcast.llm.decontaminate import contamination
from envcast.llm.embeddings import near_duplicates
from envcast.llm.html_text import main_text
from envcast.llm.infilling import fill_in_middle, restored
from envcast.llm.jaccard import jaccard_groups
from envcast.llm.packing import packed_sequences
from envcast.llm.personal_data import KINDS, personal_data
from envcast.llm.piece_tokens import piece_tokens
from envcast.llm.quality import fit_quality, held_out, quality_score
from envcast.llm.repeats import without_repeats
from envcast.llm.secrets import BASE_RULES, find_secrets
from envcast.llm.severity import expected_severity, fit_severity
from envcast.llm.spans import listed


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(_table(spark, base_dir, "documents"), tokenizer, capacity=2048, separator=0)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts per kind and a digest of the checked formats."""
    found = personal_data(_table(spark, base_dir, "documents"))
    return found.select(
        "doc.doc_id", *(_count(F.col("base"), kind) for kind in KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "learnt")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items, and of which items."""
    found = contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), size=10)
    hit = F.aggregate("word_ranges", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select(
        "doc.doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def shingle_similarity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles with a Jaccard coefficient of 0.9 or more."""
    return jaccard_groups(_table(spark, base_dir, "documents"), size=3, threshold=Fraction(9, 10))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document as a classifier sees it that learnt from four fifths of the labels."""
    docs = _table(spark, base_dir, "documents")
    model = fit_quality(docs, _table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings that links with a cosine of 0.9 or more connect."""
    return near_duplicates(_table(spark, base_dir, "embeddings"), threshold=0.9)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic.

    The labels hold two grades, harmless (0) and toxic (1), so severity runs from
    0 to 1.  With finer grades the same model tells them apart.
    """
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = fit_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    scored = docs.select("doc_id", expected_severity(model, F.col("text")).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= 0.5)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts and a digest of the base rules' matches."""
    found = find_secrets(_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_RULES))
    return found.select(
        "doc.doc_id", *(_count(F.col("spans"), rule.kind) for rule in BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cut = without_repeats(_table(spark, base_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select(
        "doc.doc_id", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of what they decode to."""
    coded = piece_tokens(_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for filling in the middle, and that it can be restored."""
    moved = fill_in_middle(_table(spark, base_dir, "documents"), seed=7, rate=100, suffix_first=50)
    return moved.select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
