"""Near-duplicate search over embeddings with randomised-rotation binary codes.

A vector is turned by a random rotation and kept as the signs of its
coordinates, with a correction factor: the product of the vector and its code.
Dividing by the factor makes the product of a code and another vector an
unbiased estimate of their cosine, with a known error.  Only pairs whose
confidence bound reaches the threshold are computed exactly, in double
precision.

Sign bits of further random rotations place vectors in the buckets of several
tables, enough for the stated recall, and only vectors that share a bucket are
estimated.  The number of tables follows from the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcast.llm.components import linked_groups, local_components
from envcast.llm.storage import saved, small_side

#: Vectors that a bucket holds on average, and the most that meet in one tile from either side.
BUCKET, TILE = 1024, 2048
#: Probability that two vectors exactly at the threshold share a bucket, and standard errors in a confidence bound.
RECALL, ERRORS = 0.999, 4.5


@cache
def rotation(dimension: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([dimension, number]).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def tables_and_bits(vectors: int, threshold: float) -> tuple[int, int]:
    """How many tables of how many sign bits reach the recall at about ``BUCKET`` vectors a bucket."""
    bits = max(0, ceil(log2(max(1, vectors) / BUCKET)))
    hit = (1 - acos(threshold) / pi) ** bits
    return (ceil(log(1 - RECALL) / log(1 - hit)) if bits else 1), bits


def _coded(tables: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["embedding"].to_pylist()
            codes, factors, keys = [b""] * len(vectors), np.zeros(len(vectors)), np.zeros((len(vectors), tables), np.int64)
            for size in {len(v) for v in vectors}:
                rows = [i for i, v in enumerate(vectors) if len(v) == size]
                x = np.array([vectors[i] for i in rows], np.float64)
                x /= np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) * np.abs(x).max(1, keepdims=True)
                turned = x @ rotation(size, 0)
                for i, code in zip(rows, np.packbits(turned > 0, axis=1)):
                    codes[i] = code.tobytes()
                factors[rows] = np.abs(turned).sum(1) / size**0.5
                signs = np.concatenate([x @ rotation(size, 1 + k) > 0 for k in range(ceil(tables * bits / size))] or [np.zeros((len(x), 0), bool)], axis=1)
                keys[rows] = signs[:, : tables * bits].reshape(len(x), tables, bits) @ (1 << np.arange(bits, dtype=np.int64)) * 4096 + size % 4096
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["copies"], batch["embedding"], pa.array(codes, pa.binary()), pa.array(factors), pa.array(list(keys), pa.list_(pa.int64()))],
                ["vec_id", "copies", "embedding", "code", "factor", "keys"],
            )

    return run


def likely_pairs(codes: np.ndarray, factors: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``codes``, row of ``others``) whose estimated cosine may reach the threshold.

    ``codes`` holds signs as +1 and -1, ``others`` rotated unit vectors.
    """
    size = others.shape[1]
    error = ERRORS * np.sqrt((1 - factors**2).clip(0) / max(1, size - 1)) / factors
    estimate = (codes / (factors[:, None] * size**0.5)).astype(np.float32) @ others.astype(np.float32).T
    return np.nonzero(estimate >= (threshold - error - 1e-5)[:, None])


def _tile_links(threshold: float):
    def run(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        table, out = key[0], []
        for size, own in tile.groupby(tile["embedding"].str.len()):
            ids, copies, keys = own["vec_id"].to_numpy(), own["copies"].to_numpy(), np.stack(own["keys"])
            x = np.stack(own["embedding"]).astype(np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            codes = np.unpackbits(np.frombuffer(b"".join(own["code"]), np.uint8).reshape(len(own), -1), axis=1)[:, :size] * 2.0 - 1
            rows, cols = np.flatnonzero(own["in_rows"]), np.flatnonzero(own["in_cols"])
            turned, same_side = x[cols] @ rotation(size, 0), bool((own["in_rows"] & own["in_cols"]).any())
            links, first, second = np.zeros(len(own), np.int64), [], []
            for at in range(0, len(rows), 256):
                r = rows[at : at + 256]
                i, j = likely_pairs(codes[r], own["factor"].to_numpy()[r], turned, threshold)
                i, j = r[i], cols[j]
                if same_side:
                    i, j = i[i < j], j[i < j]
                for k in range(0, len(i), 100_000):
                    a, b = i[k : k + 100_000], j[k : k + 100_000]
                    near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
                    near[near] = ~(keys[a[near], :table] == keys[b[near], :table]).any(1)  # else an earlier table has it
                    a, b = a[near], b[near]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    first.append(a)
                    second.append(b)
            label = local_components(len(own), np.concatenate([*first, []]).astype(int), np.concatenate([*second, []]).astype(int))
            out += [pd.DataFrame({"a": ids, "b": ids, "links": links}), pd.DataFrame({"a": ids, "b": ids[label], "links": 0})]
        found = pd.concat(out)
        return found[(found["a"] != found["b"]) | (found["links"] > 0)].astype("int64")

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and group what links connect.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of floats).
    Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers,
    link with nothing; neither do vectors of different lengths.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links,
    itself included) and ``kept`` (whether that is its own).
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    equal = [F.when(usable, F.xxhash64("embedding", F.lit(salt))).alias(f"h{salt}") for salt in (0, 1)]
    hashed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    ids = hashed.select("vec_id", *equal)
    groups = saved(
        hashed.select("*", *equal).filter("h0 IS NOT NULL AND vec_id IS NOT NULL").groupBy("h0", "h1").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
        ),
        "distinct-vectors",
    )
    tables, bits = tables_and_bits(groups.count(), threshold)
    coded = groups.select("vec_id", "copies", "embedding").mapInArrow(
        _coded(tables, bits), "vec_id long, copies long, embedding array<double>, code binary, factor double, keys array<long>"
    )
    coded = saved(coded.withColumn("embedding", F.col("embedding").cast("array<float>")), "vector-codes")

    # A bucket beyond the tile size is cut into parts, and every two parts meet in one tile.
    sizes = coded.select(F.posexplode("keys").alias("table", "bucket")).groupBy("table", "bucket").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    sizes = small_side(saved(sizes, "vector-buckets"))
    placed = coded.select("*", F.posexplode("keys").alias("table", "bucket")).join(sizes, ["table", "bucket"])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tiles = placed.select(
        "table", "bucket", "vec_id", "copies", "embedding", "code", "factor", "keys", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
        (F.col("part") <= F.col("other")).alias("in_rows"), (F.col("part") >= F.col("other")).alias("in_cols"),
    )
    found = saved(tiles.groupBy("table", "bucket", "i", "j").applyInPandas(_tile_links(threshold), "a long, b long, links long"), "vector-links")
    answer = linked_groups(groups.select("h0", "h1", "vec_id", "copies"), found, "vec_id", "vector-components").drop("vec_id", "copies")
    component = F.coalesce("component_id", "vec_id")
    return ids.join(answer, ["h0", "h1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
