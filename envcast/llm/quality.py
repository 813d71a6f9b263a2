"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of whole texts are computed with numpy inside Spark tasks.  The
trees are fitted on a bounded sample of labelled documents, flattened into
arrays, and walked for all documents of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.words import NOT_SPACE, words

#: Labelled documents that the trees are fitted on; more are sampled down to about this number.
FIT_ROWS = 20_000

_CLASSES = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "other_script": range(0x80, 0x100),
    "line_end": [0x0A], "space": [0x20, 0x09], "stop": b".,;:?'", "mark": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
_TABLES = {name: np.isin(np.arange(256), list(codes)) for name, codes in _CLASSES.items()}

STATISTICS = [
    "log_bytes", "log_words", *_TABLES, "bytes_per_word", "long_words", "same_as_before", "distinct_words", "distinct_pairs", "top_word",
    "words_per_line", "distinct_lines",
]


def text_statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or NULL text is all zeros."""
    rows = []
    for part in words(texts, NOT_SPACE, fold=False):
        n_bytes = np.diff(part.bounds)
        shares = []
        for table in _TABLES.values():
            total = np.concatenate([[0], np.cumsum(table[part.data])])
            shares.append(np.diff(total[part.bounds]) / np.maximum(n_bytes, 1))
        lengths = part.ends - part.starts
        breaks = np.flatnonzero(part.data == 0x0A)
        line_of = np.searchsorted(breaks, part.starts)
        for row, (begin, end) in enumerate(zip(part.first[:-1], part.first[1:])):
            n = end - begin
            if not n:
                rows.append([np.log1p(n_bytes[row]), 0.0, *(s[row] for s in shares), *[0.0] * 8])
                continue
            own = part.hashes[begin:end]
            _, counts = np.unique(own, return_counts=True)
            pairs = own[1:] * np.uint64(3) + own[:-1]
            lines = np.flatnonzero(np.diff(line_of[begin:end], prepend=-1))
            line_hashes = np.add.reduceat(own * (np.arange(n, dtype=np.uint64) - np.repeat(lines, np.diff([*lines, n])).astype(np.uint64) + np.uint64(1)), lines)
            rows.append([
                np.log1p(n_bytes[row]), np.log1p(n), *(s[row] for s in shares), lengths[begin:end].mean(), (lengths[begin:end] > 15).mean(),
                (own[1:] == own[:-1]).mean() if n > 1 else 0.0, len(counts) / n, len(np.unique(pairs)) / max(n - 1, 1), counts.max() / n,
                n / len(lines), len(np.unique(line_hashes)) / len(lines),
            ])
    return np.array(rows, np.float64).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays of shape (trees, nodes); children of ``i`` are ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            at = np.zeros(len(x), np.int64)
            while len(x) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += leaf[at - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit a logistic loss with second-order gain; splits are searched on quantile histograms."""
    if not len(y):
        return Trees(0.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))
    share = (y.sum() + 0.5) / (len(y) + 1)
    total, inner = np.full(len(y), np.log(share / (1 - share))), 2**depth - 1
    base = float(total[0])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    features, cuts, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, column in enumerate(binned):
                slot = (at - first) * bins + column
                g = np.bincount(slot, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(slot, bend, width * bins).reshape(width, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + smooth) + rest_g**2 / (rest_h + smooth) - g[:, -1:] ** 2 / (h[:, -1:] + smooth)
                gain = gain[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                where = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), where] > best)
                best[better] = gain[better, where[better]]
                feature[first + better], cut[first + better] = f, edges[f][where[better]]
            at = 2 * at + 1 + (x[np.arange(len(y)), feature[at]] > cut[at])
        leaf = rate * np.bincount(at - inner, slope, inner + 1) / (np.bincount(at - inner, bend, inner + 1) + smooth)
        total += leaf[at - inner]
        features.append(feature)
        cuts.append(cut)
        leaves.append(leaf)
    return Trees(base, np.array(features), np.array(cuts), np.array(leaves))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Trees:
    """Fit the classifier on documents with a ``quality`` label of 0 or 1.

    Held-out documents and NULL labels are left out.  At most about ``rows``
    documents are used, chosen by a hash of their id.  Without any label the
    model gives every document 0.5.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    part = min(1.0, rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    table = chosen.select("doc_id", statistics("text").alias("x"), "label").toPandas().sort_values("doc_id", kind="stable")
    return fit_trees(np.stack(table["x"]) if len(table) else np.zeros((0, len(STATISTICS))), table["label"].to_numpy(float))


def quality_score(model: Trees, text: Column) -> Column:
    """Probability that a text has label 1; NULL and empty texts are scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score.asNondeterministic()(F.coalesce(text, F.lit("")))
