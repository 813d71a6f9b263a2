"""Toxicity severity by cumulative-link ordinal regression over sparse text features.

A text has grade ``k`` or less with probability ``sigmoid(cut[k] - score)``:
one weight per feature serves all grades, and only the ordered cuts differ.
Features are the presence of words and of their first bytes, which catches
inflected and invented forms.  The result is the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.storage import saved
from envcast.llm.words import ALPHANUMERIC, mixed, words

#: Graded documents that the model is fitted on, at most about.
FIT_ROWS = 20_000
#: Standard errors by which a feature must be more frequent in harmful documents than in harmless ones.
LEAST_EVIDENCE = 3.0
#: Documents that a feature must occur in, and bytes of a word's beginning.
LEAST_DOCUMENTS, BEGINNING = 5, 5


def _text_features(texts: pa.Array | pa.ChunkedArray):
    """Sorted distinct feature hashes of each text; an empty or NULL text has none."""
    for part in words(texts, ALPHANUMERIC):
        begins = mixed(part.prefixes(BEGINNING) + np.uint64(1))
        for begin, end in zip(part.first[:-1], part.first[1:]):
            yield np.unique(np.concatenate([part.hashes[begin:end], begins[begin:end]]).view(np.int64))


def _rows_of(lists: pa.ListArray) -> list[np.ndarray]:
    return [np.asarray(own.values, np.int64) for own in lists]


def _places(names: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where the features that occur in sorted ``names`` stand there."""
    at = np.searchsorted(names, own)
    inside = at < len(names)
    at, own = at[inside], own[inside]
    return at[names[at] == own]


@dataclass(frozen=True)
class SeverityModel:
    """``cuts[k]`` separates grade ``k`` from ``k + 1``; ``features`` are sorted."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """The sum over all cuts of the probability to lie above them."""
        return (1 / (1 + np.exp((self.cuts[None, :] - scores[:, None]).clip(-50, 50)))).sum(1)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, steps: int = 300, decay: float = 1e-3, rate: float = 0.1):
    """Weights and ordered cuts that maximise the likelihood, by adaptive gradient steps.

    ``rows`` and ``columns`` place the ones of a sparse matrix.  Cuts stay
    ordered because the distances between them are fitted as logarithms.
    """
    top = int(grades.max()) if len(grades) else 0
    shares = np.array([((grades <= k).sum() + 1) / (len(grades) + 2) for k in range(top)])
    cuts = np.log(shares / (1 - shares))
    cut, gaps = cuts[:1].copy(), np.log(np.diff(cuts).clip(0.1))
    weights, squares = np.zeros(n_columns), [np.full(n, 1e-8) for n in (n_columns, len(cut), len(gaps))]
    for _ in range(steps if top else 0):
        cuts = np.concatenate([cut, cut + np.cumsum(np.exp(gaps))])
        score = np.bincount(rows, weights[columns], len(grades))
        below = np.concatenate([np.zeros((len(grades), 1)), 1 / (1 + np.exp((score[:, None] - cuts).clip(-50, 50))), np.ones((len(grades), 1))], axis=1)
        at = np.arange(len(grades))
        high, low = below[at, grades + 1], below[at, grades]
        slope_high, slope_low = high * (1 - high), low * (1 - low)
        chance = (high - low).clip(1e-12)
        by_cut = np.zeros((len(grades), top + 2))
        by_cut[at, grades + 1] += slope_high / chance
        by_cut[at, grades] -= slope_low / chance
        by_cut = by_cut[:, 1:-1].mean(0)
        by_score = -(slope_high - slope_low) / chance / len(grades)
        steps_up = [np.bincount(columns, by_score[rows], n_columns) - decay / 100 * weights, np.array([by_cut.sum()]), np.cumsum(by_cut[:0:-1])[::-1] * np.exp(gaps)]
        for value, step, square in zip((weights, cut, gaps), steps_up, squares):
            square += step**2
            value += rate * step / np.sqrt(square)
    return weights, np.concatenate([cut, cut + np.cumsum(np.exp(gaps))])


def fit_severity(docs: DataFrame, grades: DataFrame, rows: int = FIT_ROWS) -> SeverityModel:
    """Fit on documents with a ``grade`` of 0 (harmless) and up.

    NULL grades are left out.  At most about ``rows`` documents are used, chosen
    by a hash of their id.  Features are counted by Spark; all that clearly point
    to harmful documents are kept.  Without harmful examples
    every text has severity 0.
    """
    known = grades.filter("grade >= 0").select("doc_id", F.col("grade").cast("int"))
    part = min(1.0, rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))

    @F.arrow_udf("array<long>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_text_features(texts)), pa.list_(pa.int64()))

    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = saved(sample.select("doc_id", "grade", features(F.coalesce("text", F.lit(""))).alias("features")), "graded-features")
    harmful, harmless = (sample.filter(c).count() for c in ("grade > 0", "grade = 0"))
    with_feature = sample.select(F.explode("features").alias("feature"), (F.col("grade") > 0).cast("long").alias("bad")).groupBy("feature").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    lift = F.log((F.col("bad") + 0.5) / (harmful + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (harmless + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("n") - F.col("bad") + 0.5))
    # Only sampled documents are counted, which bounds the features.
    kept = with_feature.filter((F.col("n") >= LEAST_DOCUMENTS) & (lift >= LEAST_EVIDENCE * error)).select("feature").toPandas()
    names = np.sort(kept["feature"].to_numpy(np.int64))

    @F.arrow_udf("array<long>")
    def places(lists: pa.Array) -> pa.Array:
        return pa.array([_places(names, own) for own in _rows_of(lists)], pa.list_(pa.int64()))

    table = sample.select("doc_id", "grade", places("features").alias("places")).toPandas().sort_values("doc_id", kind="stable")
    sizes = table["places"].map(len).to_numpy(np.int64)
    columns = np.concatenate([np.zeros(0, np.int64), *table["places"]]).astype(np.int64)
    weights, cuts = fit_ordinal(np.repeat(np.arange(len(table)), sizes), columns, table["grade"].to_numpy(int), len(names))
    return SeverityModel(names, weights, cuts)


def expected_severity(model: SeverityModel, text: Column) -> Column:
    """Expected grade of a text; NULL and empty texts have the features of neither side."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.weights[_places(model.features, own)].sum() for own in _text_features(texts)]
        return pa.array(model.expected(np.array(scores, np.float64)))

    return score.asNondeterministic()(F.coalesce(text, F.lit("")))
