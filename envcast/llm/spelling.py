"""Spelling variants: words one edit apart, each led to its far more frequent form.

An edit changes at most two letter counts of a word by one, so two such words
have count vectors with a squared distance of two at most.  NumPy gets all
distances between two blocks of words from one matrix product.  Blocks hold
words of one length that also agree in how many letters fall into each of a few
classes; an edit moves at most one letter between classes, so a block only
meets itself, its neighbours of the same length and those one letter longer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.storage import saved

#: Letters that words consist of; A-Z are folded to a-z.
LETTERS = [*map(chr, range(0x61, 0x7B)), *map(chr, range(0xC0, 0x100))]
#: Classes of letters that blocks count, and letters in a block's part at most (on average).
CLASSES, PART_LETTERS = 6, 20_000


def letter_runs(docs: DataFrame, least: int = 1) -> DataFrame:
    """Longest runs of at least ``least`` letters in every text, A-Z in lower case; NULL has none.

    Returns ``doc_id`` and ``word``, one row per run.
    """
    runs = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]{%d,}+" % least), F.lit(0))
    upper = "".join(map(chr, range(0x41, 0x5B)))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def _class_counts(word: Column) -> list[Column]:
    """How many letters of each class the word has."""
    members = ["".join(c for c in LETTERS if ord(c) % CLASSES == k) for k in range(CLASSES)]
    return [F.length(word) - F.length(F.translate(word, own, "")) for own in members]


def _met_blocks(block: Column) -> Column:
    """The block itself and the neighbours that it is compared with; each pair of blocks meets once."""
    def moved(**by: int) -> Column:
        return F.array(*[block[k] + F.lit(by.get(f"c{k}", 0)) for k in range(CLASSES)])

    longer = [moved(**{f"c{i}": 1}) for i in range(CLASSES)]
    swapped = [moved(**{f"c{i}": 1, f"c{j}": -1}) for i in range(CLASSES) for j in range(i + 1, CLASSES)]
    return F.array(block, *longer, *swapped)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """One row of letter counts per word; ``letters`` has one word per row."""
    column = np.where(letters < 0x80, letters - 0x61, letters - 0xC0 + 26).astype(np.int64)
    counts, rows = np.zeros((len(letters), len(LETTERS)), np.float32), np.arange(len(letters))
    for at in range(letters.shape[1]):
        counts[rows, column[:, at]] += 1
    return counts


def near_words(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that differ by one edit; words of ``b`` are as long or one letter longer."""
    x, y = _letter_counts(a), _letter_counts(b)
    squared = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)
    i, j = np.nonzero(squared <= 2)
    if a.shape[1] == b.shape[1]:
        edits = (a[i] != b[j]).sum(1) == 1
    else:
        size = a.shape[1]
        ahead, behind = a[i] != b[j, :size], a[i] != b[j, 1:]
        first = np.where(ahead.any(1), ahead.argmax(1), size)  # letters before it are equal
        last = np.where(behind.any(1), size - behind[:, ::-1].argmax(1), 0)  # letters from here on are equal, one place on
        edits = last <= first
    return i[edits], j[edits]


def _matrix(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.int16)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words between the two parts of a row."""
    for batch in batches:
        words, near, near_n = [], [], []
        for own, met, same in zip(batch["words"], batch["met_words"], batch["same"].to_pylist()):
            (a, a_n), (b, b_n) = ((part.values.field("word").to_pylist(), part.values.field("n").to_numpy()) for part in (own, met))
            i, j = near_words(_matrix(a), _matrix(b))
            words += [a[k] for k in i]
            near += [b[k] for k in j]
            near_n += b_n[j].tolist()
            if not same:  # a part compared with itself gives both directions already
                words += [b[k] for k in j]
                near += [a[k] for k in i]
                near_n += a_n[i].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())], ["word", "near", "near_n"])


def word_links(counts: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions, with the second word's ``n``."""
    blocks = counts.select("word", "n", F.array(*_class_counts(F.col("word"))).alias("block"))
    sizes = blocks.groupBy("block").agg(F.sum(F.length("word")).alias("letters"))
    part = F.pmod(F.xxhash64("word"), F.ceil(F.col("letters") / PART_LETTERS))
    parts = blocks.join(sizes, "block").groupBy("block", part.alias("part")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    parts = saved(parts, "spelling-blocks")
    own = parts.withColumn("met", F.explode(_met_blocks(F.col("block"))))
    met = parts.select(F.col("block").alias("met"), F.col("part").alias("met_part"), F.col("words").alias("met_words"))
    same_block = F.col("block") == F.col("met")
    pairs = own.join(met, "met").filter(~same_block | (F.col("part") <= F.col("met_part")))
    pairs = pairs.select("words", "met_words", (same_block & (F.col("part") == F.col("met_part"))).alias("same"))
    return pairs.mapInArrow(_links, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Lead every word to the usual spelling that it is a variant of.

    ``words`` has one row per occurrence in column ``word``, as ``letter_runs``
    gives them; NULL is left out.  Words of at least ``letters`` letters and
    ``least`` occurrences take part.  Two words are near if one inserted, deleted
    or replaced letter tells them apart.  A word's ``form`` is its most frequent near
    word (ties: the smallest in code-point order) if that occurs at least ``ratio``
    times as often, else NULL; ``root`` is where the forms lead in the end.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, one row per
    distinct word; an empty table gives none.  Words may be of any length.
    """
    counts = words.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    counts = saved(counts, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = word_links(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.order") >= ratio * F.col("n")
    rows = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n")
    )
    rows = saved(rows, "spelling-forms")
    # Each step multiplies n, which bounds the way to the root; a join doubles the steps taken.
    most = rows.agg(F.max("n")).first()[0] or 1
    steps, roots = math.log(most, ratio), rows.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for number in range(math.ceil(math.log2(max(1.0, steps)))):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"spelling-roots-{number}")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
