"""Find and remove passages of benchmark items in training documents.

The items' word windows form a hash set that is broadcast to the scan.  Every
document is read once: rolling window hashes are looked up in the set, hits
are verified word by word, and the covered words are reported.  A set beyond
the stated size is broadcast in slices; one scan looks up a stated number of
them, and the next scan goes on with the documents and hits it has written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.storage import saved
from envcast.llm.words import ALPHANUMERIC, Words, grams, words

#: Windows in one broadcast slice, about 100 bytes each.
SLICE_WINDOWS = 250_000

#: Slices that one scan holds at a time; this bounds the memory of the driver and of each worker.
SCAN_SLICES = 4

_WINDOWS = "item_id string, n_words int, hash long, words string"
_HITS = "struct<n_words: long, hits: array<struct<word: int, end_word: int, start: int, end: int, item_id: string>>>"


def _window_words(part: Words, at: int, size: int) -> str:
    return b" ".join(part.data[s:e].tobytes() for s, e in zip(part.starts[at : at + size], part.ends[at : at + size])).decode()


def _item_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch["text"], ALPHANUMERIC):
                ids, sizes, hashes, texts = [], [], [], []
                for row, (begin, end) in enumerate(zip(part.first[:-1], part.first[1:])):
                    own = min(size, end - begin)
                    for k, value in enumerate(grams(part.hashes[begin:end], size)):
                        ids.append(batch["item_id"][part.row + row].as_py())
                        sizes.append(own)
                        hashes.append(value)
                        texts.append(_window_words(part, begin + k, own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.string()), pa.array(sizes, pa.int32()), pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(texts, pa.string())],
                    ["item_id", "n_words", "hash", "words"],
                )

    return run


def _code_points(part: Words, row: int, places: np.ndarray) -> np.ndarray:
    """Code-point offsets within text ``row`` of byte places in the piece."""
    begin = part.bounds[row]
    first_bytes = (part.data[begin : part.bounds[row + 1]] & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(first_bytes)])[places - begin]


def _scanner(windows) -> Column:
    """Arrow UDF over texts: word count and verified window hits of one broadcast slice."""

    by_size: dict[int, tuple[np.ndarray, ...]] = {}

    def load(table: pd.DataFrame) -> None:
        for size, own in table.groupby("n_words"):
            hashes = own["hash"].to_numpy().view(np.uint64)
            order = np.argsort(hashes, kind="stable")
            quick = np.zeros(1 << 20, bool)
            quick[hashes >> np.uint64(44)] = True
            by_size[size] = hashes[order], own["words"].to_numpy()[order], own["item_id"].to_numpy()[order], quick

    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array) -> pa.Array:
        if not by_size:
            load(windows.value)
        out = []
        for part in words(texts, ALPHANUMERIC):
            hits = [[] for _ in part.first[1:]]
            for size, (hashes, wanted, items, quick) in by_size.items():
                if len(part.hashes) < size:
                    continue
                found = grams(part.hashes, size)
                for at in np.flatnonzero(quick[found >> np.uint64(44)]):
                    k = np.searchsorted(hashes, found[at])
                    if k == len(hashes) or hashes[k] != found[at]:
                        continue
                    row = int(np.searchsorted(part.first, at, "right")) - 1
                    if at + size > part.first[row + 1]:
                        continue
                    own = _window_words(part, at, size)
                    while k < len(hashes) and hashes[k] == found[at]:
                        if wanted[k] == own:
                            hits[row].append((at, at + size, items[k]))
                        k += 1
            for row, own in enumerate(hits):
                n = int(part.first[row + 1] - part.first[row])
                if own:
                    begin, end = np.array([h[0] for h in own]), np.array([h[1] for h in own])
                    starts, ends = _code_points(part, row, part.starts[begin]), _code_points(part, row, part.ends[end - 1])
                    base = part.first[row]
                    own = [{"word": int(b - base), "end_word": int(e - base), "start": int(s), "end": int(t), "item_id": h[2]} for b, e, s, t, h in zip(begin, end, starts, ends, own)]
                out.append({"n_words": n, "hits": own})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("word", pa.int32()), ("end_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("item_id", pa.string())])))]))

    return scan.asNondeterministic()  # evaluated once, whatever filters follow


def _merged(hits: Column, begin: str, end: str) -> Column:
    """Disjoint ranges that cover the same places as the hits, in order."""
    first = F.array_sort(F.transform(hits, lambda h: F.struct(h[begin].alias("begin"), h[end].alias("end"))))
    none = F.array().cast("array<struct<begin: int, end: int>>")

    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["begin"].alias("begin"), F.greatest(last["end"], x["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (x["begin"] <= F.try_element_at(done, F.lit(-1))["end"]), longer).otherwise(F.concat(done, F.array(x)))

    return F.when(F.size(first) == 0, none).otherwise(F.aggregate(first, none, add))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Report where documents repeat windows of benchmark items.

    Words are runs of ASCII letters (case folded), digits and non-ASCII
    characters.  A window is ``size`` consecutive words of an item; an item of
    fewer words, but not none, is one window.  NULL and empty texts have no
    words, on either side.  ``docs`` needs ``text`` and ``items`` needs
    ``item_id`` and ``text``; an item that is repeated counts once.

    Returns the rows of ``docs`` as one struct column ``doc``, so no name can
    clash, with ``n_words``, ``word_ranges`` and ``ranges`` (covered stretches
    as word numbers and code points, disjoint, end exclusive) and
    ``item_ids`` (distinct, sorted).
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    windows = saved(items.mapInArrow(_item_windows(size), _WINDOWS).distinct(), "benchmark-windows")
    slices = max(1, -(-windows.count() // SLICE_WINDOWS))
    found = docs.select(F.struct("*").alias("doc"), F.array().cast("array<struct<word: int, end_word: int, start: int, end: int, item_id: string>>").alias("hits"))
    for first in range(0, slices, SCAN_SLICES):
        if first:
            found = saved(found.select("doc", "hits"), "benchmark-hits")
            for old in sent:
                old.unpersist()
        # Windows with equal hashes stay together; a slice is about SLICE_WINDOWS rows.
        sent = [spark.sparkContext.broadcast(windows.filter(F.pmod("hash", F.lit(slices)) == k).toPandas()) for k in range(first, min(first + SCAN_SLICES, slices))]
        scanned = found.select("doc", "hits", *(_scanner(own)(F.coalesce("doc.text", F.lit(""))).alias(f"s{k}") for k, own in enumerate(sent)))
        found = scanned.select("doc", F.col("s0.n_words").alias("n_words"), F.concat("hits", *(F.col(f"s{k}.hits") for k in range(len(sent)))).alias("hits"))
    return found.select(
        "doc", "n_words", _merged(F.col("hits"), "word", "end_word").alias("word_ranges"), _merged(F.col("hits"), "start", "end").alias("ranges"),
        F.array_sort(F.array_distinct("hits.item_id")).alias("item_ids"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents that repeat no window of any item, with their columns unchanged."""
    return contamination(docs, items, size).filter(F.size("ranges") == 0).select("doc.*")


def without_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """All documents, with the passages that repeat a window of an item cut out of their texts."""
    text = F.col("doc.text")
    begin = F.struct(F.lit("").alias("kept"), F.lit(1).alias("at"))

    def keep(done: Column, x: Column) -> Column:
        return F.struct(F.concat(done["kept"], text.substr(done["at"], x["begin"] + 1 - done["at"])).alias("kept"), (x["end"] + 1).alias("at"))

    rest = F.aggregate("ranges", begin, keep, lambda done: F.concat(done["kept"], text.substr(done["at"], F.length(text))))
    cut = F.when(F.size("ranges") > 0, rest).otherwise(text)
    return contamination(docs, items, size).select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")
