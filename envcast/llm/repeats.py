"""Remove passages that occur more than once anywhere in a collection.

A window is a string of ``length`` bytes.  Sorting every suffix would move
many times the input, so windows are compared through what they contain:

1. Each window is labelled with the smallest hash among its half-length
   substrings.  Equal windows have equal labels, neighbouring windows mostly
   share theirs, and so a text is a short list of runs of windows.
2. Equal runs are repeats as a whole.  That settles copies, however many.
3. A label with different runs marks the border of a repeat.  One run of each
   kind is opened there: its windows are labelled by longer substrings, which
   gives shorter runs, and steps 2 and 3 are repeated.  Runs that are still
   open then are compared window by window.

Comparisons are pre-aggregated counts by hash, so no group is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.storage import saved
from envcast.llm.words import RollingHash, mixed, pieces, text_bytes

#: Opened runs up to this many are sent to the scan by broadcast, about 50 bytes each.
BROADCAST_RUNS = 1_000_000


def sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """Extreme of every ``width`` consecutive values, from running extremes within blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, fill, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int, part: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of windows with one label: text, first start, windows, label, content hash, own repeats.

    Labels are the smallest hashes of substrings of ``part`` bytes; ``wanted``
    tells for each byte whether a window from there counts.

    The last tells whether the label occurs at several places of the run, so
    that the run may repeat itself.  Starts count from the text's first byte.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    rolling = RollingHash(data)
    places = np.arange(len(data) - part + 1)
    parts = rolling(places, places + part)
    width, top = length - part + 1, np.iinfo(np.uint64).max
    label = sliding(parts, width, np.minimum, top)
    text = np.searchsorted(bounds, np.arange(len(label)), "right") - 1
    fits = np.arange(len(label)) + length <= bounds[text + 1]
    fits = fits if wanted is None else fits & wanted[: len(fits)]
    new = np.ones(len(label), bool)
    new[1:] = (label[1:] != label[:-1]) | ~fits[:-1]
    begins = np.flatnonzero(new & fits)
    ends_run = np.ones(len(label), bool)
    ends_run[:-1] = new[1:] | ~fits[1:]
    lasts = np.flatnonzero(ends_run & fits)
    # A substring labels some window if it is the largest of the labels around it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), label, np.zeros(width - 1, np.uint64)])
    labelling = np.flatnonzero(sliding(padded, width, np.maximum, 0)[: len(parts)] == parts)
    again = (parts[labelling[1:]] == parts[labelling[:-1]]) & (np.diff(labelling) <= width)
    several = np.zeros(len(begins), bool)
    if len(begins):
        # Both places lie in the windows from (second - width + 1) to the first; places ``width`` apart label neighbouring windows.
        low, high = (labelling[1:][again] - width + 1).clip(0), labelling[:-1][again]
        for at in (low, high):
            run = np.searchsorted(begins, at, "right") - 1
            inside = (run >= 0) & (at <= lasts[run])
            several[run[inside]] = True
    return text[begins], begins - bounds[text[begins]], lasts - begins + 1, label[begins], rolling(begins, lasts + length), several


_RUNS = "key long, first long, windows long, label long, content long, several boolean"


def _batch(keys: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    text, first, windows, label, content, several = found
    columns = [keys[text], first, windows, label.view(np.int64), content.view(np.int64), several]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "first", "windows", "label", "content", "several"])


def _runs(length: int, part: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            for at, to in pieces(bounds):
                yield _batch(batch["key"].to_numpy()[at:to], window_runs(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], length, part))

    return run


def _finer_runs(length: int, part: int):
    """Shorter runs of the windows in opened runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            opened = batch["runs"].to_pylist()
            for at, to in pieces(bounds):
                wanted = np.zeros(bounds[to] - bounds[at], bool)
                for row in range(at, to):
                    for x in opened[row]:
                        begin = bounds[row] - bounds[at] + x["first"]
                        wanted[begin : begin + x["windows"]] = True
                yield _batch(batch["key"].to_numpy()[at:to], window_runs(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], length, part, wanted))

    return run


def _opened(length: int):
    """Hashes of the single windows of opened runs; windows that a text repeats itself are reported at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = batch["key"].to_pylist(), batch["runs"].to_pylist()
            data, bounds = text_bytes(batch["text"])
            for row, (key, own) in enumerate(zip(keys, runs)):
                starts = np.unique(np.concatenate([np.arange(x["first"], x["first"] + x["windows"]) for x in own]))
                hashes = RollingHash(data[bounds[row] : bounds[row + 1]])(starts, starts + length)
                distinct, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                within = counts[which] > 1
                once = np.zeros(len(distinct), np.int64)
                once[which] = starts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(distinct) + within.sum(), key)), pa.array(np.concatenate([once, starts[within]])),
                        pa.array(np.concatenate([distinct.view(np.int64), np.zeros(within.sum(), np.int64)])), pa.array(np.arange(len(distinct) + within.sum()) >= len(distinct)),
                    ],
                    ["key", "first", "window", "within"],
                )

    return run


def covered(starts: np.ndarray, windows: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Disjoint byte ranges, in order, under windows that start in the given runs."""
    out: list[tuple[int, int]] = []
    for begin, n in sorted(zip(starts.tolist(), windows.tolist())):
        end = begin + n - 1 + length
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _cut(length: int) -> Column:
    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: long, end: long>>>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        removed = []
        data, bounds = text_bytes(texts)
        stays = np.ones(len(data), bool)
        for row, own in enumerate(repeats):
            own = own.as_py()
            ranges = covered(np.array([x["first"] for x in own]), np.array([x["windows"] for x in own]), length) if own else []
            for begin, end in ranges:
                stays[bounds[row] + begin : bounds[row] + end] = False
            removed.append([{"start": a, "end": b} for a, b in ranges])
        # One copy of the remaining bytes for the whole batch, cut by offsets.
        left = np.add.reduceat(np.append(stays, False), bounds[:-1], dtype=np.int64) if len(bounds) > 1 else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(bounds[1:] > bounds[:-1], left, 0))]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data[stays])])
        return pa.StructArray.from_arrays([kept, pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["kept", "removed"])

    return cut.asNondeterministic()


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that occur more than once, and by text the runs to open: one of each kind at the borders of repeats."""
    kinds = runs.groupBy("label", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "first", "windows", "several")).alias("one"))
    kinds = saved(kinds, "window-run-kinds")
    labels = kinds.groupBy("label").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).filter("kinds > 1 AND least = 1")
    border = kinds.join(labels, "label", "left").filter("kinds IS NOT NULL OR (copies = 1 AND one.several)")
    border = saved(border.select("one.key", F.struct("one.first", "one.windows").alias("run")), "window-runs-opened")
    by_text = border.groupBy("key").agg(F.collect_list("run").alias("runs"))
    copies = runs.join(kinds.filter("copies > 1").select("label", "content"), ["label", "content"], "left_semi").select("key", "first", "windows")
    return copies, F.broadcast(by_text) if border.count() <= BROADCAST_RUNS else by_text


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which starts at more than one place.

    Texts are UTF-8 bytes and strings never span two of them; a string that
    one text holds twice counts, also where both overlap.  All are judged on the
    input, and every copy goes.  ``docs`` needs ``text``; NULL and empty texts
    stay empty.  ``length`` is 4 or more.

    Returns each row of ``docs`` as a struct column ``doc``, so no name can
    clash, with ``kept`` (the remaining bytes, which may split a character) and
    ``removed`` (disjoint byte ranges in order, end exclusive).
    """
    text = F.coalesce("doc.text", F.lit(""))
    docs = docs.select(F.struct("*").alias("doc")).withColumn("key", F.xxhash64("doc"))
    texts = docs.select("key", text.alias("text"))
    runs = saved(texts.mapInArrow(_runs(length, length // 2), _RUNS), "window-runs")
    copies, border = _settled(runs)
    finer = saved(texts.join(border, "key").mapInArrow(_finer_runs(length, length - max(1, length // 16)), _RUNS), "finer-window-runs")
    finer_copies, border = _settled(finer)
    singles = saved(texts.join(border, "key").mapInArrow(_opened(length), "key long, first long, window long, within boolean"), "windows-opened")

    repeated = singles.filter("NOT within").groupBy("window").count().filter("count > 1").select("window")
    found = singles.filter("NOT within").join(repeated, "window", "left_semi").union(singles.filter("within").select("window", "key", "first", "within"))
    repeats = copies.union(finer_copies).union(found.select("key", "first", F.lit(1).cast("long"))).groupBy("key").agg(F.collect_set(F.struct("first", "windows")).alias("repeats"))
    cut = docs.join(repeats, "key", "left").select("doc", _cut(length)(text, "repeats").alias("cut"))
    return cut.select("doc", "cut.kept", "cut.removed")
