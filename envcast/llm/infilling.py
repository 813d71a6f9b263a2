"""Fill-in-the-middle texts: a document is cut at two line ends and its middle is moved to the end.

To find the n-th line end without a search through the whole text, texts are
cut where a rolling hash of the last bytes says so.  Equal passages therefore
give equal chunks in every document, and a worker counts the lines and
characters of a chunk once: its memory is keyed by the chunk's content.  Sums of
these counts lead to the chunk that a cut falls into, and only that chunk is read.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.words import RollingHash, pieces, text_bytes

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Bytes that decide on a chunk's end, the mean length of chunks, and the bytes of chunks that a worker remembers.
WINDOW, CHUNK_BYTES, MEMORY_BYTES = 32, 512, 64 << 20

_NEWLINE = 10


def _characters(data: np.ndarray) -> np.ndarray:
    """True for the first byte of each UTF-8 character."""
    return (data & 0xC0) != 0x80


class ChunkCounts:
    """Lines ended in a chunk and characters begun there, by the chunk's bytes."""

    def __init__(self, most: int = MEMORY_BYTES):
        self.most, self.held, self.known = most, 0, {}

    def __call__(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Counts of the chunks between consecutive ``edges``, as two columns."""
        content, known, counts = data.tobytes(), self.known, []
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            chunk = content[begin:end]
            count = known.get(chunk)
            if count is None:
                count = (chunk.count(b"\n"), int(_characters(data[begin:end]).sum()))
                if self.held + len(chunk) > self.most:
                    known.clear()
                    self.held = 0
                if len(chunk) <= self.most:
                    known[chunk] = count
                    self.held += len(chunk)
            counts.append(count)
        return np.array(counts, np.int64).reshape(-1, 2)


@lru_cache(maxsize=1)
def _chunk_counts() -> ChunkCounts:
    """One memory for all tasks of a worker process."""
    return ChunkCounts()


def chunk_edges(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where chunks begin or end: the texts' bounds, and wherever the last ``WINDOW`` bytes hash to it."""
    starts = np.arange(max(0, len(data) - WINDOW + 1))
    hashes = RollingHash(data)(starts, starts + WINDOW)
    return np.union1d(bounds, np.flatnonzero(hashes % np.uint64(CHUNK_BYTES) == 0) + WINDOW)


def line_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray, counts: ChunkCounts) -> list[tuple[int, int, int]]:
    """Per text its number of lines and the characters before the earlier and the later cut.

    A cut's draw is taken modulo the number of lines plus one and says how many lines come before it.
    """
    data, bounds = text_bytes(texts)
    found = []
    for at, to in pieces(bounds):
        own, edge = data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        edges = chunk_edges(own, edge)
        sums = np.concatenate([np.zeros((1, 2), np.int64), counts(own, edges).cumsum(0)])
        chunk_of = np.searchsorted(edges, edge)
        for row in range(to - at):
            begin, end = chunk_of[row], chunk_of[row + 1]
            (lines_before, chars_before), (lines_after, chars_after) = sums[begin], sums[end]
            ended = int(lines_after - lines_before)
            lines = ended + (edge[row] < edge[row + 1] and own[edge[row + 1] - 1] != _NEWLINE)
            cuts = []
            for draw in (first[at + row], second[at + row]):
                lines_in_front = int(draw) % (lines + 1)
                if lines_in_front > ended:
                    cuts.append(int(chars_after - chars_before))
                elif not lines_in_front:
                    cuts.append(0)
                else:
                    chunk = int(np.searchsorted(sums[begin : end + 1, 0], lines_before + lines_in_front)) + begin - 1
                    inside = own[edges[chunk] : edges[chunk + 1]]
                    last = np.flatnonzero(inside == _NEWLINE)[lines_before + lines_in_front - sums[chunk, 0] - 1]
                    cuts.append(int(sums[chunk, 1] - chars_before + _characters(inside[: last + 1]).sum()))
            found.append((int(lines), min(cuts), max(cuts)))
    return found


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = line_cuts(texts, first.to_numpy(), second.to_numpy(), _chunk_counts())
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "begin", "end"])


def _draw(digest: Column, number: int) -> Column:
    """The ``number``-th group of eight hexadecimal digits."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``rate`` percent of the documents so that a model learns to fill in their middle.

    The draws depend on ``seed`` and ``doc_id`` alone, so a repeated run, a
    repeated row and a lost executor give the same text.  ``suffix_first``
    percent of the rearranged texts begin with the suffix.  A NULL text counts as
    empty.  Empty texts, and texts that hold one of the ``MARKERS``, stay as they
    are.  A text of any length is one value; lines may be of any length too.

    Returns one row per document: ``doc`` (all its columns), ``n`` (lines),
    ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars``
    (NULL for plain) and ``output``.
    """
    text, cuts = F.coalesce("doc.text", F.lit("")), F.arrow_udf(_cuts, "struct<n: long, begin: long, end: long>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc.doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct("*").alias("doc")).withColumn("digest", digest)
    rows = rows.withColumn("at", cuts(text, _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)))
    taken = text == ""
    for marker in MARKERS:
        taken = taken | F.contains(text, F.lit(marker))
    plain = taken | (_draw(F.col("digest"), 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    begin, end = F.col("at.begin").cast("int"), F.col("at.end").cast("int")
    before, middle, after = (F.lit(marker) for marker in (MARKERS[0], MARKERS[2], MARKERS[1]))
    prefix = F.concat(before, F.substring(text, F.lit(1), begin))
    suffix = F.concat(after, F.substring(text, end + 1, F.length(text)))
    centre = F.concat(middle, F.substring(text, begin + 1, end - begin))
    rows = rows.withColumn("form", form)
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", F.concat(prefix, suffix, centre)).otherwise(F.concat(suffix, prefix, centre))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc", F.col("at.n").alias("n"), "form", F.when(moved, F.col("at.begin")).alias("prefix_chars"),
        F.when(moved, F.col("at.end") - F.col("at.begin")).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(MARKERS), -1)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)
