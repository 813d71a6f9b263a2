"""Pack tokenised documents into training sequences of a fixed length.

Bins are filled by minimum bin slack: with the longest remaining piece in the
bin, a subset-sum over the available lengths, kept as the bits of one integer,
finds the fullest feasible combination, which is then taken away.  Only the
number of pieces per length matters for that, a table of at most ``capacity``
rows, so the plan costs the same for any number of documents.  Spark counts the
lengths, numbers the pieces of each length, and looks their places up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from envcast.llm.storage import saved
from envcast.llm.words import NOT_SPACE, Words, words

#: Words whose tokens a worker process remembers before it starts afresh.
CACHED_WORDS = 500_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


#: Marks that end a word after a letter; they are tokens of their own.
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".,;:!?")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _without_closing(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and each text's first word, with marks that follow a word's last letter as words of their own."""
    tail, open_ = part.ends.copy(), np.arange(len(part.ends))
    while len(open_ := open_[(tail[open_] > part.starts[open_]) & _CLOSING[part.data[tail[open_] - 1]]]):
        tail[open_] -= 1
    split = (tail < part.ends) & (tail > part.starts) & _LETTER[part.data[tail - 1]]
    count = 1 + split
    at = np.cumsum(count) - count
    starts, ends = np.repeat(part.starts, count), np.repeat(part.ends, count)
    starts[at[split] + 1] = ends[at[split]] = tail[split]
    return starts, ends, np.append(at, count.sum())[part.first]


class WordTokens:
    """Token ids of words, each distinct word tokenised once.

    Words that differ only in the case of A-Z are one word if the tokenizer
    folds case, unless a text of the batch spells a special token, in any case.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.folds = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Known words by sorted hash, with the place and number of their ids in ``flat``."""
        self.hashes, self.flat = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, spelled: list[str]) -> None:
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.flat) + np.cumsum(sizes) - sizes)
        self.sizes, self.hashes = np.insert(self.sizes, at, sizes), np.insert(self.hashes, at, hashes)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(coded), "<u4", sizes.sum())])

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        fold = self.folds and not any(pc.any(pc.match_substring(texts, token, ignore_case=True)).as_py() for token in self.special)
        for part in words(texts, NOT_SPACE, fold=fold):
            starts, ends, texts_at = _without_closing(part)
            distinct, first, which = np.unique(part.rolling(starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > CACHED_WORDS:
                self._forget()
            new = ~np.isin(distinct, self.hashes, assume_unique=True)
            data = part.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.hashes, distinct)[which]
            counts = self.sizes[at]
            stops = np.concatenate([[0], np.cumsum(counts)])
            ids = self.flat[np.arange(stops[-1]) + np.repeat(self.begins[at] - stops[:-1], counts)]
            for begin, end in zip(stops[texts_at[:-1]], stops[texts_at[1:]]):
                yield ids[begin:end]


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """One memory of words for all tasks of a worker process."""
    return WordTokens(definition)


def _cut(definition, capacity: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, part = _word_tokens(definition.value), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens(batch["text"])):
                ids = np.append(ids, np.array(separator, "<u4"))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own), part, int(seen[len(own)])))
                    seen[len(own)] += 1
            columns = list(zip(*rows)) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"])

    return run


def fullest_combination(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, each used at most as often as it is available, whose sum comes closest to ``room``.

    Bit ``s`` of ``reach`` says that some combination sums to ``s``.  The
    states before each addition are kept to read the combination back.
    """
    reach, full, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, copies = min(int(counts[length]), room // length), 1
        while left > 0:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= (reach << (length * copies)) & full
            left -= copies
            copies *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, []
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            used += [length] * copies
    return used


def minimum_slack_bins(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths with the number of bins that each of them fills.

    ``counts[n]`` pieces have length ``n``.  A combination is repeated for as
    long as its lengths last.
    """
    counts, bins = counts.copy(), []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            own = [longest, *fullest_combination(counts, capacity - longest)]
            counts[longest] += 1
            lengths, uses = np.unique(own, return_counts=True)
            times = int((counts[lengths] // uses).min())
            counts[lengths] -= uses * times
            bins.append((own, times))
    return bins


def _placed(bins: list[tuple[list[int], int]], capacity: int):
    """Arrow UDF from a piece's length and number among its length to its sequence and offset."""
    slots, first_bin, used = [], 0, np.zeros(capacity + 1, np.int64)
    for own, times in bins:
        offset = 0
        for length in sorted(set(own), reverse=True):
            uses = own.count(length)
            slots.append((length, int(used[length]), uses, first_bin, offset))
            used[length] += uses * times
            offset += uses * length
        first_bin += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        wide = np.int64(1) << np.int64(50)
        at = np.searchsorted(table[:, 0] * wide + table[:, 1], length * wide + number, "right") - 1
        _, begin, uses, first, offset = table[at].T
        return pa.StructArray.from_arrays([pa.array(first + (number - begin) // uses), pa.array(offset + (number - begin) % uses * length)], ["sequence_id", "offset"])

    return place


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Place all documents in as few sequences of at most ``capacity`` tokens as the method finds.

    ``tokenizer`` is the path of a ``tokenizers`` definition whose tokens span
    neither white space nor the change from a letter to closing punctuation.  A document is its token ids and then ``separator``; a
    NULL, empty or blank text is the separator alone.  Only documents longer
    than a sequence are cut, into full pieces and a last one.  ``docs`` needs
    ``doc_id`` and ``text``; repeated rows are packed as often as they occur.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (check sum of its
    little-endian 32-bit ids), ``sequence_id`` and ``offset`` in the sequence.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = saved(texts.mapInArrow(_cut(definition, capacity, separator), _PIECES), "token-pieces")

    # Number the pieces of each length through all partitions: the partitions' counts, summed up in order.
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    per_part = saved(per_part.select("length", "part", "n", F.coalesce(before, F.lit(0)).alias("before")), "token-piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    place = _placed(minimum_slack_bins(counts, capacity), capacity)
    numbered = pieces.join(per_part, ["length", "part"]).withColumn("at", place("length", F.col("number") + F.col("before")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
