"""SentencePiece ids of whole collections through a table of distinct chunks.

A chunk is a word with the white space before it.  Where no piece of the model
spans the border between two chunks, a text's ids are its chunks' ids in a row.
Spark counts the chunks of all texts and segments each of the commoner ones
once; their table is small enough for every worker.  Ids are then joined back by
position, and chunks outside the table are segmented where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.storage import saved
from envcast.llm.words import RollingHash, pieces, text_bytes

#: Chunks in the table at most, and bytes of a chunk there; all others are segmented in place.
TABLE_CHUNKS, CHUNK_BYTES = 400_000, 64
#: The mark that stands for a space in pieces.
SPACE = "▁"

_CODED = "struct<ids: array<int>, text: string>"


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def check_borders(model: bytes) -> None:
    """Refuse a model with a piece that spans the border between a word and the white space after it."""
    processor = _processor(model)
    for number in range(processor.vocab_size()):
        if SPACE in processor.id_to_piece(number).lstrip(SPACE):
            raise ValueError(f"piece {processor.id_to_piece(number)!r} crosses a word's end; its texts cannot be segmented by word")


class Chunks:
    """Ids and decoded bytes of chunks, in flat arrays."""

    def __init__(self, hashes: np.ndarray, ids: list, texts: list[bytes]):
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.ids, self.id_ends = _flat([np.asarray(ids[i], np.int32) for i in order], np.int32)
        self.data, self.data_ends = _flat([np.frombuffer(texts[i], np.uint8) for i in order], np.uint8)


def _flat(parts: list[np.ndarray], kind) -> tuple[np.ndarray, np.ndarray]:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return np.concatenate([np.zeros(0, kind), *parts]), ends


def _joined(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts ``which`` of ``flat`` in a row, and where each begins and the last one ends."""
    sizes = ends[which + 1] - ends[which]
    stops = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.arange(stops[-1]) + np.repeat(ends[which] - stops[:-1], sizes)], stops


def segment(processor, chunks: list[str]) -> tuple[list[list[int]], list[bytes]]:
    """Ids of chunks, each of which begins with a space, and the chunks as their ids read."""
    # The library puts a space before a text, so a chunk is given without its first one; a lone space would be no text at all.
    ids = processor.encode([c[1:] for c in chunks], num_threads=1)
    lone = [i for i, c in enumerate(chunks) if c == " "]
    for i in lone:
        ids[i] = processor.encode("a ")[len(processor.encode("a")) :]
    texts = [b" " + t.encode() for t in processor.decode(ids, num_threads=1)] if ids else []
    for i in lone:
        texts[i] = b" "
    return ids, texts


class PieceTokens:
    """Ids and decoded text of whole texts from a table of chunks."""

    def __init__(self, model: bytes, table: Chunks):
        self.processor, self.table = _processor(model), table

    def __call__(self, texts: pa.Array) -> Iterator[tuple[list[np.ndarray], list[str]]]:
        """For each run of texts, their ids and what the ids decode to.  A text that is not empty begins with an added space."""
        data, bounds = text_bytes(texts)
        for at, to in pieces(bounds):
            own, edge = data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
            space = np.concatenate([[False], own == 0x20])
            begins = space[1:] & ~space[:-1]
            begins[edge[:-1][edge[:-1] < edge[1:]]] = True
            starts = np.flatnonzero(begins)
            hashes = RollingHash(own)(starts, np.append(starts[1:], len(own)))
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            ids, id_stops, decoded, text_stops = self._look_up(own, starts, distinct, first, which)
            chunk_of = np.searchsorted(starts, edge)
            id_edge, text_edge = id_stops[chunk_of], text_stops[chunk_of]
            same = len(decoded) == len(own) and bool((decoded == own).all())
            out_ids, out_texts = [], []
            for row in range(to - at):
                got = decoded[text_edge[row] : text_edge[row + 1]].tobytes()
                if same or got == own[edge[row] : edge[row + 1]].tobytes():
                    out_ids.append(ids[id_edge[row] : id_edge[row + 1]])
                    out_texts.append(got[1:].decode())
                else:  # two chunks with one hash, or characters that the model changes: ask for the whole text
                    whole = self.processor.encode(own[edge[row] + 1 : edge[row + 1]].tobytes().decode())
                    out_ids.append(np.array(whole, np.int32))
                    out_texts.append(self.processor.decode(whole))
            yield out_ids, out_texts

    def _look_up(self, own, starts, distinct, first, which):
        table, ends = self.table, np.append(starts[1:], len(own))
        place = np.searchsorted(table.hashes, distinct)
        place[place == len(table.hashes)] = 0
        known = table.hashes[place] == distinct if len(table.hashes) else np.zeros(len(distinct), bool)
        new, content = np.flatnonzero(~known), own.tobytes()
        rest = Chunks(np.arange(len(new)), *segment(self.processor, [content[starts[i] : ends[i]].decode() for i in first[new]]))
        # One numbering for both tables: places in the first, then those of the rest.
        place[new] = len(table.hashes) + np.arange(len(new))
        ids = np.concatenate([table.ids, rest.ids]), np.concatenate([table.id_ends, table.id_ends[-1] + rest.id_ends[1:]])
        data = np.concatenate([table.data, rest.data]), np.concatenate([table.data_ends, table.data_ends[-1] + rest.data_ends[1:]])
        return *_joined(*ids, place[which]), *_joined(*data, place[which])


def marked(text: Column) -> Column:
    """The text as the model sees it: with a space in front, and marks for spaces as spaces; empty stays empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text == "", text).otherwise(F.concat(F.lit(" "), F.replace(text, F.lit(SPACE), F.lit(" "))))


def chunk_table(docs: DataFrame, model: bytes, most: int = TABLE_CHUNKS) -> DataFrame:
    """The commonest chunks of all texts with their ids, each segmented once.

    Chunks are counted over all texts.  The table takes those that occur at least
    2^k times, for the least k that keeps it within ``most`` rows.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    counts = docs.select(F.explode(F.regexp_extract_all(marked(F.col("text")), F.lit(" +[^ ]*"), F.lit(0))).alias("chunk"))
    counts = counts.groupBy("chunk").agg(F.count("*").alias("n")).filter((F.col("n") > 1) & (F.octet_length("chunk") <= CHUNK_BYTES))
    counts = saved(counts.withColumn("power", F.floor(F.log2("n")).cast("int")), "piece-chunk-counts")
    room, least = most, 64
    for row in counts.groupBy("power").agg(F.count("*").alias("n")).orderBy(F.desc("power")).collect():  # at most 63 rows
        room -= row["n"]
        if room < 0:
            break
        least = row["power"]

    @F.arrow_udf(_CODED)
    def coded(chunks: pa.Array) -> pa.Array:
        ids, texts = segment(_processor(broadcast.value), chunks.to_pylist())
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array([t.decode() for t in texts], pa.string())], ["ids", "text"])

    return saved(counts.filter(F.col("power") >= least).select("chunk", coded("chunk").alias("coded")).select("chunk", "coded.*"), "piece-chunks")


def piece_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """SentencePiece ids of every whole text, and the text that they decode to.

    ``model_path`` names a model whose pieces do not span a word's end; another
    one is refused.  NULL and empty texts have no ids.  Results equal those of the
    library on the whole text: what the ids decode to is compared with the text,
    and a text that differs is segmented whole.  Texts and words may be of any length.

    Returns one row per document: ``doc`` (all its columns), ``ids`` and ``decoded``.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_borders(model)
    table = chunk_table(docs, model).toArrow()  # at most TABLE_CHUNKS short rows
    data, bounds = text_bytes(table["chunk"])
    chunks = Chunks(RollingHash(data)(bounds[:-1], bounds[1:]), table["ids"].to_pylist(), [t.encode() for t in table["text"].to_pylist()])
    shared = docs.sparkSession.sparkContext.broadcast((model, chunks))
    memory: list[PieceTokens] = []

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        if not memory:
            memory.append(PieceTokens(*shared.value))
        ids, decoded = [], []
        for own_ids, own_texts in memory[0](texts):
            flat, ends = _flat(own_ids, np.int32)
            ids.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
            decoded.append(pa.array(own_texts, pa.string()))
        kinds = [pa.list_(pa.int32()), pa.string()]
        columns = [pa.concat_arrays(parts) if parts else pa.array([], kind) for parts, kind in zip((ids, decoded), kinds)]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    rows = docs.select(F.struct("*").alias("doc")).withColumn("coded", encode(marked(F.col("doc.text"))))
    return rows.select("doc", "coded.ids", "coded.decoded")
