"""Similarity join of documents on the Jaccard coefficient of their word n-grams.

The documents' n-gram incidence matrix is multiplied with its transpose,
without the parts of the product that cannot hold a link:

1. The n-gram universe is cut into column blocks.  Two sets that reach the
   threshold differ in at most ``H`` n-grams, a bound that follows from their
   sizes alone, so with more than ``H`` blocks they agree on a whole block.
   Only documents that agree on a block of their size class can link, and only
   those whose blocks mostly occur elsewhere too.
2. Documents connected by such agreements form families.  Within a family the
   sparse product accumulates overlap counts, column block by column block,
   for pairs whose sizes allow a link; a large family is multiplied in tiles of
   documents of similar size.
3. A tile returns link counts and what is connected instead of its pairs, and
   these parts are joined to connected components.

Every step is exact: no pair is sampled away and no family is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envcast.llm.components import connected_components, linked_groups, local_components
from envcast.llm.storage import saved, small_side
from envcast.llm.words import NOT_SPACE, grams, mixed, words

#: Documents and n-grams on each side of one tile of the product, and n-gram columns multiplied at once.
TILE, TILE_GRAMS, COLUMNS = 2048, 1 << 21, 4096

#: Marks packed into one chunk, and n-grams whose marks one task compares.
CHUNK_MARKS, PART_GRAMS = 1 << 20, 1 << 21

#: Marks and set keys are exchanged as numbers of this many bytes.
PACKED_BYTES = 6


@dataclass(frozen=True)
class Level:
    """Blocks for one class of set sizes; ``spare`` blocks may be empty on both sides."""

    blocks: int
    spare: int


def _class_edges(threshold: Fraction) -> float:
    return float(1 / threshold) ** 2


def _size_class(size: int, threshold: Fraction) -> int:
    ratio = _class_edges(threshold)
    level = int(np.log(size) / np.log(ratio))
    while ratio ** (level + 1) <= size:
        level += 1
    while ratio**level > size:
        level -= 1
    return level


@cache
def _level(number: int, threshold: Fraction) -> Level | None:
    """None where the sizes leave no room for a difference: only equal sets link."""
    top = int(_class_edges(threshold) ** (number + 1)) + 1
    differ = int(2 * top * (1 - threshold) / (1 + threshold))
    if not differ:
        return None
    low = max(1.0, float(threshold) * _class_edges(threshold) ** number)
    spare = 1
    while True:
        blocks = differ + 1 + spare
        empty = blocks * np.exp(-low / blocks)
        if spare >= empty + 3 * empty**0.5 or spare > differ + 3:
            return Level(blocks, spare)
        spare += 1


@cache
def _levels_of(size: int, threshold: Fraction) -> tuple[tuple[int, Level], ...]:
    """The size class, and the next one where a larger partner may lie in it."""
    own = _size_class(size, threshold)
    above = size >= float(threshold) * _class_edges(threshold) ** (own + 1) - 1e-6
    return tuple((n, level) for n in (own, own + 1)[: 1 + above] if (level := _level(n, threshold)))


def block_marks(found: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, list[int]]:
    """One hash per column block of a sorted n-gram set, equal where blocks are equal.

    Also returns how many marks a partner at the threshold has in common with
    this set at least, for marks with an even and an odd last bit, which tells
    neighbouring size classes apart; -1 where the set has none of them.
    """
    out, least = [np.zeros(0, np.uint64)], [-1, -1]
    total = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(mixed(found ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    for number, level in _levels_of(len(found), threshold) if len(found) else ():
        edges = np.arange(1, level.blocks, dtype=np.uint64) * np.uint64((1 << 64) // level.blocks)
        at = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
        marks = mixed((total[at[1:]] - total[at[:-1]]) ^ mixed(np.arange(level.blocks, dtype=np.uint64) + np.uint64(number << 32)))
        full = at[1:] > at[:-1]
        marks = marks if len(full) - full.sum() > level.spare else marks[full]
        # A partner may leave its empty blocks out, so only full ones are sure to be marked on both sides.
        least[number % 2] = max(1, int(full.sum()) - (level.blocks - 1 - level.spare))
        out.append(marks & ~np.uint64(1) | np.uint64(number % 2))
    return np.concatenate(out), least


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for part in words(texts, NOT_SPACE):
        every = grams(part.hashes, size) if len(part.hashes) >= size else np.zeros(0, np.uint64)
        for begin, end in zip(part.first[:-1], part.first[1:]):
            own = every[begin : end - size + 1] if end - begin >= size else grams(part.hashes[begin:end], size)
            yield np.unique(own)


def _set_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set."""
    key = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    check = np.array([np.bitwise_xor.reduce(mixed(s ^ np.uint64(0xD6E8FEB86659FD93)), initial=np.uint64(len(s))) for s in sets], np.uint64)
    return mixed(key).view(np.int64), check.view(np.int64)


def _set_rows(size: int, threshold: Fraction):
    """Size and hashes of each text's set, and the marks that a partner shares at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            keys, checks = _set_keys(sets)
            least = np.array([block_marks(s, threshold)[1] for s in sets], np.int64).reshape(-1, 2)
            columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys), pa.array(checks), pa.array(least[:, 0]), pa.array(least[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "check", "even", "odd"])

    return run


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2**48 as byte planes, which compress well where neighbours share leading bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED_BYTES].T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    found = []
    for data in column:
        planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(PACKED_BYTES, -1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :PACKED_BYTES] = planes.T
        found.append(wide.view("<u8").ravel())
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _node(key):
    """The part of a set's key that stands for it among marks; the last bit is free for a flag."""
    return key.bitwiseAND(F.lit((1 << 8 * PACKED_BYTES) - 2))


def _packed_rows(keys: np.ndarray, marks: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Marks of a chunk of sets, dealt to parts by mark.

    If several sets of the chunk have a mark, one of them stands for all in the
    mark's part, with its flag set.  The others are already known to share it
    and are dealt by set, so a frequent mark costs its part one entry a chunk.
    """
    keys, new = np.unique(keys & np.uint64((1 << 8 * PACKED_BYTES) - 2), return_index=True)
    owner = np.repeat(keys, [len(marks[i]) for i in new])
    mark = np.concatenate([np.zeros(0, np.uint64), *(marks[i] for i in new)]) & np.uint64((1 << 8 * PACKED_BYTES) - 1)
    order = np.argsort(mark, kind="stable")
    mark, owner = mark[order], owner[order]
    follows = np.concatenate([[False], mark[1:] == mark[:-1]])[: len(mark)]
    leads = np.concatenate([follows[1:], [False]])[: len(mark)] & ~follows
    for known, own in ((False, ~follows), (True, follows)):
        m, k = mark[own], (owner | leads.astype(np.uint64))[own]
        part = ((k if known else m) >> np.uint64(1)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        m, k = m[order], k[order]
        present, starts = np.unique(part[order], return_index=True)
        edges = [*starts, len(m)]
        rows = [(_planes(m[i:j]), _planes(k[i:j])) for i, j in zip(edges[:-1], edges[1:])] if len(m) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(present.astype(np.int64)), pa.array([known] * len(rows), pa.bool_()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))],
            ["part", "known", "marks", "nodes"],
        )


def _block_rows(size: int, threshold: Fraction, parts: int):
    """Packed block marks of the distinct sets of each chunk of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, marks, n = [], [], 0
            for found in shingle_sets(batch["text"], size):
                if len(found):
                    sets.append(found.sum(dtype=np.uint64))
                    marks.append(block_marks(found, threshold)[0])
                    n += len(marks[-1])
                if n >= CHUNK_MARKS:
                    yield from _packed_rows(mixed(np.array(sets, np.uint64)), marks, parts)
                    sets, marks, n = [], [], 0
            yield from _packed_rows(mixed(np.array(sets, np.uint64)), marks, parts)

    return run


def _shared_marks(part: pa.Table) -> pa.Table:
    """Rows ``(node, mark)`` of the marks in one part that several sets have."""
    known = part.filter(part["known"])
    single = part.filter(pa.compute.invert(part["known"]))
    mark, node = _unpacked(single["marks"]), _unpacked(single["nodes"])
    order = np.lexsort((node, mark))
    mark, node = mark[order], node[order]
    flagged, node = (node & np.uint64(1)).astype(bool), node & ~np.uint64(1)
    if len(mark):
        starts = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]]))
        sizes = np.diff([*starts, len(mark)])
        several = np.minimum.reduceat(node, starts) != np.maximum.reduceat(node, starts)
        several |= np.logical_or.reduceat(flagged, starts)
        keep = np.repeat(several, sizes)
        keep[1:] &= (mark[1:] != mark[:-1]) | (node[1:] != node[:-1])
        mark, node = mark[keep], node[keep]
    node, mark = np.concatenate([node, _unpacked(known["nodes"])]), np.concatenate([mark, _unpacked(known["marks"])])
    return pa.table({"node": node.view(np.int64), "mark": mark.view(np.int64)})


def _agreeing(docs: DataFrame, sets: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Edges between sets that agree on a block, without sets that share too few blocks with all others to link.

    Each mark is exchanged once, cut to 48 bits; marks that agree by chance add
    work, but no link.
    """
    parts = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PART_GRAMS + 1
    packed = docs.filter("doc_id IS NOT NULL").select("text").mapInArrow(_block_rows(size, threshold, parts), "part long, known boolean, marks binary, nodes binary")
    shared = saved(packed.groupBy("part").applyInArrow(_shared_marks, "node long, mark long"), "shared-blocks")
    counts = shared.groupBy("node").agg(F.sum(F.when(F.col("mark") % 2 == 0, 1).otherwise(0)).alias("n_even"), F.sum(F.when(F.col("mark") % 2 != 0, 1).otherwise(0)).alias("n_odd"))
    least = sets.filter("even >= 0 OR odd >= 0").groupBy(_node(F.col("key")).alias("node")).agg(F.min("even").alias("even"), F.min("odd").alias("odd"))
    able = counts.join(least, "node").filter("(even >= 0 AND n_even >= even) OR (odd >= 0 AND n_odd >= odd)").select("node")
    left = saved(shared.join(able, "node"), "linkable-blocks")
    return left.join(left.groupBy("mark").agg(F.min("node").alias("leader")), "mark").filter("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))


def overlap_links(left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Which pairs of sets reach the threshold, as a boolean matrix.

    Overlaps accumulate over blocks of the columns that both sides have.
    Row ranges whose sizes rule out every link are not multiplied.
    """
    a, b = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    linked = np.zeros((len(left), len(right)), bool)
    order_a, order_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    step = 128
    for i in range(0, len(left), step):
        rows = order_a[i : i + step]
        low, high = a[rows[0]] * float(threshold) - 1, a[rows[-1]] / float(threshold) + 1
        cols = order_b[np.searchsorted(b[order_b], low) : np.searchsorted(b[order_b], high, "right")]
        if not len(cols):
            continue
        x, y = np.concatenate([left[k] for k in rows]), np.concatenate([right[k] for k in cols])
        shared = np.intersect1d(x, y)
        overlap = np.zeros((len(rows), len(cols)), np.float32)
        of_x, of_y = np.repeat(np.arange(len(rows)), a[rows]), np.repeat(np.arange(len(cols)), b[cols])
        at_x, at_y = np.searchsorted(shared, x), np.searchsorted(shared, y)
        keep_x, keep_y = at_x < len(shared), at_y < len(shared)
        keep_x[keep_x] = shared[at_x[keep_x]] == x[keep_x]
        keep_y[keep_y] = shared[at_y[keep_y]] == y[keep_y]
        of_x, at_x, of_y, at_y = of_x[keep_x], at_x[keep_x], of_y[keep_y], at_y[keep_y]
        for c in range(0, len(shared), COLUMNS):
            width = min(COLUMNS, len(shared) - c)
            p, q = np.zeros((len(rows), width), np.float32), np.zeros((len(cols), width), np.float32)
            in_x, in_y = (at_x >= c) & (at_x < c + width), (at_y >= c) & (at_y < c + width)
            p[of_x[in_x], at_x[in_x] - c] = 1
            q[of_y[in_y], at_y[in_y] - c] = 1
            overlap += p @ q.T
        common = np.rint(overlap).astype(np.int64)
        union = a[rows][:, None] + b[cols][None, :] - common
        linked[np.ix_(rows, cols)] = common * threshold.denominator >= union * threshold.numerator
    return linked


def _tile_links(size: int, threshold: Fraction):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in tile.groupby("family", sort=False):
            own = own.drop_duplicates(["doc_id", "key", "text"])
            sets = list(shingle_sets(pa.array(own["text"], pa.large_string()), size))
            same = _set_keys(sets)[0] == own["key"].to_numpy()
            own, sets = own[same], [s for s, ok in zip(sets, same) if ok]
            ids, copies = own["doc_id"].to_numpy(), own["copies"].to_numpy()
            rows, cols = own["in_rows"].to_numpy(), own["in_cols"].to_numpy()
            linked = overlap_links([s for s, r in zip(sets, rows) if r], [s for s, c in zip(sets, cols) if c], threshold)
            linked &= ids[rows][:, None] != ids[cols][None, :]
            out.append(pd.DataFrame({"a": ids[rows], "b": ids[rows], "links": linked @ copies[cols]}))
            if not (rows & cols).any():
                out.append(pd.DataFrame({"a": ids[cols], "b": ids[cols], "links": linked.T @ copies[rows]}))
            nodes, (r, c) = np.concatenate([ids[rows], ids[cols]]), np.nonzero(linked)
            out.append(pd.DataFrame({"a": nodes, "b": nodes[local_components(len(nodes), r, c + rows.sum())], "links": 0}))
        return pd.concat(out).astype("int64")

    return run


def _tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Where each member of a family is multiplied: tile ``tile, i, j``, as a row or a column of it or both.

    Small families share tiles.  A large one is cut into parts by size class
    and number; two parts meet in a tile only if their sizes allow links.
    """
    # Sets that link are in the same class of sizes or in neighbouring ones.
    members = members.withColumn("class", F.floor(F.log("grams") / float(np.log(1.001 / float(threshold)))))
    needed = F.ceil(F.greatest(F.count("*") / TILE, F.sum("grams") / TILE_GRAMS)).alias("parts")
    whole = members.groupBy("family").agg(needed)
    shared = 4 * (members.agg(needed).first()[0] or 0) + 1
    small = members.join(whole.filter("parts = 1"), "family").select(
        "doc_id", "key", "copies", "family", F.pmod(F.xxhash64("family"), F.lit(shared)).alias("tile"),
        F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(True).alias("in_rows"), F.lit(True).alias("in_cols"),
    )
    classes = members.join(whole.filter("parts > 1").select("family"), "family").groupBy("family", "class").agg(needed)
    # Parts are numbered through a family, so a class starts where smaller ones end.
    first = F.sum("parts").over(Window.partitionBy("family").orderBy("class")) - F.col("parts")
    classes = classes.select("family", "class", "parts", first.alias("first"))
    near = classes.select("family", F.explode(F.array(*(F.col("class") + d for d in (-1, 0, 1)))).alias("class"), F.col("first").alias("from"), (F.col("first") + F.col("parts") - 1).alias("to"))
    near = near.groupBy("family", "class").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    large = members.join(classes.join(near, ["family", "class"]), ["family", "class"]).withColumn("part", F.col("first") + F.pmod(F.xxhash64("doc_id"), "parts"))
    large = large.withColumn("other", F.explode(F.sequence("from", "to"))).select(
        "doc_id", "key", "copies", "family", F.col("family").alias("tile"), F.least("part", "other").cast("int").alias("i"), F.greatest("part", "other").cast("int").alias("j"),
        (F.col("part") <= F.col("other")).alias("in_rows"), (F.col("part") >= F.col("other")).alias("in_cols"),
    )
    return small.union(large)


def jaccard_groups(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents whose sets of word n-grams reach a Jaccard coefficient.

    Words are runs of anything but ASCII white space, A-Z folded to a-z.  A
    text with fewer than ``size`` words is one n-gram of all its words; a NULL,
    empty or blank text has an empty set and links with nothing.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``n_links``
    (other documents linked directly, copies included) and ``component_id``,
    the smallest ``doc_id`` reachable by links, itself included.  Rows with a
    NULL ``doc_id`` come back with no component.
    """
    threshold = Fraction(threshold)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    marked = saved(docs.mapInArrow(_set_rows(size, threshold), "doc_id long, n_shingles long, key long, check long, even long, odd long"), "shingle-sets")
    groups = saved(
        marked.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key", "check").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("grams")),
        "shingle-groups",
    )

    families = connected_components(_agreeing(docs, marked, size, threshold), "shingle-families")
    members = groups.join(families, _node(groups["key"]) == families["node"])
    members = saved(members.select("doc_id", "key", "copies", "grams", F.col("component").alias("family")), "shingle-members")
    found = saved(
        docs.filter("doc_id IS NOT NULL").join(small_side(saved(_tiles(members, threshold), "shingle-tiles")), "doc_id")
        .groupBy("tile", "i", "j").applyInPandas(_tile_links(size, threshold), "a long, b long, links long"),
        "shingle-links",
    )

    answer = linked_groups(groups, found, "doc_id", "shingle-components").drop("doc_id", "copies", "grams")
    rows = marked.select("doc_id", "n_shingles", "key", "check")
    linked = F.col("n_shingles") > 0
    return rows.join(answer, ["key", "check"], "left").select(
        "doc_id", "n_shingles",
        F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with its columns unchanged.

    Of rows that repeat a ``doc_id`` one stays; rows with a NULL ``doc_id`` all stay.
    """
    groups = saved(jaccard_groups(docs, size, threshold).filter("doc_id IS NOT NULL"), "near-copies")
    extra = small_side(saved(groups.filter("component_id != doc_id").select("doc_id").distinct(), "near-copies-removed"))
    repeated = small_side(saved(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids"))
    kept = docs.join(extra, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once).select(docs.columns)
