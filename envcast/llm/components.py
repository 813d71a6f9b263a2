"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcast.llm.storage import saved

#: A node with more than this fraction (one in ...) of all edges is treated as a hub.
HUBS = 1000


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has two ``long`` columns, ``a`` and ``b``; order, repeats and
    self-loops do not matter and NULL ends are ignored.  Returns ``node`` and
    ``component`` for every node that has an edge to another node; an empty
    edge table gives an empty result.

    Alternates the large-star and small-star steps: each replaces edges by
    edges to the smallest neighbour until only stars remain, which takes a
    number of steps that grows with the logarithm of the longest path.  The
    edges of a hub with very many neighbours stay spread over all tasks.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = saved(edges.filter("a != b").select(high.alias("a"), low.alias("b")).distinct(), name)
    before = _content(stars)
    while True:
        both = _beside_least(stars.union(stars.select("b", "a")), before[0])
        stars = both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # Each neighbour moves to the smallest one, which itself stands for the edge of the node.
        moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        stars = saved(_beside_least(stars, before[0]).select(moved.alias("a"), F.col("m").alias("b")).distinct(), name)
        now = _content(stars)
        if now == before:
            return stars.union(stars.select("b", "b").distinct()).toDF("node", "component")
        before = now


def _content(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _beside_least(edges: DataFrame, count: int) -> DataFrame:
    """Each edge with ``m``, the smallest neighbour ``b`` of its node ``a``.

    A node with more than one in ``HUBS`` of ``count`` edges is a hub.  There are
    at most ``2 * HUBS`` of them, so their minima are broadcast to the edges
    where these stand; only the edges of other nodes are shuffled by node.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("degree"))
    hub = F.col("degree") > count // HUBS
    hubs = F.broadcast(least.filter(hub).select("a", "m"))
    others = edges.join(hubs, "a", "left_anti").join(least.filter(~hub).select("a", "m"), "a")
    return edges.join(hubs, "a").unionByName(others)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable node of each of ``n`` nodes under the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_groups(groups: DataFrame, found: DataFrame, node: str, name: str) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to groups of ``copies`` equal items.

    ``found`` holds what tasks report: rows ``(a, a, links)`` with links of
    node ``a``, and rows ``(a, b, 0)`` for nodes that links connect.
    """
    links = found.filter("a = b").groupBy("a").agg(F.sum("links").alias("links"))
    reach = connected_components(found.filter("a != b").select("a", "b"), name)
    joined = groups.join(links, groups[node] == links["a"], "left").join(reach, groups[node] == reach["node"], "left")
    return joined.select(
        *groups.columns, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", node).alias("component_id")
    )
