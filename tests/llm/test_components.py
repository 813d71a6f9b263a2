"""Connected components against a plain search."""

import random

from envcast.llm.components import connected_components


def _smallest_reachable(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [start] if start not in found else []
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


def test_hubs_paths_and_scattered_edges(spark):
    draw = random.Random(5)
    hubs = [(50_000, n) for n in range(1000, 3000)] + [(n, 7) for n in range(2990, 4500)]
    path = [(10_000 + n, 10_001 + n) for n in range(60)]
    scattered = [(draw.randrange(20_000, 23_000), draw.randrange(20_000, 23_000)) for _ in range(1200)]
    edges = hubs + path + scattered + path[:9] + [(3, 3), (None, 4), (5, None)]
    draw.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "components").collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["component"] for row in found} == _smallest_reachable(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long"), "components").count() == 0
