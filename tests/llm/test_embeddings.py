import numpy as np

from envcast.llm import embeddings
from envcast.llm.embeddings import likely_pairs, near_duplicates, rotation


def made_up_vectors(n, seed=0):
    """Random directions, a third of them moved a little from another one, some equal or scaled."""
    r = np.random.default_rng(seed)
    x = r.standard_normal((n, 64))
    near = r.random(n) < 0.3
    x[near] = x[r.integers(0, n, near.sum())] + r.standard_normal((near.sum(), 64)) * r.choice([0, 0.1, 0.3, 0.45], (near.sum(), 1))
    return x.astype(np.float32)


def brute_force(x, threshold=0.9):
    u = x.astype(np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    linked = (u @ u.T >= threshold) & ~np.eye(len(u), dtype=bool)
    label = np.arange(len(u))
    while True:
        new = np.where(linked, label[None, :], len(u)).min(1)
        new = np.minimum(new, label)
        if (new == label).all():
            return linked.sum(1), label
        label = new


def test_one_bucket_is_exact(spark):
    x = made_up_vectors(700)
    odd = [(900, None), (901, []), (902, [0.0] * 64), (903, [float("nan")] * 64), (904, [None, 1.0]), (905, [float("inf")] + [1.0] * 63), (906, [1.0, 0.0])]
    rows = [(i, v.tolist(), "k") for i, v in enumerate(x)] + [(i, v, "k") for i, v in odd]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, keys string")).collect()}
    links, label = brute_force(x)
    assert got == {i: (n, c, i == c) for i, (n, c) in enumerate(zip(links.tolist(), label.tolist()))} | {i: (0, i, True) for i, _ in odd}


def test_many_buckets_and_tiles_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET", 40)
    monkeypatch.setattr(embeddings, "TILE", 50)
    x = made_up_vectors(2500, 1)
    got = near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")).toPandas().sort_values("vec_id")
    links, _ = brute_force(x)
    assert (got["n_links"].to_numpy() <= links).all() and got["n_links"].sum() >= 0.998 * links.sum()


def test_estimates_are_unbiased_and_bounded():
    x = made_up_vectors(1500, 2).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = x @ rotation(64, 0)
    factors = np.abs(turned).sum(1) / 8
    estimate = (np.sign(turned) / (factors[:, None] * 8)) @ turned.T
    assert abs((estimate - x @ x.T).mean()) < 1e-3
    found = set(zip(*likely_pairs(np.sign(turned), factors, turned, 0.9)))
    assert set(zip(*np.nonzero(x @ x.T >= 0.9))) <= found and len(found) < 0.02 * 1500**2


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
