import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from envcast.llm import jaccard
from envcast.llm.jaccard import jaccard_groups, one_of_each_group

FIELDS = "doc_id long, text string, key string"


def brute_force(rows, size, threshold):
    """Sets, direct links and smallest reachable id by comparing every two documents."""
    sets = {}
    for doc_id, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\v\f\r":
            lowered = lowered.replace(space, " ")
        w = [x for x in lowered.split(" ") if x]
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    links = {
        a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])} for a in sets
    }
    out = {}
    for a in sets:
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[a] = (len(sets[a]), len(links[a]), min(seen))
    return out


def near_copies(seed):
    """Made-up texts: families of edited copies, of sizes from one word to a few hundred."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(25):
        base = [r.choice(vocabulary) for _ in range(r.choice([1, 2, 3, 4, 6, 9, 12, 15, 30, 60, 120, 300]))]
        for _ in range(r.choice([1, 2, 5, 12])):
            own = list(base)
            for _ in range(int(len(own) * r.choice([0, 0, 0.01, 0.02, 0.05]) + r.random())):
                own[r.randrange(len(own))] = r.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(own)))
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,size,threshold", [(1, 3, Fraction(9, 10)), (2, 5, Fraction(4, 5)), (3, 3, Fraction(4, 5)), (4, 1, Fraction(1, 2))])
def test_same_as_comparing_every_two_documents(spark, seed, size, threshold):
    rows = near_copies(seed) + [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "oNE "), (905, "Été é"), (906, "été é")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], FIELDS).repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in jaccard_groups(docs, size, threshold).collect()}
    assert got == brute_force(rows, size, threshold)


def test_a_pair_that_shares_few_full_blocks(spark):
    # The first set leaves more blocks empty than may be left out, the second does not.
    five = " ".join(f"w{k}" for k in range(61, 66))
    got = jaccard_groups(spark.createDataFrame([(1, five), (2, five + " w66")], "doc_id long, text string"), 1, Fraction(4, 5))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, 1, 1), (2, 6, 1, 1)]


def test_a_large_family_is_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 300)
    rows = [(i, " ".join(f"w{k}" for k in range(200)) + f" x{i % 700}") for i in range(1400)]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, Fraction(9, 10))
    assert got.groupBy("component_id", "n_links").count().collect() == [(0, 1399, 1400)]


def test_tiles_of_neighbouring_sizes_hold_every_link(spark, monkeypatch):
    # Texts that begin alike form one family whose sizes span many classes.
    monkeypatch.setattr(jaccard, "TILE", 7)
    monkeypatch.setattr(jaccard, "PART_GRAMS", 500)
    rows = [(i, " ".join(f"w{k}" for k in range(20 + 3 * i))) for i in range(90)]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), 3, Fraction(4, 5))
    assert {r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in got.collect()} == brute_force(rows, 3, Fraction(4, 5))


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", "k"), (1, "a b c d", "k"), (None, "a b c d", "k"), (2, "a b c d", "k")], FIELDS)
    assert jaccard_groups(docs.limit(0)).count() == 0
    got = jaccard_groups(docs)
    assert got.count() == 4
    assert {r["component_id"] for r in got.filter(F.col("doc_id").isNotNull()).collect()} == {1}
    assert sorted(r["doc_id"] or 0 for r in one_of_each_group(docs).collect()) == [0, 1]
    assert one_of_each_group(docs).columns == docs.columns
