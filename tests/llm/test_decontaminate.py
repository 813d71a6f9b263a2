import random
import re

import pytest
from pyspark.sql import functions as F

from envcast.llm import decontaminate
from envcast.llm.decontaminate import contamination, without_contaminated, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items, size):
    found = list(WORD.finditer(fold(text)))
    own = [m.group() for m in found]
    hit, ids = set(), set()
    for item_id, item in items:
        w = WORD.findall(fold(item))
        k = min(size, len(w))
        for i in range(len(w) - k + 1 if w else 0):
            for j in range(len(own) - k + 1):
                if own[j : j + k] == w[i : i + k]:
                    hit |= set(range(j, j + k))
                    ids.add(item_id)
    covered = {p for j in hit for p in range(found[j].start(), found[j].end())}
    return len(own), len(hit), sorted(ids), covered


@pytest.mark.parametrize("slice_windows", [250_000, 7])
def test_same_as_searching_every_window(spark, monkeypatch, slice_windows):
    monkeypatch.setattr(decontaminate, "SLICE_WINDOWS", slice_windows)
    monkeypatch.setattr(decontaminate, "SCAN_SLICES", 3)
    r = random.Random(5)
    vocabulary = ["été", "der", "The", "of", "a1", "x", "straße", "日本"]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(f"i{k}", text(n)) for k, n in enumerate([1, 2, 3, 4, 5, 6, 12, 0])] + [("none", None), ("i4", "qq rr")]
    docs = [(k, text(r.choice([0, 1, 3, 30, 200])), "own") for k in range(40)] + [(90, None, "own"), (91, items[6][1].upper(), "own"), (91, items[6][1], "own")]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string, ranges string"), spark.createDataFrame(items, "item_id string, text string"), 4)
    rows = got.select("doc.doc_id", "doc.text", "n_words", "word_ranges", "ranges", "item_ids").collect()
    assert len(rows) == len(docs)
    for row in rows:
        n, hit, ids, covered = brute_force(row["text"], items, 4)
        assert (row["n_words"], sum(x["end"] - x["begin"] for x in row["word_ranges"]), row["item_ids"]) == (n, hit, ids)
        assert covered <= {p for x in row["ranges"] for p in range(x["begin"], x["end"])}


def test_removal_keeps_clean_documents_and_columns(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Keep this. {item}! And this.", 7), (2, "clean text", 8), (3, None, 9)], "doc_id long, text string, hits int")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert [tuple(r) for r in without_contaminated(docs, items).orderBy("doc_id").collect()] == [(2, "clean text", 8), (3, None, 9)]
    assert [r["text"] for r in without_passages(docs, items).orderBy("doc_id").collect()] == ["Keep this. ! And this.", "clean text", None]
    assert contamination(docs, items.limit(0)).filter(F.size("ranges") > 0).count() == 0
    assert contamination(docs.limit(0), items).count() == 0
