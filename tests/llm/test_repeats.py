import random
from collections import Counter

import pytest

from envcast.llm.repeats import without_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        out.append(bytes(c for i, c in enumerate(d) if i not in gone))
    return out


@pytest.mark.parametrize("seed,length", [(1, 20), (2, 21), (3, 8)])
def test_same_as_counting_every_string(spark, seed, length):
    r = random.Random(seed)
    letters = ["a", "b", "c", "é", " "]
    text = lambda n: "".join(r.choice(letters) for _ in range(n))
    passages = [text(r.choice([length - 1, length, length + 3, 90])) for _ in range(12)]
    texts = [None, "", "a", "ab" * 60, "abc" * 40 + "x", "a" * 200, passages[3] * 3]
    for _ in range(120):
        texts.append("".join(r.choice([text(r.randrange(1, 60)), r.choice(passages), r.choice(passages)[3:50], "ab" * 9]) for _ in range(r.randrange(1, 6))))
    texts += r.sample(texts, 20)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    got = {row["doc_id"]: bytes(row["kept"]) for row in without_repeats(docs, length).select("doc.doc_id", "kept").collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


@pytest.mark.parametrize("period", [26, 201])
def test_repeats_within_the_only_document(spark, period):
    r = random.Random(period)
    text = "".join(r.choice("abcdefgh") for _ in range(period - 1)) + "\n"
    text = "A first line. " + text * (1200 // period) + "A last line."
    got = without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), 400)
    assert [bytes(row["kept"]) for row in got.collect()] == brute_force([text], 400)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" + "abcdefgh" * 2), (1, "x" + "abcdefgh" * 2), (None, "unique text")], "doc_id long, text string")
    assert sorted(bytes(r["kept"]) for r in without_repeats(docs, 9).collect()) == [b"", b"", b"unique text"]
    assert without_repeats(docs.limit(0), 9).count() == 0
