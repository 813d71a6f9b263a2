"""What each step of the corpus pipeline keeps, over a whole table."""

import re

from corpus_pipeline import drop_benchmark_passages, drop_near_copies, keep_good_documents, mask_personal_data, pack_sequences
from envcast.llm.storage import saved

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def _shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def _near(a, b):
    return len(a) and 5 * len(a & b) >= 4 * len(a | b)


def _windows(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return {tuple(own[k : k + 10]) for k in range(len(own) - 9)}


def test_each_step_removes_what_it_is_for_and_nothing_else(spark, data_dir):
    base = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    step = lambda stage, of: saved(stage(spark, of, base), "pipeline-test")
    texts = lambda of: {row["doc_id"]: row["text"] or "" for row in of.select("doc_id", "text").collect()}

    good = step(keep_good_documents, docs)
    marks = dict(map(tuple, spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality").collect()))
    before, after = texts(docs), texts(good)
    assert good.columns == docs.columns and after.items() <= before.items()
    right = sum((doc_id in after) == (marks[doc_id] == 1) for doc_id in before if marks.get(doc_id) is not None)
    assert right >= 0.9 * sum(marks.get(doc_id) is not None for doc_id in before)

    single = step(drop_near_copies, good)
    before, after = after, texts(single)
    sets = {doc_id: _shingles(text) for doc_id, text in before.items()}
    assert single.columns == docs.columns and after.items() <= before.items()
    assert not [(a, b) for a in after for b in after if a < b and _near(sets[a], sets[b])]
    assert all(any(_near(sets[a], sets[b]) for b in before if b != a) for a in before.keys() - after.keys())

    clean = step(drop_benchmark_passages, single)
    before, after = after, texts(clean)
    # Every item of this table has ten words or more.
    wanted = set().union(*(_windows(row["text"] or "") for row in spark.read.parquet(f"{base}/benchmark.parquet").collect()))
    assert clean.columns == docs.columns
    assert after == {doc_id: text for doc_id, text in before.items() if not _windows(text) & wanted}

    masked = step(mask_personal_data, clean)
    before, after = after, texts(masked)
    assert masked.columns == docs.columns and after.keys() == before.keys()
    assert any(re.search(EMAIL, text) for text in before.values()) and not any(re.search(EMAIL, text) for text in after.values())

    pieces = step(pack_sequences, masked).collect()
    assert {row["doc_id"] for row in pieces} == after.keys()
    ends = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048
