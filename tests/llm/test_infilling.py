import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from envcast.llm.infilling import ChunkCounts, fill_in_middle, line_cuts, restored


def _expected(doc_id, text, seed=7, rate=100, suffix_first=50):
    """The definition in plain Python."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    r = random.Random(5)
    passage = "".join(r.choice("abc é日𝄞 \n") for _ in range(3000))
    parts = ["\n", "\n\n", "a line\n", "é日本𝄞", "<", "P>", "<P>", "\r\n", " ", passage, "x" * 2000]
    return [None, "", "\n", "one", "one\n", "\n\n\n", "<S>", "a<P"] + ["".join(r.choice(parts) for _ in range(r.choice([1, 4, 30]))) for _ in range(250)] + ["word " * 300_000 + "\nlast"]


def test_texts_and_their_restoration(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, form string, n long").repartition(4)
    for rate in (100, 40):
        moved = fill_in_middle(docs, rate=rate)
        rows = moved.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restored(moved.output, moved.form).alias("back")).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row["doc_id"]] or ""
            assert tuple(row)[1:6] == _expected(row["doc_id"], text, rate=rate)
            assert row["back"] == text
        assert len({row["form"] for row in rows}) == 3


def test_repeated_rows_and_no_rows(spark):
    row = (None, "a\nb\nc\n")
    docs = spark.createDataFrame([row, row], "doc_id long, text string")
    assert fill_in_middle(docs).select("form", "output").distinct().count() == 1
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_are_counted_once_and_forgotten_in_time():
    text = "".join(f"line {k % 100}\n" for k in range(20_000))
    draws = np.array([123456789, 12345, 7])
    counts = ChunkCounts()
    found = line_cuts(pa.array([text, text, text + "end"]), draws, draws + 3, counts)
    assert counts.held < len(text) and [f[0] for f in found] == [20_000, 20_000, 20_001]
    small = ChunkCounts(most=2000)
    assert line_cuts(pa.array([text, text, text + "end"]), draws, draws + 3, small) == found and small.held <= 2000
