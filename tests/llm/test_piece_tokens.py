import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from envcast.llm import piece_tokens as P


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    r = random.Random(4)
    parts = ["The", " ", "  ", "    ", "\n", "\t", "Straße,", "▁", "日本語", "𝄞", "\x00", "<s>", "<0x0A>", "don't", "ing", " ", "a", "!?", "12345", "﻿", "�"]
    texts = [None, "", " ", "  ", "a", " a", "a ", "▁", "▁▁ x", "\n "] + ["".join(r.choice(parts) for _ in range(r.choice([2, 9, 300]))) for _ in range(300)]
    return texts + ["x" * 5000 + " y" * 90_000, " " * 3000]


def test_ids_equal_the_library(spark, model):
    texts, processor = _texts(), SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = P.piece_tokens(docs, model).select("doc.doc_id", "ids", "decoded").collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = processor.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == want and row["decoded"] == processor.decode(want), repr(texts[row["doc_id"]][:80])
    assert P.piece_tokens(docs.limit(0), model).count() == 0


def test_table_holds_the_commonest_chunks_once(spark, model):
    docs = spark.createDataFrame([(f"{'a ' * 64}{'b ' * 8}c c d",)], "text string")
    with open(model, "rb") as file:
        data = file.read()
    assert {r["chunk"] for r in P.chunk_table(docs, data, most=2).collect()} == {" a", " b"}
    assert {r["chunk"] for r in P.chunk_table(docs, data).collect()} == {" a", " b", " c"}


def test_equal_hashes_do_not_change_the_result(model):
    """A table that gives every chunk the ids of another word is found out."""
    with open(model, "rb") as file:
        data = file.read()
    text = b" some words"
    own, starts = np.frombuffer(text, np.uint8), np.array([0, 5])
    wrong = P.Chunks(P.RollingHash(own)(starts, np.array([5, 11])), [[5], [6]], [b" else", b" other"])
    (ids, decoded), = P.PieceTokens(data, wrong)(pa.array([text.decode()]))
    assert decoded == ["some words"] and ids[0].tolist() == SentencePieceProcessor(model_proto=data).encode("some words")
