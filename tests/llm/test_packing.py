import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from envcast.llm.packing import WordTokens, fullest_combination, minimum_slack_bins, packed_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_combination_is_optimal():
    r = random.Random(3)
    for _ in range(200):
        lengths = [r.randrange(1, 20) for _ in range(r.randrange(1, 9))]
        room = r.randrange(0, 60)
        used = fullest_combination(np.bincount(lengths, minlength=80), room)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)
        assert sum(used) == best and all(used.count(x) <= lengths.count(x) for x in used)


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 50, 129)
    counts[0] = 0
    used = np.zeros(129, int)
    for own, times in minimum_slack_bins(counts, 128):
        assert sum(own) <= 128
        np.add.at(used, own, times)
    assert (used == counts).all()


def test_ids_and_places(spark, tokenizer):
    r = random.Random(2)
    pieces = ["The", " ", "it's", "\n", "Straße,", "é", " ́x", "日本語", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "42", "don't", " ", "ΣΑΣ ", "a", "!?"]
    texts = [None, "", " \n", "one", "one"] + ["".join(r.choice(pieces) for _ in range(r.choice([3, 40, 900]))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(3)
    rows = packed_sequences(docs, tokenizer, capacity=256).collect()
    plain = Tokenizer.from_file(tokenizer)
    want = {}
    for i, t in enumerate(texts):
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        for k, start in enumerate(range(0, len(ids), 256)):
            own = ids[start : start + 256]
            want[i, k] = (start, len(own), zlib.crc32(own.tobytes()))
    assert {(x["doc_id"], x["piece"]): (x["start"], x["length"], x["ids_crc32"]) for x in rows} == want
    places = sorted((x["sequence_id"], x["offset"], x["length"]) for x in rows)
    end = {}
    for sequence, offset, length in places:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    total = sum(end.values())
    assert max(end.values()) <= 256 and len(end) <= -(-total // 256) + 1


def test_empty_table(spark, tokenizer):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_word_tokens_equal_those_of_whole_texts():
    from pathlib import Path

    import pyarrow as pa

    tokens = WordTokens(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    # Invented texts: case, closing marks, special tokens and combining marks at word borders.
    plain = ["It's OK!! dogs'. 'S x!.́", "", " . ", "É. É!! 12.5, a1. 1a.!", "a.́ b,‍ c! IT'S ok."]
    for texts in (plain, [*plain, "A <|ENDOFTEXT|> <|endoftext|>. a"], plain):
        want = [x.ids for x in tokens.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert [ids.tolist() for ids in tokens(pa.array(texts))] == want
