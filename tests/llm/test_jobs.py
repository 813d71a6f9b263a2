"""The corpus jobs' reports against their definition in plain Python, over whole tables."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from envcast.llm import jobs


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _piece_ids(processor, doc_id, text):
    ids = processor.encode(text)
    return len(ids), _digest(",".join(map(str, ids))), _digest(processor.decode(ids))


def _infilled(_, doc_id, text):
    lines, digest = re.findall(r"[^\n]*\n|[^\n]+", text), _digest(f"7:{doc_id}")
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, _digest(text), _digest(text)
    form = "spm" if draws[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), _digest(output), _digest(text)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,expected", [(jobs.piece_token_ids, _piece_ids), (jobs.infilling_texts, _infilled)], ids=["piece_ids", "infilling"])
def test_report_of_every_document(spark, data_dir, tables, job, expected):
    base = str(data_dir / tables)
    texts = dict(map(tuple, spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()))
    processor = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = job(spark, base).collect()
    assert len(rows) == len(texts)
    assert not [row for row in rows if tuple(row)[1:] != expected(processor, row["doc_id"], texts[row["doc_id"]] or "")][:3]


def _documents(spark, base):
    return {i: text or "" for i, text in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}


def _by_id(rows):
    found = {row["doc_id"]: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(text):
    digits = [int(d) for d in reversed(_digits(text))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m[0])) <= 19 and _luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,rules", [(jobs.personal_data_spans, PERSONAL), (jobs.secret_spans, SECRET)], ids=["personal_data", "secrets"])
def test_spans_hold_every_match_of_the_plain_patterns(spark, data_dir, tables, job, rules):
    base = str(data_dir / tables)
    texts, found = _documents(spark, base), _by_id(job(spark, base).collect())
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, valid)) in enumerate(rules.items()) for m in re.finditer(pattern, text) if valid(m)]
        listed = [span for *_, span in sorted(spans)]
        row = found[doc_id]
        assert row["base_sha256"] == _digest(",".join(listed))
        assert set(listed) <= set(row["spans"].split(","))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_benchmark_windows_are_counted_by_document(spark, data_dir, tables):
    base = str(data_dir / tables)
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    windows = defaultdict(set)
    for item_id, text in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect():
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(str(item_id))
    texts, found = _documents(spark, base), _by_id(jobs.benchmark_contamination(spark, base).collect())
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if of := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= of
        assert tuple(found[doc_id].values())[1:6] == (len(own), len(hit), len(items), _digest(",".join(sorted(items))), bool(hit))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_repeated_strings_are_cut_from_every_document(spark, data_dir, tables):
    base = str(data_dir / tables)
    texts, found = _documents(spark, base), _by_id(jobs.repeated_passages(spark, base).collect())
    assert found.keys() == texts.keys()
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    starts = Counter(hash(own[k : k + 400]) for own in data.values() for k in range(len(own) - 399))
    for doc_id, own in data.items():
        kept, end, spans = bytearray(), 0, 0
        for k in range(len(own)):
            if k + 400 <= len(own) and starts[hash(own[k : k + 400])] > 1:
                spans += k > end or not end
                end = k + 400
            if k >= end:
                kept.append(own[k])
        assert tuple(found[doc_id].values())[1:5] == (len(own), len(own) - len(kept), spans, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_shingle_groups_equal_comparing_all_pairs(spark, data_dir, tables):
    base = str(data_dir / tables)
    texts, found = _documents(spark, base), _by_id(jobs.shingle_similarity_groups(spark, base).collect())
    assert found.keys() == texts.keys()
    sets = {}
    for doc_id, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[doc_id] = {tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 9 * len(sets[a]) <= 10 * len(sets[b]) and 9 * len(sets[b]) <= 10 * len(sets[a]) and group[a] != group[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((group[a], group[b]))
                    group = {doc_id: low if of == high else of for doc_id, of in group.items()}
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
