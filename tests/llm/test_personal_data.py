import random
import re

from pyspark.sql import functions as F

from envcast.llm.personal_data import personal_data, without_personal_data
from envcast.llm.spans import listed

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def checked(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def brute_force(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if checked(kind, m.group())]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def test_full_formats_same_as_plain_patterns(spark):
    # Made-up fragments that join into valid, broken and overlapping identifiers.
    r = random.Random(11)
    bits = ["a.b", "@", "x-1", ".com", " ", "é", "𝄞", "+1", "(555)", "-", "192.168", ".0.1", ".256", "4111 1111", " 1111-1111", "4539578763621486", "0", "%d", "\x01", "\x02", "\n", "+44 20 7946 0958", "1.2.3.4", ".", "000255"]
    texts = ["".join(r.choice(bits) for _ in range(r.randrange(1, 40))) for _ in range(1500)]
    texts += [None, "", "a" * 9_000, "1" * 9_000, "1." * 4_000, "1 " * 9_000, "+1" * 4_000, "a@b" + ".c" * 9_000, "@" * 1000, "a@b.c%d@e.f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = personal_data(docs).select("doc.doc_id", listed(F.col("base")).alias("spans")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row["spans"] == brute_force(texts[row["doc_id"]]), repr(texts[row["doc_id"]])[:300]


def test_a_trusted_context_finds_looser_values(spark):
    # Made-up numbers and addresses.
    seeds = [(i, f"Please call, phone: +1 (555) 010-{1000 + i} or write.") for i in range(30)]
    more = [(100, "phone: 555-0199 after six"), (101, "width 555-0199 mm"), (102, "count 1234567 and 7654321"), (103, "nothing here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in seeds + more], "doc_id long, text string, base string")
    got = {r["doc_id"]: r["spans"] for r in personal_data(docs).select("doc.doc_id", listed(F.col("learnt")).alias("spans")).collect()}
    assert got == {i: "" for i, _ in seeds} | {100: "phone:7:15", 101: "", 102: "", 103: ""}
    texts = {r["doc_id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert (texts[0], texts[100], texts[103]) == ("Please call, phone: [PHONE] or write.", "phone: [PHONE] after six", "nothing here")


def test_empty_table(spark):
    assert without_personal_data(spark.createDataFrame([], "doc_id long, text string, lang string")).columns == ["doc_id", "text", "lang"]
