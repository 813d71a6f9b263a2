"""Personal data in texts: known formats, and identifiers that contexts give away.

Emails, IP addresses, payment cards and phone numbers in their full formats
are found by pattern and checked.  They seed a bootstrap: the word before an
identifier is a lexical pattern, and a graph links patterns to the values seen
after them.  Confidence flows from known values to patterns and back for a few
steps.  Patterns that end up trusted point out values of looser formats, such
as a phone number without its country code after ``phone:``.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.spans import NO_SPANS, masked, matches
from envcast.llm.storage import saved

KINDS = ["email", "ip", "card", "phone"]

# A run of the characters that may start a match is entered at its first character or where the last match
# ended, which finds the same leftmost matches as trying every character, in linear time.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){13})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser formats: an address on a bare host, digit groups that pass no check of the full formats.
_LOOSE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
    r"|(?<![A-Za-z0-9().+-])(?=[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6})\+?[0-9(][0-9().-]*+(?:[ ][0-9().-]++)*+"
)

#: Steps of the score exchange, the trust a pattern needs, and the distinct known values that it must have seen.
STEPS, TRUST, SUPPORT = 3, 0.8, 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts twice."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.ascii(digits.substr(F.length(digits) - i + 1, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _small_parts(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": _small_parts,
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _checked(kind: str, rank: int) -> Column:
    return F.transform(
        F.filter(kind, lambda x: _VALID[kind](x["value"])),
        lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"), x["before"].alias("before")),
    )


def _loose_kind(value: Column) -> Column:
    digits = F.length(_digits(value))
    return F.when(F.contains(value, F.lit("@")), "email").when(digits.between(12, 19), "card").when(digits.between(7, 11), "phone")


def _pattern_word(before: Column) -> Column:
    """The last word before a value, without case and punctuation; NULL if there is none on its line."""
    word = F.lower(F.regexp_extract(before, r"([\p{L}_-]{2,})[\p{Punct}]*[ \t]*$", 1))
    return F.when(word != "", word)


def _trusted_patterns(seen: DataFrame) -> DataFrame:
    """Patterns worth following, by iterating scores over the graph of patterns and values.

    ``seen`` has ``kind``, ``word``, ``value`` (a hash) and ``known``.  A
    pattern scores the mean confidence of its values, one unknown value
    added; a value is as credible as its best pattern, a known one fully.
    """
    edges = saved(seen.filter("word IS NOT NULL").groupBy("kind", "word", "value").agg(F.max("known").alias("known")), "identifier-contexts")
    # A number counts for its own kind only, so a word before all kinds of numbers is trusted for none.
    totals = edges.groupBy("word").agg(F.count("*").alias("n"))
    values = edges.select("kind", "word", "value", "known", F.col("known").cast("double").alias("belief"))
    for step in range(STEPS):
        scores = values.groupBy("kind", "word").agg(F.sum("belief").alias("belief"), F.sum("known").alias("support"))
        scores = scores.join(totals, "word").select("kind", "word", "support", (F.col("belief") / (F.col("n") + 1)).alias("score"))
        scores = saved(scores.filter(F.col("support") >= SUPPORT), "identifier-scores")
        if step + 1 < STEPS:
            best = edges.filter("known = 0").join(scores, ["kind", "word"]).groupBy("kind", "value").agg(F.max("score").alias("best"))
            values = edges.join(best, ["kind", "value"], "left").select(
                "kind", "word", "value", "known", F.when(F.col("known") == 1, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("belief")
            )
    return scores.filter(F.col("score") >= TRUST).select("kind", "word")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    ``docs`` needs ``text``; NULL and empty texts have none.  Returns each row
    of ``docs`` as a struct column ``doc``, so no name can clash, with two
    arrays of spans (``start``, ``end`` in code points, ``kind``, ``rank``):
    ``base``, the checked full formats, leftmost and non-overlapping per kind,
    and ``learnt``, further values found by their contexts.
    """
    text = F.coalesce("text", F.lit(""))
    some = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast("array<struct<start: int, end: int, value: string, before: string>>")
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
        *(F.when(some.get(k, text.rlike("[0-9]")), matches(text, _PATTERNS[k])).otherwise(none).alias(k) for k in KINDS),
        F.when(text.rlike("[0-9]{2}|@"), matches(text, _LOOSE)).otherwise(none).alias("loose"),
    )
    checked = F.concat(*(_checked(kind, rank) for rank, kind in enumerate(KINDS)))
    found = found.select("row", "doc", checked.alias("checked"), F.filter("loose", lambda x: _loose_kind(x["value"]).isNotNull()).alias("loose"))
    # A loose value that overlaps a checked one is that identifier, not a new one.
    fresh = F.filter("loose", lambda x: ~F.exists("checked", lambda c: (c["start"] < x["end"]) & (x["start"] < c["end"])))
    found = saved(found.select("row", "doc", "checked", fresh.alias("loose")), "personal-data")

    known = found.select(F.explode("checked").alias("x")).select("x.kind", _pattern_word(F.col("x.before")).alias("word"), F.xxhash64("x.value").alias("value"), F.lit(1).alias("known"))
    others = found.select("row", F.explode("loose").alias("x")).select(
        "row", "x.start", "x.end", _loose_kind(F.col("x.value")).alias("kind"), _pattern_word(F.col("x.before")).alias("word"), F.xxhash64("x.value").alias("value")
    )
    trusted = _trusted_patterns(known.union(others.select("kind", "word", "value", F.lit(0))))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    learnt = others.join(trusted, ["kind", "word"]).groupBy("row").agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).alias("learnt"))
    base = F.transform("checked", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    return found.join(learnt, "row", "left").select("doc", base.alias("base"), F.coalesce("learnt", F.array().cast(NO_SPANS)).alias("learnt"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All documents, with every identifier in their texts replaced by its kind, such as ``[EMAIL]``."""
    spans = F.concat("base", "learnt")
    text = masked(F.col("doc.text"), spans)
    return personal_data(docs).select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
