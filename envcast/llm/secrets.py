"""Secrets in texts by regular-expression rules, behind a trigram inverted index.

Each rule's pattern yields a Boolean query over trigrams that any match must
contain.  The index maps those trigrams to documents; intersecting postings
leaves candidate documents, which alone are searched with the pattern.  A rule
without mandatory trigrams searches every document.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.llm.spans import NO_SPANS, matches
from envcast.llm.storage import saved, small_side


@dataclass(frozen=True)
class Rule:
    """A pattern in the syntax that Java and Python share; ``group`` must have ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 32),
]
#: Well-known token formats beyond the base rules.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

#: A query is a set of alternatives, each a set of trigrams that must all occur; an empty alternative is always true.
Query = frozenset[frozenset[str]]
_TRUE: Query = frozenset([frozenset()])
_MOST_STRINGS = 64


def _simpler(query: Query) -> Query:
    return frozenset(a for a in query if not any(b < a for b in query))


def _of_strings(strings: set[str]) -> Query:
    return _simpler(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))


def _both(a: Query, b: Query) -> Query:
    return _simpler(frozenset(x | y for x in a for y in b))


def _part(code, value) -> tuple[set[str] | None, Query]:
    """The strings that a part of a pattern matches, if they are few, and its trigram query."""
    if code is op.LITERAL:
        return {chr(value).lower()}, _TRUE
    if code is op.IN and all(c is op.LITERAL for c, _ in value) and len(value) <= 5:
        return {chr(v).lower() for _, v in value}, _TRUE
    if code is op.SUBPATTERN:
        return _sequence(value[3])
    if code is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), _simpler(frozenset().union(*(q for _, q in found)))
        return None, _simpler(frozenset().union(*(q for _, q in found)))
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        strings, query = _sequence(value[2])
        if value[:2] == (0, 1) and strings is not None:
            return strings | {""}, _TRUE
        return None, query if value[0] else _TRUE
    if code in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, _TRUE
    return None, _TRUE


def _sequence(parts) -> tuple[set[str] | None, Query]:
    run, query, whole = {""}, _TRUE, True
    for code, value in parts:
        strings, own = _part(code, value)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        query, whole, run = _both(_both(query, _of_strings(run)), own), False, strings or {""}
    return (run if whole else None), _both(query, _of_strings(run))


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams that every text with a match contains, as alternatives of sets."""
    return _sequence(_parser.parse(pattern))[1]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` of the given lower-case trigrams, sorted by trigram within files."""
    text = F.lower(F.coalesce("text", F.lit("")))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    rows = docs.select("doc_id", text.alias("lowered")).select("doc_id", F.explode(held).alias("trigram"))
    return saved(rows.select("trigram", "doc_id").sortWithinPartitions("trigram"), "trigram-index")


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: ``doc_id`` and ``kinds``."""
    wanted = [
        (rule.kind, number, trigram, len(alternative))
        for rule in rules for number, alternative in enumerate(sorted(map(sorted, trigram_query(rule.pattern)))) for trigram in alternative
    ]
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, alternative int, trigram string, needed int")
    index = trigram_index(docs, sorted({t for _, _, t, _ in wanted}))
    met = index.distinct().join(F.broadcast(queries), "trigram").groupBy("doc_id", "kind", "alternative", "needed").count().filter("count = needed")
    return saved(met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")), "secret-candidates")


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    long_enough = F.filter(matches(text, rule.pattern, context=0), lambda x: F.length(F.regexp_extract(x["value"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(long_enough, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: list[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Find the matches of every rule in every text.

    Matches are leftmost and non-overlapping per rule; those that are too
    short are dropped.  ``docs`` needs ``doc_id`` and ``text``; NULL and empty
    texts have no secrets.  Returns each row of ``docs`` as a struct column
    ``doc``, so no name can clash, with ``spans`` (``start``, ``end`` in code
    points, ``kind``, ``rank``).
    """
    indexed = [rule for rule in rules if frozenset() not in trigram_query(rule.pattern)]
    text, none = F.coalesce("doc.text", F.lit("")), F.array().cast(NO_SPANS)
    found = docs.select(F.struct("*").alias("doc"))
    if indexed:
        chosen = small_side(candidates(docs, indexed)).withColumnRenamed("doc_id", "candidate")
        found = found.join(chosen, F.col("doc.doc_id").eqNullSafe(F.col("candidate")), "left")
    spans = [
        F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, rank)).otherwise(none) if rule in indexed
        else F.when(text.rlike(rule.pattern), _spans(text, rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    return found.select("doc", F.concat(*spans).alias("spans"))
