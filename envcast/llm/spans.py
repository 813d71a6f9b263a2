"""Places of regular-expression matches in texts, with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks match borders; the texts' own copies of it are masked first, one for one.
_BORDER, _MASK = "\x01", "\x02"
_FOUND = "array<struct<start: int, end: int, value: string, before: string>>"


def matches(text: Column, pattern: str, context: int = 48) -> Column:
    """Leftmost non-overlapping matches of a Java pattern.

    An array of ``start`` and ``end`` (code points, end exclusive), ``value``
    and ``before``, up to ``context`` code points between the previous match
    and this one.  The pattern must match neither U+0001 nor U+0002 nor the
    empty text.
    """
    marked = F.regexp_replace(F.translate(text, _BORDER, _MASK), f"(?:{pattern})", f"{_BORDER}$0{_BORDER}")
    begin = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("inside"), F.array().cast(_FOUND).alias("found")
    )

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.length(piece)
        hit = F.struct(done["at"].alias("start"), end.alias("end"), piece.alias("value"), done["before"].alias("before"))
        return F.struct(
            end.alias("at"), F.when(done["inside"], "").otherwise(F.right(piece, F.lit(context))).alias("before"), (~done["inside"]).alias("inside"),
            F.when(done["inside"], F.concat(done["found"], F.array(hit))).otherwise(done["found"]).alias("found"),
        )

    pieces = F.split(marked, _BORDER, -1)
    return F.aggregate(pieces, begin, step, lambda done: done["found"])


#: Type of span arrays; ``rank`` orders spans of different kinds that start together.
NO_SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``, by start and then by rank."""
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    begin = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))

    def step(done: Column, x: Column) -> Column:
        new = x["start"] >= done["at"]
        more = F.concat(done["kept"], text.substr(done["at"] + 1, x["start"] - done["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
        return F.struct(F.when(new, more).otherwise(done["kept"]).alias("kept"), F.greatest(done["at"], x["end"]).alias("at"))

    rest = F.aggregate(F.array_sort(spans), begin, step, lambda done: F.concat(done["kept"], text.substr(done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
