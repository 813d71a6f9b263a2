"""Scalar column functions used across the operators.

The helpers encode the missing-value rules of the feeds: NaN means missing,
``clip`` keeps a missing value missing, and a comparison on a missing value
gives flag 0 rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number: optional sign, digits with an optional
# fraction, optional e/E exponent ("1e3", "-2.5", "12").
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# English day names, Sunday first, in the order of Spark's dayofweek (1-7).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark would otherwise compare NaN as larger than any number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def clip(c, lo: float, hi: float) -> Column:
    """Bound ``c`` to ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` would not)."""
    c = _col(c)
    return F.when(c < F.lit(float(lo)), F.lit(float(lo))).when(c > F.lit(float(hi)), F.lit(float(hi))).otherwise(c)


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0, including when it is NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def parse_number(text) -> Column:
    """Trimmed text read as DOUBLE when it is a decimal or exponent number, else NULL.

    ``try_cast`` alone would accept forms such as ``'1d'`` or ``'Infinity'``;
    the pattern guard keeps only plain numbers.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def normalize_name(c) -> Column:
    """Canonical column name: strip, lower-case, space/hyphen to ``_``, collapse ``_`` runs."""
    c = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    c = F.lower(c)
    c = F.regexp_replace(c, r"[ \-]", "_")
    return F.regexp_replace(c, r"_{2,}", "_")


def round_half_even(c) -> Column:
    """Round to the nearest integer, halves to even (50.5 -> 50, 51.5 -> 52)."""
    return F.bround(_col(c), 0).cast("int")


def weekday_name(ts) -> Column:
    """English day name right-padded to 9 characters ('Monday   ').

    Uses ``dayofweek`` rather than ``date_format`` so the session time zone
    cannot shift a wall-clock value.
    """
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.rpad(F.element_at(names, F.dayofweek(_col(ts))), 9, " ")


def epoch_seconds_to_utc_ntz(seconds) -> Column:
    """Epoch seconds as a UTC wall clock (TIMESTAMP_NTZ), independent of the session zone."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())


def instant_to_utc_ntz(ts) -> Column:
    """A TIMESTAMP instant as its UTC wall clock (TIMESTAMP_NTZ), microseconds kept."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def to_local_wall_clock(utc_ntz, zone) -> Column:
    """UTC wall clock to the wall clock of an IANA zone, with full zone rules."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(utc_ntz))


def wall_clock_epoch_seconds(ntz) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall clock read as if it were UTC."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ntz))



def week_number(date) -> Column:
    """Weeks between 1970-01-01 and a date; hourly tables are cut into parts by it."""
    return F.floor(F.date_diff(F.to_date(_col(date)), F.lit("1970-01-01").cast("date")) / 7).cast("int")


def normalized_column_name(name: str) -> str:
    """The canonical form of one column name (same rule as ``normalize_name``)."""
    import re

    n = name.strip().lower()
    n = re.sub(r"[ \-]", "_", n)
    return re.sub(r"_{2,}", "_", n)
