"""Whole-DataFrame helpers: canonical column names, numeric coercion and the
chronological output order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envcast.functions import nan_to_null, parse_number
from envcast.functions.columns import normalized_column_name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name; two columns mapping to one name is an error."""
    names = [normalized_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def coerce_numeric(df: DataFrame, keep: list[str] = ["date"]) -> DataFrame:
    """Every string column not in ``keep`` as DOUBLE (unparseable text is NULL); doubles lose NaN.

    Integer columns such as the flags stay integers.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(parse_number(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name).cast("double")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def chronological_order(columns: list[str]) -> list[str]:
    """Order of the published hours: location, time, run, then all other columns, so that no tie is left to chance."""
    first = ["location_id", "date", "run_id"]
    return first + [c for c in columns if c not in first]
