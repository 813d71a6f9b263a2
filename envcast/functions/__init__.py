"""Column-level helpers: every function returns a Spark ``Column`` built from
``pyspark.sql.functions``, so expressions stay inside whole-stage code generation."""

from envcast.functions.columns import (
    clip,
    epoch_seconds_to_utc_ntz,
    flag,
    instant_to_utc_ntz,
    nan_to_null,
    normalize_name,
    parse_number,
    round_half_even,
    to_local_wall_clock,
    weekday_name,
    wall_clock_epoch_seconds,
    week_number,
)

__all__ = [
    "clip",
    "epoch_seconds_to_utc_ntz",
    "flag",
    "instant_to_utc_ntz",
    "nan_to_null",
    "normalize_name",
    "parse_number",
    "round_half_even",
    "to_local_wall_clock",
    "weekday_name",
    "wall_clock_epoch_seconds",
    "week_number",
]
