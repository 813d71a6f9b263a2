"""CSV exports landed as one row per line: headers, typed scans and validation.

A file is its lines in ``line_no`` order with the header on line 1.  Header
names are normalised and bind field positions to measures by name, so a
reordered or re-cased header still loads.  Files are parsed with a join of
each data line to its file's header row (one row per file), never by
collecting a file in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcast.functions import normalize_name, parse_number
from envcast.schemas import AIR_MEASURES, WEATHER_MEASURES

# Export folder of each feed.
FEED_FOLDERS = {"weather_soil": WEATHER_MEASURES, "air_quality_pollen": AIR_MEASURES}

_TS19 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"
_TS_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]([+-][0-9]{2}:[0-9]{2})?$"


def split_fields(line: Column) -> Column:
    """Comma-separated fields, trailing empty fields kept."""
    return F.split(line, ",", -1)


def local_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` from the first 19 characters as TIMESTAMP_NTZ, else NULL.

    Built from its parts with ``try_make_timestamp_ntz`` so an invalid date
    gives NULL under ANSI mode and no session time zone is involved.
    """
    s = F.substring(text, 1, 19)

    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    return F.when(
        s.rlike(_TS19),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.substring(s, 18, 2).cast("decimal(16,6)")
        ),
    )


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add feed, location_id and export parsed from the file path."""
    return lines.withColumns(
        {
            "feed": F.regexp_extract("file_name", r"^exports/([^/]+)/", 1),
            "location_id": F.regexp_extract("file_name", r"location_id=([0-9]+)", 1).try_cast("bigint"),
            "export": F.regexp_extract("file_name", r"([^/]+)\.csv$", 1),
        }
    )


def header_names(lines: DataFrame) -> DataFrame:
    """(file_name, raw_names, names): each file's header split, BOM dropped, names normalised."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.regexp_replace("line", "^\ufeff", "")).alias("raw_names")
    )
    return headers.select("file_name", "raw_names", F.transform("raw_names", normalize_name).alias("names"))


def normalize_columns(lines: DataFrame) -> DataFrame:
    """(raw_name, normalized_name) for every distinct header field text."""
    raw = header_names(lines).select(F.explode("raw_names").alias("raw_name")).distinct()
    return raw.select("raw_name", normalize_name("raw_name").alias("normalized_name"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no >= 2) with their fields, parsed date and field count."""
    d = lines.filter(F.col("line_no") >= 2).withColumn("fields", split_fields(F.col("line")))
    return d.withColumns({"date": local_timestamp(F.col("fields")[0]), "n_fields": F.size("fields")})


def coerce_numeric(lines: DataFrame) -> DataFrame:
    """One row per non-date field of every data line: raw text and its numeric value or NULL."""
    d = lines.filter(F.col("line_no") >= 2).select("file_name", "line_no", F.posexplode(split_fields(F.col("line"))).alias("i", "raw"))
    return d.filter(F.col("i") >= 1).select(
        "file_name", "line_no", (F.col("i") + 1).cast("int").alias("position"), "raw", parse_number("raw").alias("value")
    )


def _with_header(lines: DataFrame) -> DataFrame:
    """Data lines joined to their file's header (an equi-join on file_name)."""
    return data_lines(lines).join(header_names(lines).select("file_name", "names"), "file_name", "left")


def line_problems(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the reason: bad_date, too_few_fields or too_many_fields."""
    d = _with_header(lines)
    header_n = F.size("names")
    first = F.col("fields")[0]
    good_date = first.rlike(_TS_WITH_OFFSET) & local_timestamp(first).isNotNull()
    reason = (
        F.when(~F.coalesce(good_date, F.lit(False)), F.lit("bad_date"))
        .when(F.col("names").isNotNull() & (F.col("n_fields") < header_n), F.lit("too_few_fields"))
        .when(F.col("names").isNotNull() & (F.col("n_fields") > header_n), F.lit("too_many_fields"))
    )
    return d.select("file_name", "line_no", reason.alias("reason"), "line").filter(F.col("reason").isNotNull())


def scan_feed(lines: DataFrame, folder: str, keep_lines: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantined lines) for one export folder.

    A data line loads when its date parses and it has no more fields than its
    header; each measure takes the field at its header name's position, read
    as a number or NULL; missing trailing fields are NULL.
    """
    measures = FEED_FOLDERS[folder]
    mine = with_file_parts(lines.filter(F.col("file_name").startswith(f"exports/{folder}/")))
    d = data_lines(mine).join(header_names(mine).select("file_name", "names"), "file_name", "left")
    ok = F.col("date").isNotNull() & F.col("names").isNotNull() & (F.col("n_fields") <= F.size("names"))
    values = []
    for m in measures:
        idx = F.array_position("names", m).cast("int")
        values.append(F.when(idx > 0, parse_number(F.try_element_at("fields", idx))).alias(m))
    cols = ["file_name", "line_no"] if keep_lines else []
    rows = d.filter(ok).select(*cols, "location_id", "export", "date", *values)
    quarantined = d.filter(~F.coalesce(ok, F.lit(False))).select("file_name", "line_no", "line")
    return rows, quarantined


def scan_weather(lines: DataFrame) -> DataFrame:
    """Typed weather rows from the weather_soil exports."""
    rows, _ = scan_feed(lines, "weather_soil")
    return rows.select("file_name", "line_no", "location_id", "date", *WEATHER_MEASURES)
