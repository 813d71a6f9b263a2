"""Raw JSON response fragments landed as text (api_records).

Text is parsed into Spark's VARIANT type, the binary JSON representation, so
fields are read without re-parsing.  A repeated object key keeps its last
occurrence, as a binary JSON column does; that needs
``spark.sql.variant.allowDuplicateKeys``, which ``json_session`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"
_INTEGRAL_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


def json_session(spark: SparkSession) -> SparkSession:
    """Let a repeated JSON key keep its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def parsed(text: Column) -> Column:
    """VARIANT of the text, or NULL when it is NULL, empty or not JSON.

    The parser stops after the first value, so text after it would go
    unnoticed.  The text is therefore also parsed as the first of exactly two
    array elements, the second being its own hash.
    """
    end = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == end) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_parse_json(text))


def json_type(v: Column) -> Column:
    """object, array, string, number, boolean or null for the top-level value."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.rlike(_NUMBER_TYPES), F.lit("number"))
    )


def _field_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def landing_rows(records: DataFrame) -> DataFrame:
    """Typed landing rows for records whose JSON parses; payload kept as VARIANT."""
    v = parsed(F.col("nested_value"))
    staged = records.select(
        F.col("record_id").alias("id"), "extracted_at", "some_value", v.alias("payload")
    ).filter(F.col("payload").isNotNull())
    is_obj = json_type(F.col("payload")) == "object"
    tz = F.when(is_obj & (_field_type(F.col("payload"), "$.timezone") == "STRING"), F.try_variant_get("payload", "$.timezone", "string"))
    return staged.select("id", "extracted_at", "some_value", json_type(F.col("payload")).alias("json_type"), tz.alias("timezone"), "payload")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records whose JSON is NULL, empty or does not parse."""
    return records.filter(parsed(F.col("nested_value")).isNull())


def extract_fields(records: DataFrame) -> DataFrame:
    """Location, coordinates, zone and series sizes of records whose JSON is an object."""
    v = parsed(F.col("nested_value"))
    objs = records.select("record_id", v.alias("v")).filter(json_type(F.col("v")) == "object")
    p = F.col("v")
    lid = F.when(_field_type(p, "$.location_id").rlike(_INTEGRAL_TYPES), F.try_variant_get(p, "$.location_id", "bigint"))
    lat = F.when(_field_type(p, "$.latitude").rlike(_NUMBER_TYPES), F.try_variant_get(p, "$.latitude", "double"))
    tz = F.when(_field_type(p, "$.timezone") == "STRING", F.try_variant_get(p, "$.timezone", "string"))
    hourly_is_obj = _field_type(p, "$.hourly").startswith("OBJECT")
    time_is_arr = _field_type(p, "$.hourly.time").startswith("ARRAY")
    hours = F.when(hourly_is_obj & time_is_arr, F.size(F.try_variant_get(p, "$.hourly.time", "array<variant>")))
    keys = F.map_keys(F.try_variant_get(p, "$.hourly", "map<string,variant>"))
    variables = F.when(hourly_is_obj, F.size(F.filter(keys, lambda k: k != "time")))
    return objs.select(
        "record_id",
        lid.alias("location_id"),
        lat.alias("latitude"),
        tz.alias("timezone"),
        hours.cast("int").alias("hours"),
        variables.cast("int").alias("variables"),
    )


def _is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(_NUMBER_TYPES)


def json_responses(records: DataFrame) -> DataFrame:
    """One row per response in a record, with the reason why it cannot be used, or NULL.

    An object is one response and an array holds one per element, numbered by
    place.  ``reason`` is ``not_json``, ``not_an_object``, ``no_hourly_values``,
    ``no_time_axis`` or ``length_mismatch``.  Keys of ``hourly`` are not known in
    advance: ``series`` maps each of them to its values.
    """
    v = F.col("v")
    kind = json_type(v)
    parts = F.when(kind == "array", F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))
    rows = records.select("record_id", parsed(F.col("nested_value")).alias("v")).select("record_id", F.posexplode(parts).alias("response_no", "v"))
    hourly = F.when(json_type(v) == "object", F.try_variant_get(v, "$.hourly", "variant"))
    rows = rows.withColumn("hourly", hourly)
    series = F.when(json_type(F.col("hourly")) == "object", F.try_variant_get("hourly", "$", "map<string,variant>"))
    lists = F.transform_values(series, lambda _, values: F.when(json_type(values) == "array", F.try_variant_get(values, "$", "array<variant>")))
    rows = rows.withColumn("series", lists)
    hours = F.size(F.col("series")["time"])
    fits = F.forall(F.map_values("series"), lambda values: values.isNotNull() & (F.size(values) == hours))
    reason = (
        F.when(v.isNull(), "not_json")
        .when(F.coalesce(json_type(v), F.lit("")) != "object", "not_an_object")
        .when(F.col("series").isNull(), "no_hourly_values")
        .when(F.col("series")["time"].isNull(), "no_time_axis")
        .when(~fits, "length_mismatch")
    )
    location = F.when(_field_type(v, "$.location_id").rlike(_INTEGRAL_TYPES), F.try_variant_get(v, "$.location_id", "bigint"))
    return rows.select("record_id", "response_no", location.alias("location_id"), "series", reason.alias("reason"))


def hourly_values(responses: DataFrame) -> DataFrame:
    """One row per usable response, variable and hour; a value that is not a number is NULL."""
    usable = responses.filter(F.col("reason").isNull())
    time = F.try_variant_get(F.col("time"), "$", "string")
    stated = F.when((F.schema_of_variant("time") == "STRING") & time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"), time.try_cast("timestamp_ntz"))
    per_variable = usable.select("record_id", "response_no", "location_id", F.col("series")["time"].alias("times"), F.explode("series").alias("variable", "values"))
    pairs = F.arrays_zip(F.col("times").alias("time"), F.col("values").alias("value"))
    per_hour = per_variable.filter(F.col("variable") != "time").select("record_id", "response_no", "location_id", "variable", F.posexplode(pairs).alias("position", "hour"))
    return per_hour.select("record_id", "response_no", "location_id", "variable", "position", "hour.*").select(
        "record_id", "response_no", "location_id", "variable", "position", stated.alias("date"), F.when(_is_number(F.col("value")), F.try_variant_get("value", "$", "double")).alias("value")
    )


def normalized_label(c: Column) -> Column:
    """Label text trimmed of spaces and tabs, lower-cased, hyphens as underscores."""
    return F.regexp_replace(F.lower(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")), "-", "_")


def label_counts(records: DataFrame) -> DataFrame:
    """Records and parseable records per normalised source label (NULL is its own label)."""
    return records.groupBy(normalized_label(F.col("some_value")).alias("label")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(parsed(F.col("nested_value")).isNotNull()).cast("bigint").alias("valid_json"),
    )
