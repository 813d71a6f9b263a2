"""Column lists and Spark schemas shared by every job."""

from pyspark.sql import types as T

# The weather and soil measures of the forecast feed, in source order.
WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation_probability",
    "precipitation",
    "wind_speed_10m",
    "soil_temperature_0cm",
    "soil_moisture_0_to_1cm",
]

# The air-quality and pollen measures of the air feed, in source order.
AIR_MEASURES = [
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "ozone",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "us_aqi",
    "us_aqi_pm2_5",
    "us_aqi_pm10",
    "us_aqi_nitrogen_dioxide",
    "us_aqi_carbon_monoxide",
    "us_aqi_ozone",
    "us_aqi_sulphur_dioxide",
    "grass_pollen",
    "ragweed_pollen",
    "olive_pollen",
    "mugwort_pollen",
    "birch_pollen",
    "alder_pollen",
]

POLLEN_COLUMNS = [c for c in AIR_MEASURES if c.endswith("_pollen")]

MEASURES = WEATHER_MEASURES + AIR_MEASURES
SCORES = ["planting_readiness", "allergy_risk"]
FLAGS = [
    "high_wind_flag",
    "rain_expected_flag",
    "soil_too_wet_flag",
    "poor_air_quality_flag",
    "high_pollen_flag",
    "heat_stress_flag",
    "respiratory_risk_flag",
    "best_overall_day_flag",
]

SERIES_KEYS = ["location_id", "run_id"]
HOUR_KEYS = ["location_id", "run_id", "date"]
# Landing metadata carried by both hourly feeds ahead of their measures.
LANDING_COLUMNS = ["location_id", "run_id", "date", "utc_offset_seconds", "fetched_at", "ingested_at"]

# location_id, run_id, date, 26 measures, 2 scores, 8 flags.
ENRICHED_COLUMNS = HOUR_KEYS + MEASURES + SCORES + FLAGS

FEED_MEASURES = {"forecast": WEATHER_MEASURES, "air_quality": AIR_MEASURES}


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


def landing_schema(measures):
    """Schema of a landed hourly feed table."""
    return T.StructType(
        [
            T.StructField("location_id", T.LongType(), True),
            T.StructField("run_id", T.LongType(), True),
            T.StructField("date", T.TimestampNTZType(), True),
            T.StructField("utc_offset_seconds", T.IntegerType(), True),
            T.StructField("fetched_at", T.TimestampType(), True),
            T.StructField("ingested_at", T.TimestampType(), True),
        ]
        + _fields(measures, T.DoubleType())
    )


WEATHER_SCHEMA = landing_schema(WEATHER_MEASURES)
AIR_SCHEMA = landing_schema(AIR_MEASURES)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
    ]
    + _fields(MEASURES + SCORES, T.DoubleType())
    + _fields(FLAGS, T.IntegerType())
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("location_id", T.LongType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation", T.DoubleType(), True),
        T.StructField("timezone", T.StringType(), True),
        T.StructField("timezone_abbreviation", T.StringType(), True),
        T.StructField("utc_offset_seconds", T.IntegerType(), True),
        T.StructField("time_start", T.LongType(), True),
        T.StructField("time_end", T.LongType(), True),
        T.StructField("interval_seconds", T.IntegerType(), True),
        T.StructField("variables", T.ArrayType(T.StringType()), True),
        T.StructField("series", T.ArrayType(T.ArrayType(T.DoubleType())), True),
        T.StructField("error", T.StringType(), True),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("location_name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation", T.DoubleType(), True),
        T.StructField("timezone", T.StringType(), True),
    ]
)

API_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
        T.StructField("some_value", T.StringType(), True),
        T.StructField("nested_value", T.StringType(), True),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "weather_hourly": WEATHER_SCHEMA,
    "air_hourly": AIR_SCHEMA,
    "forecast_responses": RESPONSE_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "api_records": API_RECORDS_SCHEMA,
    "csv_export_lines": CSV_LINES_SCHEMA,
}
