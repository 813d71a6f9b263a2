"""envcast: hourly environmental forecast ETL on Spark.

Weather/soil and air-quality/pollen feeds are landed per location and fetch
run, merged on the local forecast hour, scored for planting readiness and
allergy risk, flagged, profiled, cleaned and published as an enriched hourly
table and a star schema.  Everything is a lazy ``DataFrame -> DataFrame``
operator; nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
