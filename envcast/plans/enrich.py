"""The enrichment job: merge, score, profile, deduplicate and gap-fill.

Order matters: scores and flags are
computed before cleanup (a filled score is copied from a neighbouring hour,
flags are never recomputed), diagnostics describe the uncleaned rows, and
deduplication precedes the fill.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from envcast.operators.align import COPIES, expand_copies, merge_counted, merge_feeds
from envcast.functions import instant_to_utc_ntz
from envcast.operators.cleaning import drop_duplicates, fill_gaps
from envcast.operators.quality import null_counts, summary_statistics
from envcast.operators import scoring
from envcast.operators.running import DAY_STATE, day_states, running_profile
from envcast.operators.scoring import score_hours
from envcast.schemas import ENRICHED_COLUMNS, HOUR_KEYS, SERIES_KEYS
from envcast.sinks.versions import VersionedTable
from envcast.sources.tables import read_air, read_weather
from envcast.workspace import fresh_name, job_dir, land_bucketed, run_dir, source_name

log = logging.getLogger(__name__)

STAGES = ["weather_rows", "air_rows", "merged_rows", "deduplicated_rows", "final_rows"]


def scored_counted(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Distinct merged hours with scores, flags and ``copies`` (how often each occurs)."""
    return score_hours(merge_counted(weather, air)).select(*ENRICHED_COLUMNS, COPIES)


def scored_hours(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Merged hours with scores and flags, before any cleanup, copies kept as rows."""
    return expand_copies(scored_counted(weather, air))


def clean_scored(scored: DataFrame) -> DataFrame:
    """Drop exact copies, then fill gaps within each (location_id, run_id) series."""
    return fill_gaps(drop_duplicates(scored.select(*ENRICHED_COLUMNS))).select(*ENRICHED_COLUMNS)


def enrich(weather: DataFrame, air: DataFrame) -> DataFrame:
    """The enriched hourly table: location_id, run_id, date and the 37 output columns.

    Distinct merged hours are already free of copies, and the merge leaves
    its rows partitioned by series, so the fill runs without another shuffle.
    """
    return fill_gaps(scored_counted(weather, air).drop(COPIES)).select(*ENRICHED_COLUMNS)


@dataclass
class EnrichRun:
    """One execution of the enrichment with the row count observed at each stage."""

    weather: DataFrame
    air: DataFrame
    observations: dict[str, Observation] = field(default_factory=dict)

    def _observe(self, df: DataFrame, stage: str, rows=None) -> DataFrame:
        obs = Observation(stage)
        self.observations[stage] = obs
        return df.observe(obs, (F.count(F.lit(1)) if rows is None else rows).alias("rows"))

    def scored(self) -> DataFrame:
        """Distinct scored hours with copy counts, observing input, merge and deduplication."""
        weather = self._observe(self.weather, "weather_rows")
        air = self._observe(self.air, "air_rows")
        merged = merge_counted(weather, air)
        merged = self._observe(merged, "merged_rows", F.coalesce(F.sum(COPIES), F.lit(0)))
        merged = self._observe(merged, "deduplicated_rows")
        return score_hours(merged).select(*ENRICHED_COLUMNS, COPIES)

    def cleaned(self, scored: DataFrame) -> DataFrame:
        """Gap-filled rows, observing the final count."""
        return self._observe(fill_gaps(scored.drop(COPIES)).select(*ENRICHED_COLUMNS), "final_rows")

    def stage_counts(self) -> list[tuple[str, int]]:
        """Observed counts; available once an action has run the observed plans."""
        return [(s, int(self.observations[s].get["rows"])) for s in STAGES]


def diagnostics(scored: DataFrame) -> dict[str, DataFrame]:
    """Profile, NULL counts and duplicate count of the uncleaned rows (copies weighted)."""
    return {
        "summary_statistics": summary_statistics(scored, weight=COPIES),
        "null_counts": null_counts(scored, weight=COPIES),
        "duplicate_count": scored.agg(
            F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
        ),
    }


def run_enrichment(weather: DataFrame, air: DataFrame, out_dir: str, with_diagnostics: bool = True) -> tuple[DataFrame, EnrichRun]:
    """Run the enrichment end to end and land its output.

    The distinct scored hours (with copy counts) are landed once, as a table
    bucketed by series, so the diagnostics and the fill read the same rows
    without recomputing the merge, and the fill needs no shuffle.  The
    diagnostics (a few dozen rows) and the per-stage row counts are logged.
    The enriched rows go to a new run folder under ``out_dir``.  Returns the
    landed enriched table and the run with its observations.
    """
    spark = weather.sparkSession
    out_dir = f"{out_dir}/{fresh_name()}"
    run = EnrichRun(weather, air)
    scored, work_table = land_bucketed(run.scored(), SERIES_KEYS, "scored_hours")
    if with_diagnostics:
        for name, df in diagnostics(scored).items():
            rows = df.collect()
            log.info("%s: %s", name, [r.asDict() for r in rows])
    run.cleaned(scored).write.parquet(f"{out_dir}/enriched")
    spark.sql(f"DROP TABLE IF EXISTS {work_table}")
    for stage, n in run.stage_counts():
        log.info("stage %s: %d rows", stage, n)
    return spark.read.parquet(f"{out_dir}/enriched"), run


# ---- jobs over the landed tables: (spark, base_dir) -> DataFrame ----


def _merged(spark: SparkSession, base_dir: str, measures: list[str]) -> DataFrame:
    return merge_feeds(read_weather(spark, base_dir), read_air(spark, base_dir), measures=measures)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_hours(read_weather(spark, base_dir), read_air(spark, base_dir))


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_counted(read_weather(spark, base_dir), read_air(spark, base_dir))


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(read_weather(spark, base_dir), read_air(spark, base_dir))


def enrich_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, flag, deduplicate and gap-fill every merged forecast hour, with diagnostics and stage counts."""
    out, _ = run_enrichment(read_weather(spark, base_dir), read_air(spark, base_dir), run_dir(spark, "enrich_hourly"))
    return out


def merge_feeds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather and air rows of each run matched on the local wall-clock hour."""
    return merge_feeds(read_weather(spark, base_dir), read_air(spark, base_dir))


def merge_feeds_utc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather and air rows of each run matched on the true hour (offset included)."""
    return merge_feeds(read_weather(spark, base_dir), read_air(spark, base_dir), utc=True)


def planting_readiness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planting readiness of every merged hour."""
    return _merged(spark, base_dir, scoring.READINESS_MEASURES).select(*HOUR_KEYS, scoring.planting_readiness().alias("planting_readiness"))


def allergy_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allergy risk of every merged hour."""
    return _merged(spark, base_dir, scoring.ALLERGY_MEASURES).select(*HOUR_KEYS, scoring.allergy_risk().alias("allergy_risk"))


def pollen_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the six pollen counts of every merged hour (missing as zero)."""
    return _merged(spark, base_dir, scoring.POLLEN_SUM_ORDER).select(*HOUR_KEYS, scoring.pollen_mean().alias("pollen_mean"))


def risk_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight 0/1 flags of every merged hour."""
    from envcast.schemas import FLAGS

    return score_hours(_merged(spark, base_dir, scoring.FLAG_MEASURES)).select(*HOUR_KEYS, *FLAGS)


def summary_statistics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of the scored rows before cleanup."""
    return summary_statistics(_counted(spark, base_dir), weight=COPIES)


def approx_summary_statistics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the scored rows with sketch-based quartiles, for very large inputs."""
    return summary_statistics(_counted(spark, base_dir), approximate=True, weight=COPIES)


def profile_new_days(weather: DataFrame, air: DataFrame, table: VersionedTable) -> DataFrame:
    """Add the state of every fetch day that ``table`` lacks, reading no other days, and return the running profile."""
    fetch_day = F.to_date(instant_to_utc_ntz("fetched_at"))
    known = [day for day, _ in table.versions()]
    weather = weather.withColumn("fetch_day", fetch_day).filter(~F.col("fetch_day").cast("string").isin(known))
    runs = weather.select(*SERIES_KEYS).distinct()
    merged = merge_counted(weather, air.join(runs, SERIES_KEYS, "left_semi"), carry=["fetch_day"])
    if not weather.isEmpty():
        hours, work_table = land_bucketed(score_hours(merged), SERIES_KEYS, "profiled_hours")
        table.add(day_states(hours, COPIES), max([0, *(n + 1 for n in table.commits())]))
        weather.sparkSession.sql(f"DROP TABLE IF EXISTS {work_table}")
    return running_profile(table.read())


def running_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of all scored hours up to each fetch day, kept as one mergeable state per day."""
    table = VersionedTable(spark, job_dir(spark, "running_profile", source_name(base_dir)), DAY_STATE, "fetch_day")
    return profile_new_days(read_weather(spark, base_dir), read_air(spark, base_dir), table)


def null_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the scored rows before cleanup."""
    return null_counts(_counted(spark, base_dir), weight=COPIES)


def duplicate_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-row copies beyond the first among the scored rows."""
    return diagnostics(_counted(spark, base_dir))["duplicate_count"]


def drop_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows with full-row copies removed."""
    return _counted(spark, base_dir).drop(COPIES)


def forward_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated scored rows with gaps carried forward within each series."""
    from envcast.operators.cleaning import forward_fill

    return forward_fill(_counted(spark, base_dir).drop(COPIES))


def backward_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated scored rows with gaps taken from the next value within each series."""
    from envcast.operators.cleaning import backward_fill

    return backward_fill(_counted(spark, base_dir).drop(COPIES))


def stage_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts after each stage, observed while the enrichment runs."""
    _, run = run_enrichment(
        read_weather(spark, base_dir), read_air(spark, base_dir), run_dir(spark, "stage_metrics"), with_diagnostics=False
    )
    return spark.createDataFrame(run.stage_counts(), "stage string, rows bigint")


def preview(enriched: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of each location by (date, run_id), plus rows tied with the n-th.

    Only the first ``n`` hours of a run can be among those of its location.  They
    are picked where the run lies already, so that a hot location sends few rows.
    """
    of_run = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    of_location = Window.partitionBy("location_id").orderBy("date", "run_id")
    first = enriched.withColumn("_rank", F.rank().over(of_run)).filter(F.col("_rank") <= n)
    return first.withColumn("_rank", F.rank().over(of_location)).filter(F.col("_rank") <= n).drop("_rank")


def preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five enriched hours of each location."""
    return preview(_enriched(spark, base_dir)).select(*ENRICHED_COLUMNS)


def key_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline metrics per location over the enriched rows."""
    from envcast.operators.quality import key_metrics

    return key_metrics(_enriched(spark, base_dir))


def date_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest, latest and number of distinct hours per location."""
    from envcast.operators.quality import date_coverage

    return date_coverage(merge_counted(read_weather(spark, base_dir), read_air(spark, base_dir), measures=[]))


def feed_coverage_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run hours present in only one feed."""
    from envcast.operators.align import feed_coverage_gaps

    return feed_coverage_gaps(read_weather(spark, base_dir), read_air(spark, base_dir))
