"""Streaming queries over species calls and sequencing runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from samplelake.functions.values import (
    DIGEST_COLUMNS,
    MICROSECONDS_PER_HOUR,
    row_digest,
    utc_date,
)
from samplelake.names import RUN_KEY, SAMPLE
from samplelake.operators.frames import union_all
from samplelake.operators.joins import join_null_safe
from samplelake.plans.catalogue.integration import Sources, compute_join_fanout
from samplelake.sources.store import Store
from samplelake.streaming.plumbing import write_to_store
from samplelake.workspace import materialize

SPECIES_REPORT_TABLE = "live_species_report"
WEIGHTS_TABLE = "live_sample_weights"
PROFILED_TABLE = "live_profiled_samples"
QUEUE_TABLE = "run_queue"
INTAKE_TABLE = "run_intake"

QUEUE_SCHEMA = (
    "sample_accession string, run_accession string, sample_has_results boolean"
)
INTAKE_SCHEMA = "release_day date, platform string, listings long, total_bases long, late_listings long"

SHORT_READ_PLATFORMS = ("SHORT_PAIRED", "SHORT_SINGLE")


def maintain_species_report(
    calls: DataFrame, sources: Sources, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the wide table's row count per species as calls arrive, without building the table.

    On the first start, the other four tables are aggregated into each sample's join fan-out (rows per call).
    A sample is counted under the null species until its first call arrives, which retracts that count.
    """
    if SPECIES_REPORT_TABLE not in store.names():
        weights = store.replace(WEIGHTS_TABLE, compute_join_fanout(sources))
        initial_report = weights.selectExpr(
            "string(NULL) AS species", "sum(weight) AS count"
        )
        store.replace(SPECIES_REPORT_TABLE, initial_report.filter("count > 0"))
    weights = store.read(WEIGHTS_TABLE)

    def build_changes(batch_df: DataFrame) -> dict:
        new_calls = materialize(
            join_null_safe(
                weights, batch_df.groupBy(SAMPLE, "species").count(), [SAMPLE]
            )
        )
        profiled = store.read(PROFILED_TABLE, or_empty=f"{SAMPLE} string")
        new_samples = join_null_safe(
            new_calls.select(SAMPLE, "weight").distinct(),
            profiled,
            [SAMPLE],
            "left_anti",
        )
        count_dfs = [
            store.read(SPECIES_REPORT_TABLE),
            new_calls.selectExpr("species", "count * weight AS count"),
            new_samples.selectExpr("NULL AS species", "-weight AS count"),
        ]
        report = (
            union_all(count_dfs)
            .groupBy("species")
            .agg(F.sum("count").alias("count"))
            .filter("count > 0")
        )
        return {
            "replace": {SPECIES_REPORT_TABLE: report},
            "append": {PROFILED_TABLE: new_samples.select(SAMPLE)},
        }

    return write_to_store(
        calls.select(SAMPLE, "species"),
        store,
        SPECIES_REPORT_TABLE,
        build_changes,
        every=every,
    )


def queue_unprocessed_runs(
    runs: DataFrame, run_results: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append short-read runs that have no result to the queue, deduplicated by run key."""
    short_read_runs = (
        runs.filter(col("platform").isin(*SHORT_READ_PLATFORMS))
        .select(*RUN_KEY)
        .dropna()
    )
    processed_runs = materialize(run_results.select(*RUN_KEY).distinct())
    known_samples = processed_runs.selectExpr(SAMPLE, "true AS known").distinct()

    def build_changes(batch_df: DataFrame) -> dict:
        pending = join_null_safe(
            batch_df.join(processed_runs, list(RUN_KEY), "left_anti"),
            known_samples,
            [SAMPLE],
            "left",
        )
        return {
            "append": {
                QUEUE_TABLE: pending.selectExpr(
                    *RUN_KEY, "known IS NOT NULL AS sample_has_results"
                )
            }
        }

    return write_to_store(
        short_read_runs.dropDuplicates(), store, QUEUE_TABLE, build_changes, every=every
    )


def monitor_run_intake(
    runs: DataFrame, store: Store, late_after_hours: int = 168, every: str | None = None
) -> StreamingQuery:
    """Maintain totals of listings, bases and late listings per UTC release day and platform, ignoring duplicates."""
    delay_micros = unix_micros("loaded_at") - unix_micros("released_at")
    listings = runs.filter("released_at IS NOT NULL").select(
        *row_digest(runs.columns),
        utc_date("released_at").alias("release_day"),
        "platform",
        expr("coalesce(base_count, 0) AS total_bases"),
        when(delay_micros > late_after_hours * MICROSECONDS_PER_HOUR, 1)
        .otherwise(0)
        .alias("late_listings"),
    )

    def build_changes(batch_df: DataFrame) -> dict:
        new_listings = batch_df.drop(*DIGEST_COLUMNS).withColumn("listings", lit(1))
        combined = store.read(INTAKE_TABLE, or_empty=INTAKE_SCHEMA).unionByName(
            new_listings
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("listings", "total_bases", "late_listings")
        )
        return {
            "replace": {
                INTAKE_TABLE: combined.groupBy("release_day", "platform").agg(*sums)
            }
        }

    return write_to_store(
        listings.dropDuplicates(), store, INTAKE_TABLE, build_changes, every=every
    )
