"""End-to-end pipeline for a work list of samples: download, register, analyse, type and export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from samplelake.functions.accessions import genome_file_name, is_valid_accession
from samplelake.names import ALLELES_TABLE, PROFILES_TABLE, RUN_STATS_TABLE, SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.catalogue.curation import seed_run_stats
from samplelake.plans.catalogue.exports import export_table
from samplelake.plans.mlst.calling import call_alleles, with_sequence_type
from samplelake.plans.registry.downloads import get_requested_samples
from samplelake.plans.registry.registration import REJECTED_TABLE, register_genomes
from samplelake.sources.folders import read_files
from samplelake.sources.store import Store
from samplelake.workspace import materialize, repartition_evenly

RESULT_COLUMNS = ("gc_content", "mlst_st", "mlst_alleles")


def process_requests(
    store: Store,
    requests: DataFrame,
    base_url: str,
    folder: str,
    export: str,
    *,
    recorded_folder: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Register and type the requested genomes, update their runs with the results, and export the results table.

    Returns one row per distinct sample ID, with its results, ``runs_filled`` and a ``status``: ``invalid``,
    ``unavailable`` (missing or empty file), ``unreadable`` or ``done``. A bad ID or file does not fail the job.

    The store must contain the schemes. If the results table does not exist, it is seeded from the stored runs.
    Results are computed from the files in ``folder``. QC verdicts and other samples' rows are left unchanged.
    Every step is idempotent, so an interrupted job can be rerun without downloading completed files again.
    """
    alleles = store.read(ALLELES_TABLE)
    profiles = store.read(PROFILES_TABLE)
    sample_ids = materialize(requests.select(SAMPLE).distinct())
    register_genomes(
        store,
        sample_ids,
        base_url,
        folder,
        strict=False,
        recorded_folder=recorded_folder,
        parallelism=parallelism,
    )
    rejected = store.read(REJECTED_TABLE)

    available_samples = get_requested_samples(sample_ids).join(
        rejected, SAMPLE, "left_anti"
    )
    files = read_files(
        repartition_evenly(available_samples, SAMPLE).select(
            genome_file_name().alias("file_name")
        ),
        folder,
    )
    calls = materialize(call_alleles(files, alleles))
    results = with_sequence_type(calls, profiles).selectExpr(
        "*", "string(st) AS mlst_st", "true AS readable"
    )
    updated_run_counts = _update_run_results(store, results)
    export_table(store, RUN_STATS_TABLE, export)

    rejected_statuses = rejected.select(
        SAMPLE,
        when(is_valid_accession(), "unavailable").otherwise("invalid").alias("status"),
    )
    processed_samples = available_samples.join(results, SAMPLE, "left").join(
        updated_run_counts, SAMPLE, "left"
    )
    return (
        processed_samples.withColumn(
            "status", when(col("readable"), "done").otherwise("unreadable")
        )
        .unionByName(rejected_statuses, allowMissingColumns=True)
        .select(
            SAMPLE,
            "status",
            "gc_content",
            "scheme",
            "mlst_alleles",
            "mlst_st",
            "runs_filled",
        )
        .fillna({"runs_filled": 0})
    )


def _update_run_results(store: Store, results: DataFrame) -> DataFrame:
    """Write each sample's results to its stored runs, and return the updated run count as ``runs_filled``."""
    runs = (
        store.read(RUN_STATS_TABLE)
        if RUN_STATS_TABLE in store.names()
        else seed_run_stats(store)
    )
    updated_runs = join_null_safe(
        runs.drop(*RESULT_COLUMNS), results.select(SAMPLE, *RESULT_COLUMNS), [SAMPLE]
    )
    updated_runs = materialize(updated_runs.select(runs.columns))
    store.commit(upsert={RUN_STATS_TABLE: (updated_runs, [SAMPLE])})
    return updated_runs.groupBy(SAMPLE).agg(count("*").alias("runs_filled"))
