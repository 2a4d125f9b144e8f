"""Populate the per-run results table from genome files or from results delivered by labs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from samplelake.functions.profiles import delivery_order
from samplelake.names import RUN_KEY, RUN_STATS_TABLE, SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.catalogue.curation import seed_run_stats
from samplelake.plans.metadata.quality import QualityThresholds, compute_qc_verdicts
from samplelake.plans.mlst.calling import call_alleles, with_sequence_type
from samplelake.sources.fasta import filter_genome_files
from samplelake.sources.store import Store
from samplelake.workspace import run_concurrently, materialize

GENOME_RESULTS_TABLE = "genome_results"
LATEST_DELIVERED_TABLE = "latest_delivered_values"
UNMATCHED_TABLE = "unmatched_deliveries"

DELIVERED_COLUMNS = ("gc_content", "passed_qc", "mlst_alleles")
FILE_VERSION_KEY = [SAMPLE, "modified_at"]


def analyse_new_genomes(
    store: Store, files: DataFrame, alleles: DataFrame
) -> DataFrame:
    """Return GC content and allele calls for every genome file, computing only those not already cached.

    A cached result is invalidated when its file's modification time or the allele panel changes.
    Unreadable files are cached with null results so that they are not retried.
    """

    def analyse_files(pending_files: DataFrame) -> DataFrame:
        return pending_files.select(FILE_VERSION_KEY).join(
            call_alleles(pending_files, alleles).hint("merge"), SAMPLE, "left"
        )

    files = filter_genome_files(files)
    panel_hash_key = f"{GENOME_RESULTS_TABLE}/panel"
    panel_hash = str(
        alleles.selectExpr("bit_xor(xxhash64(scheme, locus, allele, bases))").first()[0]
    )
    if store.mark(panel_hash_key) != panel_hash:
        store.commit(
            replace={GENOME_RESULTS_TABLE: analyse_files(files)},
            marks={panel_hash_key: panel_hash},
        )
        return store.read(GENOME_RESULTS_TABLE)

    changed_files = materialize(
        files.select(FILE_VERSION_KEY).join(
            store.read(GENOME_RESULTS_TABLE), FILE_VERSION_KEY, "left_anti"
        )
    )
    store.commit(
        upsert={
            GENOME_RESULTS_TABLE: (
                analyse_files(files.join(changed_files, SAMPLE, "left_semi")),
                [SAMPLE],
            )
        }
    )
    return store.read(GENOME_RESULTS_TABLE).join(files, SAMPLE, "left_semi")


def fill_run_stats(
    store: Store,
    sources: Mapping[str, DataFrame],
    files: DataFrame,
    alleles: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Rebuild the results table, populating each run with its sample's GC content, QC verdict and sequence type."""
    seeded_runs, genome_results = run_concurrently(
        store.spark,
        partial(seed_run_stats, store),
        partial(analyse_new_genomes, store, files, alleles),
    )
    verdicts = compute_qc_verdicts(
        sources["assembly"], sources["assembly_stats"], sources["checkm2"], thresholds
    )
    sample_results = verdicts.join(
        with_sequence_type(genome_results, profiles), SAMPLE, "full"
    )
    run_results = join_null_safe(
        seeded_runs.select(*RUN_KEY), sample_results, [SAMPLE], "left"
    )
    return store.replace(
        RUN_STATS_TABLE,
        run_results.withColumn("mlst_st", expr("string(st)")).select(
            seeded_runs.columns
        ),
    )


def merge_deliveries(
    store: Store, deliveries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Update each result column of each stored run with its latest non-null delivered value.

    The delivery time of each value is also stored, so the merge is idempotent and independent of delivery
    order and batching. Deliveries that match no stored run are upserted into ``unmatched_deliveries``.
    """
    run_stats = store.read(RUN_STATS_TABLE)
    versioned_values = deliveries.withColumn("at", delivery_order()).selectExpr(
        *RUN_KEY,
        *(
            f"nvl2({column}, struct(at, {column} AS value, scheme), NULL) AS new_{column}"
            for column in DELIVERED_COLUMNS
        ),
    )
    if LATEST_DELIVERED_TABLE in store.names():
        versioned_values = versioned_values.unionByName(
            store.read(LATEST_DELIVERED_TABLE)
        )
    latest_values = versioned_values.groupBy(*RUN_KEY).agg(
        *(F.max(f"new_{column}").alias(f"new_{column}") for column in DELIVERED_COLUMNS)
    )

    calls = latest_values.selectExpr(
        "*", "new_mlst_alleles.scheme", "new_mlst_alleles.value AS mlst_alleles"
    )
    updates = with_sequence_type(calls, profiles).drop("mlst_alleles")
    merged = join_null_safe(run_stats, updates, RUN_KEY, "left").withColumns(
        {
            column: coalesce(f"new_{column}.value", column)
            for column in DELIVERED_COLUMNS
        }
        | {"mlst_st": expr("if(new_mlst_alleles IS NULL, mlst_st, string(st))")}
    )
    unmatched = join_null_safe(deliveries, run_stats, RUN_KEY, "left_anti").distinct()
    store.commit(
        replace={
            RUN_STATS_TABLE: merged.select(run_stats.columns),
            LATEST_DELIVERED_TABLE: latest_values,
        },
        upsert={UNMATCHED_TABLE: (unmatched, ["result_id"])},
    )
    return store.read(RUN_STATS_TABLE)
