"""End-to-end release pipeline."""

from functools import partial

from pyspark.sql import DataFrame

from samplelake.plans.catalogue.curation import curate, seed_run_stats
from samplelake.plans.catalogue.exports import EXPORTABLE_TABLES, export_table
from samplelake.plans.catalogue.integration import Sources, store_wide_table
from samplelake.plans.catalogue.reports import (
    SPECIES_REPORT_FILE,
    SPECIES_REPORT_SCHEMA,
    write_species_report,
)
from samplelake.sources.delimited import read_delimited
from samplelake.sources.filesystem import join_path
from samplelake.sources.store import Store
from samplelake.workspace import run_concurrently


def publish_release(
    store: Store, sources: Sources, output: str, release: str
) -> DataFrame:
    """Integrate, seed the run stats table, curate, report and export. Return the published species report.

    Each completed stage writes a completion marker to the store under ``release``. Rerunning the same release
    skips completed stages and runs the rest; every stage is idempotent.
    """

    def run_stage(name: str, job, *args) -> None:
        marker_key = f"release/{release}/{name}"
        if not store.mark(marker_key):
            job(store, *args)
            store.commit(marks={marker_key: True})

    run_stage("integrated", store_wide_table, sources)
    run_concurrently(
        store.spark,
        partial(run_stage, "seeded", seed_run_stats),
        partial(run_stage, "curated", curate),
    )
    export_stages = (
        partial(
            run_stage,
            f"exported {table}",
            export_table,
            table,
            join_path(output, f"{table}.csv"),
        )
        for table in EXPORTABLE_TABLES
    )
    run_concurrently(
        store.spark,
        partial(run_stage, "reported", write_species_report, output),
        *export_stages,
    )
    return read_delimited(
        store.spark, join_path(output, SPECIES_REPORT_FILE), SPECIES_REPORT_SCHEMA
    )
