"""CLI commands. Each public function defines a subcommand, and its parameters become the options."""

from pyspark.sql import DataFrame

from samplelake.names import EXCLUDED_SPECIES, GENOME_SUFFIX, SAMPLE, WIDE_TABLE
from samplelake.plans.catalogue import curation, exports, integration, reports
from samplelake.plans.catalogue.release import publish_release
from samplelake.plans.genomes import contents, proteins
from samplelake.plans.metadata import audits, samples
from samplelake.plans.mlst import nomenclature, run_stats, work_list
from samplelake.plans.registry import checksums, downloads, registration, upkeep
from samplelake.queries import QUERIES
from samplelake.sources.filesystem import qualify_path
from samplelake.sources.folders import list_file_names, read_folder
from samplelake.sources.snapshot import read_sources, table_location
from samplelake.sources.store import Store
from samplelake.streaming import genomes as genome_streams
from samplelake.streaming import metadata as metadata_streams
from samplelake.streaming import results as result_streams
from samplelake.streaming.plumbing import read_parquet_stream


def _load_sources(store: Store, snapshot: str | None) -> integration.Sources:
    return (
        read_sources(store.spark, snapshot)
        if snapshot
        else integration.read_source_tables(store)
    )


def _read_requested_ids(store: Store, ids: str) -> DataFrame:
    return store.spark.read.text(qualify_path(ids)).toDF(SAMPLE)


def _read_batch(store: Store, folder: str) -> DataFrame:
    return store.spark.read.parquet(qualify_path(folder))


def _read_stream(store: Store, folder: str) -> DataFrame:
    """Read a Parquet folder as a stream, inferring the schema from the existing files."""
    return read_parquet_stream(store.spark, folder, _read_batch(store, folder).schema)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(qualify_path(output))
    else:
        df.show(100, truncate=60)


def attach(store, snapshot, tables):
    """Register snapshot tables in the store without copying the data."""
    store.attach({name: table_location(snapshot, name) for name in tables})


def import_sqlite(store, sqlite):
    """Load the five metadata tables from SQLite into the store."""
    integration.import_sqlite(store, sqlite)


def validate_sources(store, snapshot=None, output=None):
    """Validate the five metadata tables and store their clean and quarantined rows."""
    _write_or_show(
        audits.validate_sources(store, _load_sources(store, snapshot)), output
    )


def integrate(store, output, sqlite=None, snapshot=None, reset=False):
    """Build, store and export the wide table from SQLite files, a snapshot or, by default, the stored tables."""
    integration.integrate_sources(
        store, sqlite or _load_sources(store, snapshot), output, reset=reset
    )


def add_release(store, snapshot, release):
    """Add one release's rows from a snapshot to the stored tables and the wide table."""
    previous_sources, new_sources = integration.split_by_release(
        read_sources(store.spark, snapshot), release
    )
    integration.add_release(store, release, new_sources, previous_sources)


def curate(store, rebuild_run_stats=False, species=EXCLUDED_SPECIES, table=WIDE_TABLE):
    """Delete excluded species from a stored table."""
    curation.curate(
        store, rebuild_run_stats=rebuild_run_stats, species=species, table=table
    )


def exclude_rare_species(store, min_samples=5, output=None):
    """Delete species with too few samples from the wide table."""
    _write_or_show(curation.exclude_rare_species(store, min_samples), output)


def summarise_samples(store, snapshot=None):
    """Write the sample summary table, with one row per assembled sample."""
    samples.write_sample_summary(store, _load_sources(store, snapshot))


def species_report(store, output="outputs/reports"):
    """Write the wide table's rows per species to species_report.csv in the output folder."""
    reports.write_species_report(store, output)


def taxa_report(
    store, output="species_counts.tsv", column="species", min_count=1, in_parts=False
):
    """Count taxa in every stored table that has the given column and write the counts to one TSV file."""
    reports.write_taxa_report(
        store, output, column=column, min_count=min_count, in_parts=in_parts
    )


def describe(store, output=None):
    """Show or write the store's data dictionary."""
    dictionary_df = reports.describe_store(store, output)
    if not output:
        dictionary_df.orderBy("table_name", "ordinal").show(10_000, truncate=False)


def export(store, table, output="export.csv", gzip=False):
    """Export the wide table or the results table as CSV, and print the folder containing the part files."""
    print(exports.export_table(store, table, output, gzip=gzip))


def export_by_species(store, output):
    """Export the wide table as gzipped CSV, partitioned by species."""
    exports.export_by_species(store.read(WIDE_TABLE), output)


def publish(store, release, output, snapshot=None):
    """Publish a release end to end, or resume an interrupted one."""
    publish_release(store, _load_sources(store, snapshot), output, release)


def fetch(store, ids, base_url, folder, parallelism=None):
    """Download missing genome files without updating the registry."""
    downloads.fetch_files(
        store, _read_requested_ids(store, ids), base_url, folder, parallelism
    ).groupBy("status").count().show()


def register(store, ids, base_url, folder, lenient=False, parallelism=None):
    """Download missing genome files, checksum all requested files and upsert them into the registry."""
    requests_df = _read_requested_ids(store, ids)
    registration.register_genomes(
        store,
        requests_df,
        base_url,
        folder,
        strict=not lenient,
        parallelism=parallelism,
    )


def adopt_sidecars(store, ids, folder):
    """Upsert registry entries from the existing sidecar files in the folder."""
    registration.register_from_sidecars(store, _read_requested_ids(store, ids), folder)


def checksum(spark, folder, output=None):
    """Write a checksum sidecar for every genome file in a folder."""
    _write_or_show(checksums.checksum_folder(spark, folder), output)


def audit(store, folder, output=None):
    """Reconcile the registry with the files and sidecars in the folder."""
    files_df = read_folder(store.spark, folder)
    _write_or_show(
        upkeep.audit_registry(registration.read_registry(store), files_df, folder),
        output,
    )


def sync(store, base_url, folder, forbidden_is_missing=False, output=None):
    """Replace genome files that differ from their source."""
    _write_or_show(
        upkeep.sync_folder(
            store, base_url, folder, forbidden_is_missing=forbidden_is_missing
        ),
        output,
    )


def purge(store, folder=None, species=EXCLUDED_SPECIES, output=None):
    """Remove samples of excluded species from the runs and the registry, and list their files."""
    _write_or_show(upkeep.purge_samples(store, folder=folder, excluded=species), output)


def validate_files(store, folder):
    """Store the validation status of every genome file in a folder, and quarantine unreadable files."""
    contents.validate_files(
        store, read_folder(store.spark, folder, GENOME_SUFFIX)
    ).groupBy("status").count().show()


def load_contigs(store, folder):
    """Parse the genome files in a folder and load them into the contigs table."""
    files_df = read_folder(store.spark, folder, GENOME_SUFFIX)
    file_names = list_file_names(store.spark, folder, GENOME_SUFFIX)
    contents.load_contigs(store, files_df, file_names)


def fill_run_stats(store, table="local_files"):
    """Populate the results table from a table of packed files, using the stored metadata and MLST schemes."""
    scheme_dfs = store.read("scheme_alleles"), store.read("scheme_profiles")
    run_stats.fill_run_stats(
        store, integration.read_source_tables(store), store.read(table), *scheme_dfs
    )


def process(store, ids, base_url, folder, export, parallelism=None, output=None):
    """Fetch and register the listed genomes, compute their stats and MLST types, then populate and export the results table."""
    requests_df = _read_requested_ids(store, ids)
    _write_or_show(
        work_list.process_requests(
            store, requests_df, base_url, folder, export, parallelism=parallelism
        ),
        output,
    )


def extend_schemes(store, folder, output=None):
    """Add novel alleles and sequence types from a folder's genomes to the stored MLST schemes."""
    _write_or_show(
        nomenclature.extend_schemes(
            store, read_folder(store.spark, folder, GENOME_SUFFIX)
        ),
        output,
    )


def catalogue_proteins(store, folder, export, min_codons=30):
    """Store the candidate genes from a folder's genomes, and export their distinct proteins as FASTA."""
    proteins.build_catalogue(
        store, read_folder(store.spark, folder, GENOME_SUFFIX), export, min_codons
    )


def merge_results(store, results):
    """Merge delivered results into the results table."""
    run_stats.merge_deliveries(
        store, _read_batch(store, results), store.read("scheme_profiles")
    )


def watch_calls(store, calls, every=None):
    """Update the species report from a stream of species calls."""
    metadata_streams.maintain_species_report(
        _read_stream(store, calls), store.tables(), store, every
    ).awaitTermination()


def watch_runs(store, runs, results, every=None):
    """Update the intake totals, run queue, latest results and turnaround times from streams of runs and results."""
    runs_df = _read_stream(store, runs)
    results_df = _read_stream(store, results)
    active_queries = [
        metadata_streams.monitor_run_intake(runs_df, store, every=every),
        metadata_streams.queue_unprocessed_runs(
            runs_df, _read_batch(store, results), store, every
        ),
        result_streams.keep_latest_results(results_df, store, every),
        result_streams.measure_turnaround(runs_df, results_df, store, every=every),
    ]
    while active_queries:
        active_queries = [
            q for q in active_queries if not q.awaitTermination(timeout=1)
        ]


def watch_requests(store, requests, base_url, folder, every=None):
    """Fetch and register genomes as requests arrive."""
    requests_df = _read_stream(store, requests)
    genome_streams.register_requests(
        requests_df, store, base_url, folder, every=every
    ).awaitTermination()


def watch_folder(store, folder, every=None):
    """Compute checksums and statistics for genome files as they arrive."""
    genome_streams.ingest_genome_arrivals(folder, store, every).awaitTermination()


def superseded(store):
    """Print the folders referenced only by earlier versions of the stored tables."""
    print("\n".join(store.superseded()))


def pack_folder(spark, folder, output):
    """Pack a folder of files into a Parquet table, the format used in snapshots."""
    _write_or_show(read_folder(spark, folder), output)


def query(spark, name, snapshot, output=None):
    """Run a named query on a snapshot, and show the result or write it as Parquet."""
    _write_or_show(QUERIES[name](spark, snapshot), output)
