"""Run the streaming queries on a snapshot, using each table's files as input and stopping once all are processed."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.names import GENOME_FOLDER
from samplelake.sources.filesystem import join_path
from samplelake.sources.snapshot import read_sources, read_table, unpack_folders
from samplelake.sources.store import Store
from samplelake.streaming import genomes, metadata
from samplelake.streaming.plumbing import read_parquet_stream
from samplelake.workspace import scratch_location


def _read_table_stream(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    # The file source requires a directory or a glob. The braces make the path a glob, so single-file tables work too.
    return read_parquet_stream(
        spark,
        join_path(snapshot, f"{{{name}.parquet}}"),
        read_table(spark, snapshot, name).schema,
    )


def stream_species_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the species report after processing all species calls."""
    store = Store.scratch(spark)
    calls = _read_table_stream(spark, snapshot, "sylph")
    metadata.maintain_species_report(
        calls, read_sources(spark, snapshot), store
    ).awaitTermination()
    return store.read(metadata.SPECIES_REPORT_TABLE)


def stream_unprocessed_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the queue of short-read runs without results."""
    store = Store.scratch(spark)
    run_results = read_table(spark, snapshot, "run_results")
    metadata.queue_unprocessed_runs(
        _read_table_stream(spark, snapshot, "run"), run_results, store
    ).awaitTermination()
    return store.read(metadata.QUEUE_TABLE, or_empty=metadata.QUEUE_SCHEMA)


def stream_run_intake(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return run volume and late-arrival counts per release day and platform."""
    store = Store.scratch(spark)
    metadata.monitor_run_intake(
        _read_table_stream(spark, snapshot, "run"), store
    ).awaitTermination()
    return store.read(metadata.INTAKE_TABLE, or_empty=metadata.INTAKE_SCHEMA)


def stream_register_genomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the genome registry after processing all requests, starting from an empty folder."""
    [source] = unpack_folders(spark, snapshot, "remote_files")
    store = Store.scratch(spark)
    folder = scratch_location(spark, "genomes")
    requests = _read_table_stream(spark, snapshot, "requests")
    genomes.register_requests(
        requests, store, source, folder, recorded_folder=GENOME_FOLDER
    ).awaitTermination()
    return store.read(
        genomes.LIVE_REGISTRY_TABLE, or_empty=genomes.LIVE_REGISTRY_SCHEMA
    )


def stream_genome_arrivals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the checksum, parse status and GC content of each genome file in the watched folder."""
    [folder] = unpack_folders(spark, snapshot, "remote_files")
    store = Store.scratch(spark)
    genomes.ingest_genome_arrivals(folder, store).awaitTermination()
    return store.read(genomes.ARRIVALS_TABLE, or_empty=genomes.ARRIVALS_SCHEMA)
