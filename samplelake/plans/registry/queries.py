"""Run the registry jobs and their individual operators on a snapshot.

For jobs that need real files, the snapshot's packed folders are unpacked into scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from samplelake.functions.accessions import genome_path, is_valid_accession
from samplelake.names import GENOME_FOLDER, REGISTRY_TABLE, SAMPLE
from samplelake.operators.keyed import upsert
from samplelake.plans.registry import checksums, downloads, registration, upkeep
from samplelake.sources.folders import get_file_sizes
from samplelake.sources.snapshot import (
    open_store,
    read_table,
    read_tables,
    unpack_folders,
)
from samplelake.sources.store import Store
from samplelake.workspace import materialize, scratch_location

BASE_URL = "https://genomes.example/"


def register_genomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fetch and register all requested samples in non-strict mode, and return the registry."""
    source, folder = unpack_folders(spark, snapshot, "remote_files", "local_files")
    store = open_store(spark, snapshot, REGISTRY_TABLE)
    requests = read_table(spark, snapshot, "requests")
    return registration.register_genomes(
        store, requests, source, folder, strict=False, recorded_folder=GENOME_FOLDER
    )


def download_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the planned download action for each request."""
    requests, files = read_tables(spark, snapshot, "requests", "local_files")
    return downloads.build_download_plan(
        requests, get_file_sizes(files), BASE_URL, GENOME_FOLDER
    )


def fetch_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fetch the requested files and return each sample's status."""
    source, folder = unpack_folders(spark, snapshot, "remote_files", "local_files")
    requests = read_table(spark, snapshot, "requests")
    return downloads.fetch_files(Store.scratch(spark), requests, source, folder).drop(
        "reason"
    )


def file_checksums(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the size and checksum of every genome file at the source."""
    return checksums.checksum_folder(
        spark, *unpack_folders(spark, snapshot, "remote_files")
    )


def adopt_sidecar_checksums(spark: SparkSession, snapshot: str) -> DataFrame:
    """Import the sidecar checksums into the registry and return it."""
    [folder] = unpack_folders(spark, snapshot, "local_files")
    store = open_store(spark, snapshot, REGISTRY_TABLE)
    requests = read_table(spark, snapshot, "requests")
    return registration.register_from_sidecars(
        store, requests, folder, recorded_folder=GENOME_FOLDER
    )


def registry_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check each sample's registry row, file and sidecar for consistency."""
    return upkeep.audit_registry(
        *read_tables(spark, snapshot, REGISTRY_TABLE, "local_files"), GENOME_FOLDER
    )


def sync_genome_folder(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sync the download folder with the source and return the action taken for each genome file."""
    source, folder = unpack_folders(spark, snapshot, "remote_files", "local_files")
    return upkeep.sync_folder(
        open_store(spark, snapshot, REGISTRY_TABLE), source, folder
    )


def register_quality_cohort(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fetch and register the high-quality samples, starting from an empty folder and registry."""
    [source] = unpack_folders(spark, snapshot, "remote_files")
    cohort = materialize(
        registration.select_quality_cohort(
            *read_tables(spark, snapshot, "assembly", "checkm2", "sylph")
        )
    )
    folder = scratch_location(spark, "genomes")
    return registration.register_cohort(
        Store.scratch(spark), cohort, source, folder, recorded_folder=GENOME_FOLDER
    )


def registry_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the registered and fetchable genomes per species."""
    assembly, sylph, registry, files = read_tables(
        spark, snapshot, "assembly", "sylph", REGISTRY_TABLE, "remote_files"
    )
    return upkeep.compute_registry_coverage(
        assembly, sylph, registry, get_file_sizes(files)
    )


def purge_excluded_samples(spark: SparkSession, snapshot: str) -> DataFrame:
    """Purge the samples of excluded species and report what was deleted for each."""
    return upkeep.purge_samples(
        open_store(spark, snapshot, "sylph", "run", REGISTRY_TABLE, "local_files")
    )


def validate_accessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag whether each request's ID is a valid sample accession."""
    return read_table(spark, snapshot, "requests").select(
        "seq", SAMPLE, is_valid_accession().alias("valid")
    )


def download_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the source URL and destination path of each requested sample."""
    return downloads.build_download_manifest(
        read_table(spark, snapshot, "requests"), BASE_URL, GENOME_FOLDER
    )


def pending_downloads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the requested samples that have no non-empty file in the download folder."""
    requests, files = read_tables(spark, snapshot, "requests", "local_files")
    return downloads.find_pending_downloads(requests, get_file_sizes(files))


def checksum_sidecar_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the checksum from each sidecar in the download folder."""
    return checksums.read_sidecars(
        spark, *unpack_folders(spark, snapshot, "local_files")
    )


def attach_checksums(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each valid request with its sample's sidecar checksum, or null if there is none."""
    requests, files = read_tables(spark, snapshot, "requests", "local_files")
    valid_requests = requests.filter(is_valid_accession()).select("seq", SAMPLE)
    return checksums.attach_checksums(
        valid_requests, checksums.parse_sidecar_digests(files)
    )


def upsert_registry(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the registry after upserting each valid request's path and sidecar checksum in ``seq`` order."""
    updates = attach_checksums(spark, snapshot).withColumn(
        "file_path", genome_path(GENOME_FOLDER)
    )
    return upsert(read_table(spark, snapshot, REGISTRY_TABLE), updates, [SAMPLE], "seq")
