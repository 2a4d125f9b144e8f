"""Entry points for running the MLST typing and results jobs against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.names import (
    ALLELES_TABLE,
    GENOME_FOLDER,
    PROFILES_TABLE,
    REGISTRY_TABLE,
)
from samplelake.plans.catalogue.curation import seed_run_stats
from samplelake.plans.mlst import (
    calling,
    nomenclature,
    population,
    run_stats,
    work_list,
)
from samplelake.sources.snapshot import (
    open_store,
    read_packed_files,
    read_table,
    read_tables,
    unpack_folders,
)
from samplelake.workspace import scratch_location


def allele_search(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find every exact match of a known allele in each genome."""
    return calling.find_allele_hits(
        read_packed_files(spark, snapshot),
        read_table(spark, snapshot, "scheme_alleles"),
    )


def mlst_typing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each genome's scheme, allele calls and sequence type."""
    alleles, profiles = read_tables(
        spark, snapshot, "scheme_alleles", "scheme_profiles"
    )
    return calling.type_genomes(read_packed_files(spark, snapshot), alleles, profiles)


def mlst_novel_alleles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find loci that are one or two substitutions away from the nearest known allele."""
    return calling.find_novel_alleles(
        read_packed_files(spark, snapshot),
        read_table(spark, snapshot, "scheme_alleles"),
    )


def extend_typing_schemes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Add the collection's novel alleles and sequence types to the schemes, and return each genome's type."""
    store = open_store(spark, snapshot, ALLELES_TABLE, PROFILES_TABLE)
    return nomenclature.extend_schemes(store, read_packed_files(spark, snapshot))


def process_requested_genomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Download, register, analyse and type the requested genomes, and return each sample's status and results."""
    source, folder = unpack_folders(spark, snapshot, "remote_files", "local_files")
    store = open_store(
        spark, snapshot, REGISTRY_TABLE, "run", ALLELES_TABLE, PROFILES_TABLE
    )
    requests = read_table(spark, snapshot, "requests")
    export_path = scratch_location(spark, "export")
    return work_list.process_requests(
        store, requests, source, folder, export_path, recorded_folder=GENOME_FOLDER
    )


def fill_run_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Populate the results table from the genomes and their quality metrics."""
    store = open_store(spark, snapshot, "run", "assembly", "assembly_stats", "checkm2")
    alleles, profiles = read_tables(
        spark, snapshot, "scheme_alleles", "scheme_profiles"
    )
    return run_stats.fill_run_stats(
        store, store.tables(), read_packed_files(spark, snapshot), alleles, profiles
    )


def merge_run_results(spark: SparkSession, snapshot: str) -> DataFrame:
    """Seed the results table and merge the lab deliveries into it."""
    store = open_store(spark, snapshot, "run")
    seed_run_stats(store)
    return run_stats.merge_deliveries(
        store, *read_tables(spark, snapshot, "run_results", "scheme_profiles")
    )


def sequence_type_frequencies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count samples per allele profile in each scheme."""
    return population.compute_sequence_type_frequencies(
        *read_tables(spark, snapshot, "run_results", "scheme_profiles")
    )


def locus_diversity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute Simpson's diversity index per scheme and locus."""
    return population.compute_locus_diversity(
        read_table(spark, snapshot, "run_results")
    )


def discordant_samples(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find samples whose deliveries have conflicting allele profiles."""
    return population.find_discordant_samples(
        read_table(spark, snapshot, "run_results")
    )


def clonal_complexes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group allele profiles into clonal complexes connected by single-locus variants."""
    return population.clonal_complexes(read_table(spark, snapshot, "run_results"))


def profile_spanning_forest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the minimum spanning forest of the allele profiles."""
    return population.build_minimum_spanning_forest(
        read_table(spark, snapshot, "run_results")
    )
