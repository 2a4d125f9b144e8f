"""Entry points for the genome jobs, which run on a snapshot's source folder."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.names import GENOME_SUFFIX, REGISTRY_TABLE
from samplelake.plans.genomes import (
    clusters,
    dereplication,
    diversity,
    markers,
    neighbours,
    outbreaks,
    proteins,
    snps,
)
from samplelake.sources.folders import list_file_names, read_folder
from samplelake.sources.snapshot import (
    read_packed_files,
    read_table,
    read_tables,
    unpack_folders,
)
from samplelake.sources.store import Store
from samplelake.workspace import scratch_location


def genome_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster genomes by single linkage at a similarity threshold of 0.8."""
    return clusters.cluster_single_linkage(read_packed_files(spark, snapshot))


def cluster_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the species, studies and time span of each cluster."""
    return outbreaks.build_cluster_report(
        genome_clusters(spark, snapshot), *read_tables(spark, snapshot, "run", "sylph")
    )


def representative_genomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign each genome a representative at a similarity threshold of 0.9."""
    return dereplication.select_representatives(read_packed_files(spark, snapshot))


def cluster_snp_distances(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute pairwise SNP distances between the genomes in each cluster."""
    files = read_packed_files(spark, snapshot)
    return snps.compute_snp_distances(files, clusters.cluster_single_linkage(files))


def approx_species_kmers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the number of distinct 21-mers per species."""
    return diversity.estimate_species_kmers(
        read_packed_files(spark, snapshot), read_table(spark, snapshot, "sylph")
    )


def species_markers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the marker 21-mers that distinguish each species from the others."""
    return markers.find_species_markers(
        read_table(spark, snapshot, "remote_files"),
        read_table(spark, snapshot, "sylph"),
    )


def build_protein_catalogue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store the distinct proteins of all candidate genes and export them as FASTA."""
    files = read_packed_files(spark, snapshot)
    return proteins.build_catalogue(
        Store.scratch(spark), files, scratch_location(spark, "proteins")
    )


def similar_genome_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find genome pairs with an estimated similarity of at least 0.7."""
    return neighbours.find_similar_pairs(read_packed_files(spark, snapshot))


def nearest_registered_genome(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the nearest registered neighbour of each unregistered genome."""
    registry = read_table(spark, snapshot, REGISTRY_TABLE)
    return neighbours.find_nearest_registered(
        read_packed_files(spark, snapshot), registry
    )
