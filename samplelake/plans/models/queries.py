"""Queries that train a model on a snapshot and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.plans.models import assembly_quality, composition
from samplelake.sources.snapshot import read_packed_files, read_table, read_tables


def predict_qc_verdict(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each assembled sample's probability of passing manual QC."""
    tables = read_tables(
        spark, snapshot, "assembly", "assembly_stats", "checkm2", "run_results"
    )
    return assembly_quality.predict_verdicts(*tables)


def estimate_completeness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the completeness of each sample with assembly statistics."""
    return assembly_quality.estimate_completeness(
        *read_tables(spark, snapshot, "assembly_stats", "checkm2", "sylph")
    )


def predict_species_from_sequence(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each genome's species from its sequence."""
    return composition.predict_species(
        read_packed_files(spark, snapshot), read_table(spark, snapshot, "sylph")
    )


def foreign_contig_screen(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each contig and flag those likely to come from another organism."""
    return composition.screen_contigs(
        read_packed_files(spark, snapshot), read_table(spark, snapshot, "sylph")
    )
