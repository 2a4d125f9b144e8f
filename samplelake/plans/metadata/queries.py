"""Entry points for running the metadata audits and analyses on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.plans.metadata import (
    audits,
    estimates,
    quality,
    releases,
    samples,
    species,
)
from samplelake.sources.snapshot import read_sources, read_table, read_tables
from samplelake.sources.store import Store


def validate_sources(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the invalid, duplicate and clean rows in each metadata table."""
    return audits.validate_sources(Store.scratch(spark), read_sources(spark, snapshot))


def join_coverage_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the join keys that the integration would drop, leave incomplete or fan out."""
    return audits.audit_join_coverage(read_sources(spark, snapshot))


def conflicting_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find conflicting values in the tables that should have one row per sample."""
    table_names = ("assembly", "assembly_stats", "checkm2")
    return audits.find_conflicting_values(
        dict(zip(table_names, read_tables(spark, snapshot, *table_names)))
    )


def linked_samples(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group samples that share runs or reads and therefore represent the same isolate."""
    return audits.linked_samples(read_table(spark, snapshot, "run"))


def sample_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write and return the summary table, with one row per assembled sample."""
    return samples.write_sample_summary(
        Store.scratch(spark), read_sources(spark, snapshot)
    )


def run_species_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join each run to the species detected in it."""
    return samples.join_run_species(*read_tables(spark, snapshot, "run", "sylph"))


def sequencing_depth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the sequencing depth of each sample."""
    return samples.compute_sequencing_depth(
        *read_tables(spark, snapshot, "run", "assembly_stats")
    )


def species_name_variants(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find species names with multiple spellings."""
    return species.find_name_variants(read_table(spark, snapshot, "sylph"))


def taxon_rank_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rows, runs and samples per taxon at every rank."""
    return species.count_by_taxon_rank(read_table(spark, snapshot, "sylph"))


def species_growth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count new and cumulative samples per species and month."""
    return species.compute_monthly_growth(*read_tables(spark, snapshot, "run", "sylph"))


def mixed_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find runs in which a second species accounts for at least 5% of the reads."""
    return species.find_mixed_runs(read_table(spark, snapshot, "sylph"))


def declared_vs_observed_species(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare declared scientific names with the detected species."""
    return species.compare_declared_to_observed(
        *read_tables(spark, snapshot, "assembly", "sylph")
    )


def species_cooccurrence(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find pairs of species detected in the same samples."""
    return species.compute_cooccurrence(read_table(spark, snapshot, "sylph"))


def qc_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the QC verdict for each assembled sample."""
    return quality.compute_qc_verdicts(
        *read_tables(spark, snapshot, "assembly", "assembly_stats", "checkm2")
    )


def best_genomes_per_species(spark: SparkSession, snapshot: str) -> DataFrame:
    """Select the ten highest-quality assemblies per species."""
    return quality.select_top_genomes(
        *read_tables(spark, snapshot, "assembly", "checkm2", "sylph")
    )


def genome_size_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find assemblies whose length is an outlier for their species."""
    return quality.find_size_outliers(
        *read_tables(spark, snapshot, "assembly_stats", "sylph")
    )


def study_quality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise assembly quality and species diversity per study."""
    return quality.summarise_study_quality(
        *read_tables(spark, snapshot, "run", "checkm2", "sylph")
    )


def release_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarise the samples and species added by each release."""
    return releases.summarise_releases(read_sources(spark, snapshot))


def approx_species_samples(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct samples per species, by release and overall."""
    store = Store.scratch(spark)
    estimates.update_sample_sketches(
        store, *read_tables(spark, snapshot, "assembly", "sylph")
    )
    return estimates.estimate_distinct_samples(store)


def approx_assembly_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate quantiles of length, contig count and N50 per species."""
    return estimates.estimate_assembly_quantiles(
        *read_tables(spark, snapshot, "assembly_stats", "sylph")
    )
