"""Query entry points that run the catalogue jobs and their individual operators on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.names import (
    EXCLUDED_SPECIES,
    RUN_STATS_SCHEMA,
    SAMPLE,
    SOURCE_TABLES,
    WIDE_TABLE,
)
from samplelake.operators import frames
from samplelake.operators.counts import (
    sort_by_count_desc,
    value_counts,
    with_count_rank,
)
from samplelake.operators.joins import left_join_chain
from samplelake.plans.catalogue import curation, exports, integration, release, reports
from samplelake.sources.delimited import read_delimited, write_export
from samplelake.sources.filesystem import join_path
from samplelake.sources.snapshot import (
    open_store,
    read_sources,
    read_table,
    read_tables,
)
from samplelake.sources.store import Store
from samplelake.workspace import run_concurrently, scratch_location

LATEST_RELEASE = "r6"


def _build_integrated_store(spark: SparkSession, snapshot: str) -> Store:
    store = Store.scratch(spark)
    store.commit(
        replace={
            WIDE_TABLE: integration.join_source_tables(read_sources(spark, snapshot))
        }
    )
    return store


def _build_report_store(spark: SparkSession, snapshot: str, *more_tables: str) -> Store:
    store = open_store(spark, snapshot, *SOURCE_TABLES, *more_tables)
    store.commit(
        replace={
            WIDE_TABLE: integration.join_source_tables(
                integration.read_source_tables(store)
            )
        }
    )
    return store


def _output_path(spark: SparkSession, name: str) -> str:
    return join_path(scratch_location(spark, "output"), name)


def _round_trip_export(
    table: DataFrame, *, sep: str = ",", gzip: bool = False
) -> DataFrame:
    spark = table.sparkSession
    export_dir = write_export(
        table, scratch_location(spark, "export"), sep=sep, gzip=gzip
    )
    return read_delimited(spark, export_dir, table.schema, sep)


def build_wide_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build and store the wide table, export it as CSV and gzipped CSV, and return it."""
    return integration.integrate_sources(
        Store.scratch(spark),
        read_sources(spark, snapshot),
        _output_path(spark, "wide.csv"),
    )


def seed_run_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the run stats table with one placeholder row per sample and run."""
    return curation.seed_run_stats(open_store(spark, snapshot, "run"))


def curate_database(spark: SparkSession, snapshot: str) -> DataFrame:
    """Delete the excluded species from the stored wide table and return the result."""
    return curation.curate(_build_integrated_store(spark, snapshot))


def exclude_rare_species(spark: SparkSession, snapshot: str) -> DataFrame:
    """Delete species with fewer than five samples and return the deleted row counts per sample."""
    return curation.exclude_rare_species(_build_integrated_store(spark, snapshot))


def species_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the wide table's row count per species, with its rank."""
    counts = reports.write_species_report(
        _build_report_store(spark, snapshot), scratch_location(spark, "output")
    )
    return with_count_rank(counts)


def taxa_report_all_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rows per species in every stored table that has a species column."""
    store = _build_report_store(spark, snapshot, "scheme_profiles")
    return reports.write_taxa_report(store, _output_path(spark, "species_counts.tsv"))


def genus_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count wide table rows, samples and species per genus, for genera with at least five rows."""
    return reports.write_genus_report(
        read_sources(spark, snapshot), _output_path(spark, "genus_counts.tsv")
    )


def describe_database(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the data dictionary for the metadata tables and the genome registry."""
    store = open_store(spark, snapshot, *SOURCE_TABLES, "genomes")
    return reports.describe_store(store, _output_path(spark, "dictionary.tsv"))


def export_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the wide table as CSV and read it back."""
    store = _build_integrated_store(spark, snapshot)
    export_dir = exports.export_table(
        store, WIDE_TABLE, _output_path(spark, "export.csv")
    )
    return read_delimited(spark, export_dir, store.read(WIDE_TABLE).schema)


def export_by_species(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export the wide table partitioned by species and return the export index."""
    wide_df = integration.join_source_tables(read_sources(spark, snapshot))
    return exports.export_by_species(wide_df, scratch_location(spark, "export"))


def publish_release(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the full release pipeline and return the published species report."""
    output_dir = scratch_location(spark, "output")
    return release.publish_release(
        Store.scratch(spark), read_sources(spark, snapshot), output_dir, LATEST_RELEASE
    )


def refresh_wide_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the wide table from the previous releases, then incrementally add the latest release."""
    store = Store.scratch(spark)
    previous_sources, new_sources = integration.split_by_release(
        read_sources(spark, snapshot), LATEST_RELEASE
    )
    integration.store_wide_table(store, previous_sources)
    return integration.add_release(store, LATEST_RELEASE, new_sources, previous_sources)


def wide_table_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the samples whose wide table rows changed in the latest release."""
    sources = read_sources(spark, snapshot)
    previous_sources, _ = integration.split_by_release(sources, LATEST_RELEASE)
    store = Store.scratch(spark)
    before_df, after_df = run_concurrently(
        spark,
        lambda: store.replace(
            f"{WIDE_TABLE}_before", integration.join_source_tables(previous_sources)
        ),
        lambda: store.replace(WIDE_TABLE, integration.join_source_tables(sources)),
    )
    return integration.find_changed_samples(before_df, after_df)


def left_join_suffix_both(spark: SparkSession, snapshot: str) -> DataFrame:
    """Left join assemblies to their stats, suffixing conflicting column names on both sides."""
    assembly, stats = read_tables(spark, snapshot, "assembly", "assembly_stats")
    return left_join_chain(
        assembly, [(stats, integration.JOIN_SUFFIXES["assembly_stats"])], SAMPLE
    )


def left_join_suffix_right(spark: SparkSession, snapshot: str) -> DataFrame:
    """Left join assemblies to their runs, suffixing conflicting column names on the right side only."""
    assembly, run = read_tables(spark, snapshot, "assembly", "run")
    return left_join_chain(assembly, [(run, integration.JOIN_SUFFIXES["run"])], SAMPLE)


def table_scan_or_empty(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the stored run table, or return an empty DataFrame if it does not exist."""
    return open_store(spark, snapshot, "run").read(
        "run", or_empty=curation.RUN_KEY_SCHEMA
    )


def project_run_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Select the (sample, run) key of every run row, including duplicates."""
    return curation.read_run_keys(open_store(spark, snapshot, "run"))


def distinct_run_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct (sample, run) pairs."""
    return curation.deduplicate_run_keys(read_table(spark, snapshot, "run"))


def union_pad_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Pad the distinct (sample, run) pairs with null columns to match the run stats schema."""
    return frames.pad_to_schema(distinct_run_pairs(spark, snapshot), RUN_STATS_SCHEMA)


def union_tagged(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rows per sample in each metadata table and union the results with a ``table_name`` column."""
    counts_by_table = {
        name: value_counts(df, SAMPLE)
        for name, df in read_sources(spark, snapshot).items()
    }
    return frames.union_with_table_name(
        spark, counts_by_table, f"{SAMPLE} string, count long"
    )


def exclude_species(spark: SparkSession, snapshot: str) -> DataFrame:
    """Filter the excluded species out of the species calls. Calls with a null species are kept."""
    return frames.exclude_values(
        read_table(spark, snapshot, "sylph"), "species", EXCLUDED_SPECIES
    )


def replace_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite the stored run table with its deduplicated rows and return the result."""
    store = open_store(spark, snapshot, "run")
    return store.replace("run", store.read("run").distinct())


def taxon_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count calls per species."""
    return value_counts(read_table(spark, snapshot, "sylph"), "species")


def taxon_counts_min(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count calls per species, for species with at least five calls."""
    return value_counts(read_table(spark, snapshot, "sylph"), "species", min_count=5)


def order_by_count(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return ranked call counts per species, sorted by count descending."""
    return sort_by_count_desc(with_count_rank(taxon_counts(spark, snapshot)), "species")


def csv_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Round-trip the assembly table through CSV."""
    return _round_trip_export(read_table(spark, snapshot, "assembly"))


def csv_gzip_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Round-trip the run table through gzipped CSV."""
    return _round_trip_export(read_table(spark, snapshot, "run"), gzip=True)


def tsv_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Round-trip the assembly stats table through TSV."""
    return _round_trip_export(read_table(spark, snapshot, "assembly_stats"), sep="\t")
