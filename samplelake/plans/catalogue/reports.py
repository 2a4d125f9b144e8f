"""Taxon count reports and the data dictionary.

Counts over the wide table are row counts, not sample counts: a sample with multiple runs is counted multiple times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, desc

from samplelake.functions.taxonomy import extract_genus
from samplelake.functions.values import quoted
from samplelake.names import SAMPLE, WIDE_TABLE
from samplelake.operators.counts import (
    data_dictionary,
    sort_by_count_desc,
    value_counts,
)
from samplelake.operators.frames import find_column, union_with_table_name
from samplelake.plans.catalogue.integration import Sources, count_wide_rows
from samplelake.sources.delimited import write_export, write_report
from samplelake.sources.filesystem import join_path
from samplelake.sources.store import Store
from samplelake.workspace import materialize

SPECIES_REPORT_FILE = "species_report.csv"
SPECIES_REPORT_SCHEMA = "species string, count long"


def write_species_report(store: Store, folder: str) -> DataFrame:
    """Write the stored wide table's rows per species to ``species_report.csv`` and return the counts."""
    counts = materialize(
        value_counts(store.read(WIDE_TABLE), "species").toDF("species", "count")
    )
    write_report(
        sort_by_count_desc(counts, "species"), join_path(folder, SPECIES_REPORT_FILE)
    )
    return counts


def write_taxa_report(
    store: Store,
    location: str,
    *,
    column: str = "species",
    min_count: int = 1,
    in_parts: bool = False,
) -> DataFrame:
    """Write a TSV of row counts per taxon for every stored table that has ``column`` (case-insensitive).

    Single-file output is limited to one writer. For high-cardinality columns, set ``in_parts`` to write part
    files in parallel instead; the parts preserve the report's sort order.
    """
    counts_by_table = {
        name: value_counts(df, matched_col, min_count=min_count).selectExpr(
            f"string({quoted(matched_col)}) AS taxon", "count"
        )
        for name, df in store.tables().items()
        if (matched_col := find_column(df, column))
    }
    report = materialize(
        union_with_table_name(store.spark, counts_by_table, "taxon string, count long")
    )
    write_fn = write_export if in_parts else write_report
    write_fn(
        report.orderBy("table_name", desc("count"), asc_nulls_last("taxon")),
        location,
        sep="\t",
    )
    return report


def write_genus_report(
    sources: Sources, location: str, *, min_count: int = 5
) -> DataFrame:
    """Write a TSV of the wide table's row count per genus, with distinct sample and species counts."""
    genus_counts = (
        count_wide_rows(sources)
        .groupBy(extract_genus("species").alias("genus"))
        .agg(
            F.sum("rows").alias("count"),
            count_distinct(SAMPLE).alias("samples"),
            count_distinct("species").alias("species_count"),
        )
    )
    report = materialize(genus_counts.filter(col("count") >= min_count))
    write_report(sort_by_count_desc(report, "genus"), location, sep="\t")
    return report


def describe_store(store: Store, location: str | None = None) -> DataFrame:
    """Return the data dictionary for all stored tables, and write it as a TSV if ``location`` is given."""
    dictionary_df = data_dictionary(store.spark, store.tables())
    if location is not None:
        dictionary_df = materialize(dictionary_df)
        write_report(dictionary_df.orderBy("table_name", "ordinal"), location, sep="\t")
    return dictionary_df
