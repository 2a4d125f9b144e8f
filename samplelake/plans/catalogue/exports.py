"""Export stored tables as CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_distinct,
    left,
    lit,
    md5,
    regexp_replace,
)

from samplelake.names import RUN_STATS_TABLE, SAMPLE, WIDE_TABLE
from samplelake.sources.delimited import read_delimited, write_export, write_report
from samplelake.sources.filesystem import join_path
from samplelake.sources.store import Store
from samplelake.workspace import default_settings, materialize, small_file_settings

EXPORTABLE_TABLES = (WIDE_TABLE, RUN_STATS_TABLE)
FOLDER_COLUMN = "species_key"

# The leading underscore stops Spark from reading the index as a data file.
SPECIES_INDEX_FILE = "_index.csv"


def export_table(store: Store, table: str, location: str, *, gzip: bool = False) -> str:
    """Export one of the published tables and return the directory containing its CSV part files."""
    if table not in EXPORTABLE_TABLES:
        raise ValueError(
            f"{table!r} cannot be exported; choose {' or '.join(EXPORTABLE_TABLES)}"
        )
    return write_export(store.read(table), location, gzip=gzip)


def export_by_species(wide_df: DataFrame, location: str) -> DataFrame:
    """Export gzipped CSV partitioned by species, and return the index written alongside the partitions.

    The index counts are computed from the exported files. ``folder`` is relative to the versioned export directory.
    """
    # Rebalancing coalesces rare species into shared tasks and splits a skewed species across many.
    keyed_df = wide_df.withColumn(FOLDER_COLUMN, _species_key()).hint(
        "rebalance", FOLDER_COLUMN
    )
    export_dir = write_export(keyed_df, location, gzip=True, folder_by=FOLDER_COLUMN)

    spark = wide_df.sparkSession
    with default_settings(spark, small_file_settings(spark)):
        exported_df = read_delimited(spark, export_dir, keyed_df.schema)
    partition_dir = concat(lit(f"{FOLDER_COLUMN}="), FOLDER_COLUMN)
    index = materialize(
        exported_df.groupBy("species", partition_dir.alias("folder")).agg(
            count("*").alias("row_count"), count_distinct(SAMPLE).alias("samples")
        )
    )
    write_report(index.orderBy("folder"), join_path(export_dir, SPECIES_INDEX_FILE))
    return index


def _species_key() -> Column:
    """Build a filesystem-safe partition key: a readable slug plus a hash that keeps similar spellings distinct."""
    slug = left(regexp_replace("species", "[^A-Za-z0-9]+", "_"), lit(60))
    return coalesce(concat(slug, lit("-"), md5("species")), lit("no_species"))
