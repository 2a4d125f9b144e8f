"""Read snapshots: folders of Parquet tables laid out as ``<snapshot>/<name>.parquet``.

Folders of files are packed into ``(file_name, body, modified_at)`` tables, which also avoids the overhead
of storing millions of small files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from samplelake.names import SOURCE_TABLES
from samplelake.sources.filesystem import join_path, qualify_path, resolve
from samplelake.sources.folders import write_folder
from samplelake.sources.store import Store
from samplelake.workspace import run_concurrently, scratch_location

# Packed folders are repartitioned before parsing only if they have fewer than this many bytes per core.
REPARTITION_MAX_BYTES_PER_CORE = 128 << 20


def table_location(snapshot: str, name: str) -> str:
    """Return the path of a table in a snapshot."""
    return join_path(qualify_path(snapshot), f"{name}.parquet")


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read one table from a snapshot."""
    return spark.read.parquet(table_location(snapshot, name))


def read_tables(spark: SparkSession, snapshot: str, *names: str) -> list[DataFrame]:
    """Read several snapshot tables concurrently and return them in the order of ``names``."""
    return run_concurrently(
        spark, *(partial(read_table, spark, snapshot, name) for name in names)
    )


def read_sources(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """Return the five source metadata tables, keyed by name."""
    return dict(zip(SOURCE_TABLES, read_tables(spark, snapshot, *SOURCE_TABLES)))


def read_packed_files(
    spark: SparkSession, snapshot: str, name: str = "remote_files"
) -> DataFrame:
    """Read a packed folder, partitioned across all cores. Large tables already are, so they are not shuffled."""
    files_df = read_table(spark, snapshot, name)
    num_cores = spark.sparkContext.defaultParallelism
    input_files = files_df.inputFiles()
    if len(input_files) >= num_cores:
        return files_df
    total_bytes = sum(
        filesystem.get_file_info(path).size or 0
        for filesystem, path in map(resolve, input_files)
    )
    return (
        files_df.repartition(num_cores, "file_name")
        if total_bytes < num_cores * REPARTITION_MAX_BYTES_PER_CORE
        else files_df
    )


def unpack_folders(spark: SparkSession, snapshot: str, *names: str) -> list[str]:
    """Extract packed folders to scratch space and return their locations."""

    def unpack(name: str) -> str:
        return write_folder(
            read_packed_files(spark, snapshot, name), scratch_location(spark, name)
        )

    return run_concurrently(spark, *(partial(unpack, name) for name in names))


def open_store(spark: SparkSession, snapshot: str, *names: str) -> Store:
    """Create a scratch store initialized with the given tables. The snapshot itself is never modified."""
    return Store.scratch(spark).attach(
        {name: table_location(snapshot, name) for name in names}
    )
