"""List, read and write flat folders of files as DataFrames.

Spark's ``binaryFile`` source keeps the whole listing in one process and silently skips empty and hidden
files, which audits need to detect. This module lists only file names, one page at a time, so no process
holds the full listing in memory. Tasks then open the files in parallel.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from samplelake.operators.tasks import for_each_row, flat_map_rows, create_task_range
from samplelake.sources.filesystem import Folder, is_local_path, qualify_path
from samplelake.workspace import materialize, scratch_location, repartition_evenly

# Maximum number of file names held in memory while listing a remote folder.
PAGE_NAMES = 200_000


def list_file_names(
    spark: SparkSession, location: str, suffix: str | tuple[str, ...] = ""
) -> DataFrame:
    """Return the ``file_name`` of every file ending in ``suffix``, distributed evenly across partitions."""
    location = qualify_path(location)

    def list_local_names(_):
        return ((name,) for name in Folder(location).names() if name.endswith(suffix))

    if is_local_path(location):
        return repartition_evenly(
            flat_map_rows(
                create_task_range(spark, 1), list_local_names, "file_name string"
            ),
            "file_name",
        )

    matching_names = (
        name
        for name in _iter_remote_file_names(spark, location)
        if name.endswith(suffix)
    )
    staging_path = scratch_location(spark, "names")
    while True:
        page = pa.table(
            {"file_name": pa.array(islice(matching_names, PAGE_NAMES), pa.string())}
        )
        spark.createDataFrame(page).write.parquet(staging_path, mode="append")
        if len(page) < PAGE_NAMES:
            return repartition_evenly(spark.read.parquet(staging_path), "file_name")


def _iter_remote_file_names(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a remote folder's file names using Hadoop's paginated listing, as PyArrow only returns full listings."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if filesystem.exists(path):
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName()


def list_folder(
    spark: SparkSession, location: str, suffix: str | tuple[str, ...] = ""
) -> DataFrame:
    """Return a materialized ``(file_name, size_bytes)`` listing, unaffected by later changes to the folder."""
    folder = Folder(location)
    names_df = list_file_names(spark, location, suffix)
    sizes_df = flat_map_rows(
        names_df,
        lambda name: [(name, folder.size(name))],
        "file_name string, size_bytes long",
    )
    return materialize(sizes_df)


def read_folder(
    spark: SparkSession, location: str, suffix: str | tuple[str, ...] = ""
) -> DataFrame:
    """Read a folder as ``(file_name, body, modified_at)`` rows, the same schema as a packed folder."""
    return read_files(list_file_names(spark, location, suffix), location)


def read_files(names_df: DataFrame, location: str) -> DataFrame:
    """Like ``read_folder``, but read only the files in ``names_df.file_name``, without listing the folder."""
    folder = Folder(location)
    return flat_map_rows(
        names_df.select("file_name"),
        lambda name: [(name, folder.read(name), folder.info(name).mtime)],
        "file_name string, body binary, modified_at timestamp",
    )


def get_file_sizes(files: DataFrame) -> DataFrame:
    """Return ``(file_name, size_bytes)`` for each file in a packed folder."""
    return files.select("file_name", length("body").cast("long").alias("size_bytes"))


def write_folder(files: DataFrame, location: str) -> str:
    """Write each ``(file_name, body)`` row as a file and return the folder's location."""
    folder = Folder(location).create()
    for_each_row(files.select("file_name", "body"), folder.write)
    return folder.location
