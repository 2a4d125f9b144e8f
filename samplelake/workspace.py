"""Scratch space on shared storage, plus helpers for materialization, partitioning and session configuration."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from samplelake.sources.filesystem import join_path, resolve

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_FOLDER = f"samplelake-{uuid.uuid4().hex}"

# The folder of the innermost ``temporary_scratch`` block.
_SCOPED_SCRATCH_FOLDER = ContextVar("block_folder", default=None)

# Reference counts per (session, setting) for the defaults applied by ``default_settings``, shared across threads.
_REF_COUNTS = Counter()
_REF_COUNT_LOCK = threading.Lock()


def _run_folder(spark: SparkSession) -> str:
    """This process's own folder inside the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="samplelake-"))
    return join_path(sc.getCheckpointDir(), _RUN_FOLDER)


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return join_path(
        _SCOPED_SCRATCH_FOLDER.get() or _run_folder(spark),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any DataFrames that read from it."""
    _remove_scratch_folder(_run_folder(spark))


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the block, and delete it and its contents on exit."""
    folder = scratch_location(spark, "block")
    token = _SCOPED_SCRATCH_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDER.reset(token)
        _remove_scratch_folder(folder)


def _remove_scratch_folder(location: str) -> None:
    filesystem, path = resolve(location)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table on shared storage and read it back.

    The copy survives executor loss and truncates the lineage. Unlike a checkpoint, it supports column
    pruning and has a measured size, so downstream joins are not planned from estimates.
    """
    return _write_and_read_back(df, scratch_location(df.sparkSession, "table"))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then clean up its shuffle files and intermediate scratch tables."""
    location = scratch_location(spark, "table")
    with temporary_scratch(spark):
        df = step()
        with default_settings(spark, {SHUFFLE_CLEANUP: "true"}):
            return _write_and_read_back(df, location)


def materialize_outputs(
    spark: SparkSession, step: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Like ``materialize_step``, for a step that returns multiple DataFrames."""
    folder = scratch_location(spark, "tables")
    with temporary_scratch(spark):
        dfs = step()
        with default_settings(spark, {SHUFFLE_CLEANUP: "true"}):
            return [
                _write_and_read_back(df, join_path(folder, f"table-{index}"))
                for index, df in enumerate(dfs)
            ]


def _write_and_read_back(df: DataFrame, location: str) -> DataFrame:
    # Spark picks broadcast joins by on-disk size, and dictionary encoding makes millions of repeated values look small.
    df.write.option("parquet.enable.dictionary", "false").parquet(
        location, compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(location)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that should use the whole cluster."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def repartition_evenly(
    df: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Hash-repartition small but compute-heavy rows, which AQE would otherwise coalesce into too few partitions.

    Partitioning by the columns directly would be optimized away after an aggregation on the same columns.
    """
    return df.repartition(tasks or task_count(df.sparkSession), xxhash64(*columns))


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding values set explicitly on the session."""
    with _REF_COUNT_LOCK:
        managed_keys = [
            key
            for key in settings
            if _REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _REF_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _REF_COUNT_LOCK:
            for key in managed_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    spark.conf.unset(key)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for listing and reading many small files, where Spark would launch one task per few files."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
