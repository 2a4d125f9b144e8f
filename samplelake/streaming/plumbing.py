"""A streaming file source and exactly-once store sinks that clean up their scratch data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from samplelake.operators.frames import empty_frame
from samplelake.sources.filesystem import join_path, qualify_path
from samplelake.sources.store import Store
from samplelake.workspace import (
    SHUFFLE_PARTITIONS,
    default_settings,
    scratch_location,
    task_count,
    temporary_scratch,
)

# A backlog is processed in micro-batches of at most this many input bytes per core.
BATCH_BYTES_PER_CORE = 256 << 20

# By default Spark ignores a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "1000000d"

# Late data is never dropped, so state is never evicted and must be able to grow beyond the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that land at ``location``."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(qualify_path(location))


def write_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], dict],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch, using ``build_changes`` to get the ``Store.commit`` arguments.

    The batch ID is saved in the same commit, so replaying a batch after a restart is idempotent.
    The query processes the available data and stops, or triggers at the interval ``every`` if given.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.mark(progress_key, -1):
            # Rebind to the store's session: a stateful query's session has no AQE, so it would not split skewed joins.
            rebound_df = empty_frame(store.spark, batch_df.schema).union(batch_df)
            with temporary_scratch(store.spark):
                store.commit(
                    **build_changes(rebound_df), marks={progress_key: batch_id}
                )
        else:
            # Spark saves a batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(mode)
        .trigger(**_trigger_options(every))
    )
    with default_settings(
        store.spark,
        {**STATE_SETTINGS, SHUFFLE_PARTITIONS: str(task_count(store.spark))},
    ):
        return writer.start(checkpointLocation=join_path(store.root, "_streams", name))


def append_to_store(
    stream: DataFrame, store: Store, table: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends every row of ``stream`` to a stored table exactly once."""
    return write_to_store(
        stream,
        store,
        table,
        lambda batch_df: {"append": {table: batch_df}},
        every=every,
    )


def poll_into_store(
    store: Store, name: str, poll_changes: Callable[[], dict], every: str | None = None
) -> StreamingQuery:
    """Start a query that commits the pending changes returned by ``poll_changes``, once or at the interval ``every``.

    Progress is derived from the store's contents, so a restart at any point neither loses nor duplicates data.
    """
    progress_key = f"stream/{name}"

    def commit_pending(_batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(store.spark):
            if changes := poll_changes():
                store.commit(
                    **changes, marks={progress_key: store.mark(progress_key, -1) + 1}
                )

    rate_stream = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = rate_stream.writeStream.foreachBatch(commit_pending).trigger(
        **_trigger_options(every)
    )
    return writer.start(checkpointLocation=scratch_location(store.spark, "ticks"))


def _trigger_options(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}
