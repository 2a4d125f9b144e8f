"""Apply a Python function to rows that each represent a unit of work, such as a file to read or download."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplelake.workspace import default_settings

# Output is flushed to Spark once this many rows, or this many characters and array elements, are buffered.
MAX_BATCH_ROWS = 10_000
MAX_BATCH_ITEMS = 8 << 20


def create_task_range(spark: SparkSession, num_tasks: int) -> DataFrame:
    """Return the IDs ``0`` to ``num_tasks - 1`` as ``task``, one per partition, to drive a parallel reader.

    Spark estimates a DataFrame's size from its source. With ``spark.range`` it would assume that the tasks'
    output is tiny and broadcast it. These rows are not inlined in the plan, so their size is treated as unknown.
    """
    with default_settings(
        spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}
    ):
        task_ids = spark.createDataFrame(
            pa.table({"task": pa.array(range(num_tasks), pa.int32())})
        )
    return task_ids.repartitionById(num_tasks, "task") if num_tasks > 1 else task_ids


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row and return a DataFrame of all the rows it produces.

    Input and output are transferred as Arrow batches. Output batches are limited by size, because a small
    input row can expand into a whole genome.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_items = [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                for row in func(*values):
                    buffer.append(row)
                    num_items += sum(
                        len(value) for value in row if hasattr(value, "__len__")
                    )
                    if len(buffer) >= MAX_BATCH_ROWS or num_items >= MAX_BATCH_ITEMS:
                        yield to_record_batch(buffer)
                        buffer, num_items = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` with the values of each row. It must be idempotent, as Spark may retry a task."""

    def apply_action(*values):
        action(*values)
        return []

    flat_map_rows(df, apply_action, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()
