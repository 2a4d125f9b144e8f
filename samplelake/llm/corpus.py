"""Shared helpers for the text operators: document keys, Arrow UDF wrappers and text spans.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Both may be null or non-unique. A document
is identified by its id and text together, so duplicate rows count as one document and each gets its result.
Documents are ordered by id, nulls last, with ties broken by a hash of the text.
"""

import ctypes
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from samplelake.workspace import SHUFFLE_CLEANUP, default_settings, materialize

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

MAX_DOC_ID = 2**63 - 1
SPANS_TYPE = "array<struct<start: long, stop: long>>"


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Return the document's identity and sort key: ``struct(id, twin)``, where ``twin`` is the text hash."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), xxhash64(utf8_bytes()).alias("twin"))


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space, clean up its upstream shuffle files, and read it back."""
    with default_settings(df.sparkSession, {SHUFFLE_CLEANUP: "true"}):
        return materialize(df)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results_df`` on ``key`` and add ``build_fields(result)``. ``result`` is null for unmatched rows."""
    temp_col = _temp_column_name()
    joined_df = df.join(
        results_df.select(F.struct("*").alias(temp_col)),
        key == col(temp_col)["key"],
        "left",
    )
    return with_struct_fields(joined_df, build_fields(col(temp_col))).drop(temp_col)


def make_batch_udf(
    spark: SparkSession, func_factory: Callable[[], Callable], schema: str
) -> Callable[[Column], Column]:
    """Create a UDF that processes Arrow batches and returns a struct of ``schema``.

    ``func_factory`` is called once per task. It returns a function that maps an Arrow array to one tuple per
    value, or to a struct array.
    """
    _limit_arrow_batch_size(spark)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            result = func(batch)
            yield (
                result.cast(arrow_type)
                if isinstance(result, pa.Array)
                else pa.array(result, arrow_type)
            )
        del func
        release_memory()

    # Mark the UDF nondeterministic, or Spark may evaluate it once for a filter and again for the output.
    return arrow_udf(process_batches, struct_type).asNondeterministic()


def make_scalar_udf(
    spark: SparkSession, func: Callable[..., tuple], schema: str
) -> Callable[[Column], Column]:
    """Create a UDF like ``make_batch_udf`` from a function that takes a single value."""
    return make_batch_udf(
        spark,
        lambda: lambda batch: [func(value) for value in batch.to_pylist()],
        schema,
    )


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It takes one list per column and yields the columns of output batches."""
    _limit_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(*(column.to_pylist() for column in batch.columns)):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_batches, struct_type)


def release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over all preceding rows. ``order_by`` must be a unique sort key.

    Rows are range-partitioned on the full sort key, so a hot value in the leading columns does not cause skew.
    Only the per-partition subtotals are summed in a single task and broadcast.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), "_weight": weight}
    )
    partitioned_df = stage(partitioned_df)
    subtotals_df = partitioned_df.groupBy("_range").agg(
        F.sum("_weight").alias("_total")
    )
    offsets_df = subtotals_df.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _base"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_total = (
        col("_base") + F.sum("_weight").over(running_window) - col("_weight")
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, preceding_total.alias("before")
    )


def with_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``before``, the zero-based global row index. ``order_by`` must be a unique sort key.

    Rows are numbered during the sort, so they are shuffled only once however often the result is read.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = stage(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    sizes_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    offsets_df = sizes_df.selectExpr(
        "_range", "sum(_size) OVER (ORDER BY _range) - _size - _first AS _base"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, expr("_base + _row AS before")
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(key, start, stop)`` rows into ``(key, spans)``, sorted by start."""
    document_window = Window.partitionBy("key").orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        col("start") > coalesce(max_previous_stop, lit(-1)), col("start")
    )
    merged_df = spans_df.withColumn("opening", new_span_start).select(
        "key", F.max("opening").over(document_window).alias("start"), "stop"
    )
    merged_df = merged_df.groupBy("key", "start").agg(F.max("stop").alias("stop"))
    return merged_df.groupBy("key").agg(
        sort_array(collect_list(F.struct("start", "stop")))
        .cast(SPANS_TYPE)
        .alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``data``. The spans must be sorted and disjoint."""
    gap_starts = array_prepend(spans["stop"], lit(0).cast("long"))
    gap_stops = array_append(spans["start"], length(data).cast("long"))

    def extract_gaps(bound_data: Column) -> Column:
        return zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: substring(bound_data, start + 1, stop - start).cast(
                "string"
            ),
        )

    # Bind ``data`` to a lambda variable so that Spark does not re-evaluate it for every gap.
    return array_join(transform(array(data), extract_gaps)[0], "").cast("binary")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session sets a size, since Python needs many times a text's size in memory."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "2m")
