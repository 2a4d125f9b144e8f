"""Read SQLite tables in parallel, one rowid range per task, in read-only mode and without JDBC.

The files must be on a path mounted on every executor. A table may be sharded across several files.
"""

import math
import os
import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, suppress
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from samplelake.operators.tasks import create_task_range
from samplelake.sources.filesystem import resolve

MIN_BYTES_PER_TASK = 2 << 20
MAX_BYTES_PER_TASK = 128 << 20
ROWS_PER_BATCH = 10_000

# Maps substrings of a declared column type to Spark types. As in SQLite's type affinity
# rules, the first match wins and unmatched types are numeric.
SQLITE_TO_SPARK_TYPES = {
    "INT": "bigint",
    "CHAR": "string",
    "CLOB": "string",
    "TEXT": "string",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp",
    "DATETIME": "timestamp",
    "DATE": "date",
    "BOOL": "boolean",
}

_CONVERSION_ERRORS = (pa.ArrowException, TypeError, ValueError)


def read_sqlite(
    spark: SparkSession,
    files: Sequence[str],
    table: str,
    *,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    bytes_per_task: int = MAX_BYTES_PER_TASK,
) -> DataFrame:
    """Read every row of ``table`` from ``files`` exactly once.

    The schema follows the declared column types unless overridden in ``types``. SQLite does not enforce
    declared types, so a value that cannot be converted fails the read with an error naming the column.
    """
    file_sizes = {
        path: os.path.getsize(path)
        for path in (resolve(os.fspath(file))[1] for file in files)
    }
    bytes_per_core = sum(file_sizes.values()) // spark.sparkContext.defaultParallelism
    bytes_per_task = min(bytes_per_task, max(bytes_per_core, MIN_BYTES_PER_TASK))

    declared_types, splits = None, []
    for path, size in file_sizes.items():
        with closing(_connect(path)) as connection:
            column_types = dict(
                connection.execute(
                    "SELECT name, type FROM pragma_table_xinfo(?)", [table]
                )
            )
            if not column_types:
                continue
            if declared_types is not None and column_types != declared_types:
                raise ValueError(
                    f"table {table!r} has other columns in {path} than in the files before it"
                )
            declared_types = column_types
            num_tasks = math.ceil(size / bytes_per_task)
            splits += [
                (path, predicate)
                for predicate in _rowid_range_predicates(connection, table, num_tasks)
            ]
    if declared_types is None:
        raise LookupError(f"no SQLite file has a table {table!r}")

    spark_types = {
        name: _to_spark_type(sqlite_type)
        for name, sqlite_type in declared_types.items()
    } | dict(types or {})
    schema = StructType(
        [
            StructField(name, DataType.fromDDL(spark_types[name]))
            for name in columns or declared_types
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split_index in batch.column(0).to_pylist():
                yield from _read_range(*splits[split_index], table, arrow_schema)

    return create_task_range(spark, len(splits)).mapInArrow(read_splits, schema)


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_spark_type(sqlite_type: str) -> str:
    matches = (
        spark_type
        for substring, spark_type in SQLITE_TO_SPARK_TYPES.items()
        if substring in sqlite_type.upper()
    )
    return next(matches, "double" if sqlite_type else "string")


def _rowid_range_predicates(
    connection: sqlite3.Connection, table: str, num_tasks: int
) -> list[str]:
    """Build predicates that split a table by rowid range. Views and tables without rowids cannot be split."""
    try:
        min_rowid, max_rowid = (
            connection.execute(
                f"SELECT {aggregate}(_rowid_) FROM {_quote_identifier(table)}"
            ).fetchone()[0]
            for aggregate in ("min", "max")
        )
    except sqlite3.OperationalError:
        return ["TRUE"]
    if min_rowid is None or min_rowid == max_rowid:
        return ["TRUE"]
    step = (max_rowid - min_rowid) // num_tasks + 1
    return [
        f"_rowid_ BETWEEN {start} AND {min(start + step - 1, max_rowid)}"
        for start in range(min_rowid, max_rowid + 1, step)
    ]


def _read_range(
    path: str, predicate: str, table: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {_quote_identifier(table)} WHERE {predicate}"
    with closing(_connect(path)) as connection:
        cursor = connection.execute(query)
        while rows := cursor.fetchmany(ROWS_PER_BATCH):
            arrays = [
                _to_arrow_array(values, field, table)
                for values, field in zip(zip(*rows), schema)
            ]
            yield pa.record_batch(arrays, schema=schema)


def _to_arrow_array(values: tuple, field: pa.Field, table: str) -> pa.Array:
    """Convert a column's values to the field's type. Arrow's safe casts reject lossy conversions."""
    with suppress(*_CONVERSION_ERRORS):
        inferred_array = pa.array(values)
        # Do not cast integers to timestamps, because their time unit is ambiguous.
        if not (
            pa.types.is_timestamp(field.type)
            and pa.types.is_integer(inferred_array.type)
        ):
            return inferred_array.cast(field.type)
    try:
        return pa.array(
            [_convert_value(value, field.type) for value in values], field.type
        )
    except _CONVERSION_ERRORS as error:
        raise ValueError(
            f"column {table}.{field.name} holds a value that is not {field.type}: {error}"
        ) from None


def _convert_value(value, target_type: pa.DataType):
    """Convert one value from a mixed-format column. Timestamps without an offset are UTC, as in SQLite."""
    if pa.types.is_timestamp(target_type) and value is not None:
        return datetime.fromisoformat(value)
    return pa.scalar(value).cast(target_type).as_py()
