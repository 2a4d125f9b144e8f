"""Test helpers for comparing results and building small inputs."""

import gzip
import io
import math
import random
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplelake.workspace import run_concurrently

FILES_SCHEMA = "file_name string, body binary, modified_at timestamp"
FIXED_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_table_rows(snapshot: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{snapshot}/{table_name}.parquet", columns=list(columns) or None)
    )


def row_multiset(data: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to twelve significant digits and treating NaNs as equal."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (data if isinstance(data, list) else collect_rows(data))
    )


def assert_same_rows(actual, expected) -> None:
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def run_sql(snapshot: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(snapshot).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, snapshot: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(snapshot, sql)
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert_same_rows(actual, expected)


def make_snapshot_test(*fixture_names: str) -> Callable:
    """Return a decorator that turns ``check(spark, snapshot)`` into a test run concurrently on each snapshot.

    Defaults to the regular, edge-case and empty snapshot fixtures.
    """

    def decorator(check: Callable[[SparkSession, str], None]) -> Callable:
        def test(spark, request):
            snapshots = map(
                request.getfixturevalue, fixture_names or ("small", "odd", "empty")
            )
            run_concurrently(
                spark, *(partial(check, spark, snapshot) for snapshot in snapshots)
            )

        return test

    return decorator


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


def read_files(folder: str | Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in Path(str(folder).removeprefix("file://")).iterdir()
    }


def random_bases(rng: random.Random, length: int, gc_content: float = 0.5) -> str:
    return "".join(
        rng.choices(
            "ACGT", [1 - gc_content, gc_content, gc_content, 1 - gc_content], k=length
        )
    )


def substitute_bases(bases: str, positions) -> str:
    mutated = list(bases)
    for position in positions:
        mutated[position] = "CGTA"["ACGT".index(mutated[position])]
    return "".join(mutated)


def mutate_bases(rng: random.Random, bases: str, num_substitutions: int) -> str:
    return substitute_bases(bases, rng.sample(range(len(bases)), num_substitutions))


def make_gzipped_fasta(*contigs: str, width: int = 60) -> bytes:
    lines = []
    for i, bases in enumerate(contigs):
        lines += [
            f">contig{i}",
            *(bases[start : start + width] for start in range(0, len(bases), width)),
        ]
    return gzip.compress("\n".join(lines).encode(), mtime=0)


def make_genome_files_df(
    spark: SparkSession, genomes: dict[str, list[str]]
) -> DataFrame:
    files = [
        (f"{sample}.fa.gz", make_gzipped_fasta(*contigs), FIXED_TIMESTAMP)
        for sample, contigs in genomes.items()
    ]
    return frame(spark, files, FILES_SCHEMA)
