"""Helpers for aligning schemas and for unioning and filtering DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from samplelake.functions.values import quoted


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows is empty, so it can prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_table_name(
    spark: SparkSession, dfs_by_table: Mapping[str, DataFrame], schema: str
) -> DataFrame:
    """Union per-table results that share ``schema``, prepending a ``table_name`` column. Empty input gives no rows."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )
    return union_all([empty_frame(spark, f"table_name string, {schema}"), *tagged_dfs])


def pad_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Align ``df`` with the column order of ``schema``, filling missing columns with nulls."""
    return empty_frame(df.sparkSession, schema).unionByName(
        df, allowMissingColumns=True
    )


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the name of the column in ``df`` that matches ``name`` case-insensitively, or ``None``."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop the rows whose ``column`` exactly matches one of ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(~col(quoted(column)).isin(list(values)).eqNullSafe(True))
