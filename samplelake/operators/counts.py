"""Operators for counting, ranking and profiling DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    median,
    percentile_approx,
)

from samplelake.functions.values import quoted
from samplelake.operators.frames import union_with_table_name
from samplelake.operators.joins import join_null_safe

# The quantile sketch that bounds a median has a relative rank error of at most 1 / accuracy.
# Groups with no more rows than this do not need bounds.
QUANTILE_SKETCH_ACCURACY = 10_000


def value_counts(df: DataFrame, column: str, min_count: int = 1) -> DataFrame:
    """Count the rows per value of ``column``, including null, and keep values with at least ``min_count`` rows."""
    return df.groupBy(quoted(column)).count().filter(col("count") >= min_count)


def sort_by_count_desc(counts: DataFrame, label_column: str) -> DataFrame:
    """Sort by ``count`` descending, breaking ties by ``label_column`` so that reports are deterministic."""
    return counts.orderBy(desc("count"), asc_nulls_last(quoted(label_column)))


def with_count_rank(counts: DataFrame) -> DataFrame:
    """Add ``count_rank``: one more than the number of groups with a larger count.

    A global window over all groups would move them into a single partition. This window covers only the
    distinct counts, of which ``n`` input rows can produce at most ``sqrt(2 n)``.
    """
    preceding_window = Window.orderBy(desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = counts.groupBy("count").agg(count("*").alias("groups"))
    ranks = histogram.select(
        "count",
        (coalesce(F.sum("groups").over(preceding_window), lit(0)) + 1).alias(
            "count_rank"
        ),
    )
    return join_null_safe(counts, ranks, ["count"])


def exact_medians(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Return the ``size`` and exact ``median`` of each group.

    Spark's ``median`` buffers all distinct values of a group in one task. To limit this, a quantile sketch
    first bounds the median of each large group, and values are clamped to those bounds. The median is
    unchanged, and fewer than one value in a thousand has to be buffered.
    """
    margin = 3 / QUANTILE_SKETCH_ACCURACY
    bounds = df.groupBy(group_column).agg(
        count("*").alias("_size"),
        percentile_approx(
            value_column, [0.5 - margin, 0.5 + margin], QUANTILE_SKETCH_ACCURACY
        ).alias("_bracket"),
    )
    with_bounds = join_null_safe(
        df,
        bounds.filter(col("_size") > QUANTILE_SKETCH_ACCURACY),
        [group_column],
        "left",
    )
    clamped = expr(f"least(greatest({quoted(value_column)}, _bracket[0]), _bracket[1])")
    return with_bounds.groupBy(group_column).agg(
        count("*").alias("size"), median(clamped).alias("median")
    )


def data_dictionary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its type, row count and null count, scanning each table once."""

    def profile_table(table: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"count_if({quoted(name)} IS NULL)" for name in table.columns
        )
        names, types = zip(*table.dtypes)
        return (
            table.selectExpr(
                "count(*) AS row_count", f"array({null_counts_sql}) AS nulls"
            )
            .selectExpr("row_count", "posexplode(nulls) AS (position, null_count)")
            .select(
                (col("position") + 1).alias("ordinal"),
                get(lit(list(names)), "position").alias("column_name"),
                get(lit(list(types)), "position").alias("data_type"),
                "row_count",
                "null_count",
            )
        )

    schema = "ordinal int, column_name string, data_type string, row_count long, null_count long"
    return union_with_table_name(
        spark, {name: profile_table(table) for name, table in tables.items()}, schema
    )
