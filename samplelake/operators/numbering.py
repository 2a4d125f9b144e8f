"""Assign consecutive row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from samplelake.operators.joins import join_null_safe
from samplelake.workspace import materialize


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add a 1-based row ``number`` within each group, ordered by ``order_col``, which must be unique per group.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned, numbered
    within each partition, and offset by the group's row count in the preceding partitions.
    """
    range_keys = [*group_cols, "_range"]
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(count("*").alias("_rows"))
        .select(*range_keys, preceding_rows.alias("_start"))
    )
    row_number = col("_start") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(order_col)
    )
    return join_null_safe(partitioned, offsets, range_keys).select(
        *df.columns, row_number.alias("number")
    )
