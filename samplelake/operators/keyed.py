"""Deduplicate and upsert by key, with row-level last-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from samplelake.functions.values import quoted
from samplelake.operators.joins import join_null_safe


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    values = struct(*(quoted(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, order_by).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Insert or replace rows by key. The update with the greatest ``order_by`` wins, including its null values."""
    latest = latest_per_key(updates, keys, order_by).select(
        *map(quoted, target.columns)
    )
    return join_null_safe(target, latest.select(*keys), keys, "left_anti").unionByName(
        latest
    )
