"""Tests that joins emit each result row exactly once and distribute hot keys across partitions."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from samplelake.operators.joins import join_null_safe, left_join_chain, tiled_join
from tests.support import assert_same_rows, frame, explain_plan, collect_rows

SUFFIXES = [("_x", "_y"), ("", "_second"), ("", "_third")]


def partition_sizes(df) -> list[int]:
    return [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]


@pytest.mark.parametrize("cell_rows", [2, 40, 100_000])
def test_left_join_chain_matches_pandas_merge_for_any_cell_size(spark, cell_rows):
    rng = random.Random(cell_rows)
    keys = ["hot"] * 5 + [None] * 3 + ["", "a", "A", "a ", "b", "c", "d", "e", "f"]
    tables = [
        [(rng.choice(keys), rng.choice("vwxyz")) for _ in range(24)] for _ in range(4)
    ]

    expected = pd.DataFrame(tables[0], columns=["key", "note"])
    for rows, suffixes in zip(tables[1:], SUFFIXES):
        expected = expected.merge(
            pd.DataFrame(rows, columns=["key", "note"]),
            "left",
            "key",
            suffixes=suffixes,
        )
    left_df, *right_dfs = (
        frame(spark, rows, "key string, note string") for rows in tables
    )
    joined_df = left_join_chain(
        left_df, list(zip(right_dfs, SUFFIXES)), "key", cell_rows=cell_rows
    )

    assert (
        joined_df.columns
        == list(expected.columns)
        == ["key", "note_x", "note_y", "note", "note_third"]
    )
    assert_same_rows(
        joined_df, list(expected.where(expected.notna(), None).itertuples(index=False))
    )


def test_duplicate_right_rows_are_distributed_across_partitions(spark):
    left_df = spark.range(100).selectExpr("id AS key")
    duplicates_df = spark.range(0, 64_000, numPartitions=1).selectExpr(
        "0L AS key", "'same' AS value"
    )
    sizes = partition_sizes(
        left_join_chain(left_df, [(duplicates_df, ("", ""))], "key", cell_rows=500)
    )
    assert sum(sizes) == 64_099 and max(sizes) < sum(sizes) / 2


def test_null_key_matching_can_be_disabled(spark):
    df = frame(spark, [(None, 1)], "key string, value int")
    assert collect_rows(left_join_chain(df, [(df, SUFFIXES[0])], "key")) == [
        (None, 1, 1)
    ]
    assert collect_rows(
        left_join_chain(df, [(df, SUFFIXES[0])], "key", match_null_keys=False)
    ) == [(None, 1, None)]


@pytest.mark.parametrize("cell_rows", [1, 100])
def test_column_names_collide_case_insensitively_and_allow_special_characters(
    spark, cell_rows
):
    left_df = frame(
        spark, [("k", 1, 2)] * 2, "key string, Species int, `size (k.b)` int"
    )
    right_df = frame(spark, [("k", 3)], "key string, species int")
    joined_df = left_join_chain(
        left_df, [(right_df, ("", "_right"))], "key", cell_rows=cell_rows
    )
    assert joined_df.columns == ["key", "Species", "size (k.b)", "species_right"]
    assert collect_rows(joined_df) == [("k", 1, 2, 3)] * 2


def test_column_collision_after_suffixing_raises(spark):
    left_df = frame(spark, [], "key string, note string, note_right string")
    with pytest.raises(ValueError, match="note_right"):
        left_join_chain(left_df, [(left_df.drop("note_right"), ("", "_right"))], "key")


@pytest.mark.parametrize("tile_rows", [3, 256])
def test_tiled_join_emits_each_match_once(spark, tile_rows):
    rng = random.Random(1)
    left_rows, right_rows = (
        [(rng.choice([None, 1, 1, 1, 2, n]), n) for n in range(size)]
        for size in (60, 25)
    )
    input_dfs = frame(spark, left_rows, "key int, a int"), frame(
        spark, right_rows, "key int, b int"
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key
    ]
    assert_same_rows(tiled_join(*input_dfs, "key", ("a", "b"), tile_rows), expected)


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    hot_key_df = spark.range(600).selectExpr("1 AS key", "id")
    sizes = partition_sizes(
        tiled_join(
            hot_key_df.toDF("key", "a"),
            hot_key_df.toDF("key", "b"),
            "key",
            ("a", "b"),
            50,
        )
    )
    assert sum(sizes) == 600**2 and max(sizes) < sum(sizes) / 2


def test_join_to_own_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "if(id < 500, id, 0) AS key", "id"
    )
    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(collect_rows(joined_df)) == 50_000
    assert "skew=true" in explain_plan(joined_df)
