"""Tests for SimHash near-duplicate groups, checked against an all-pairs fingerprint comparison."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import format_string

from samplelake.llm import queries, simhash
from samplelake.operators.graph import connected_components
from tests.llm import brute_force
from tests.llm.texts import (
    row_multiset,
    make_documents_df,
    preserves_extra_columns,
    edge_case_documents,
    read_table_rows,
)
from tests.support import explain_plan


def test_snapshot_matches_brute_force(spark, small):
    expected = brute_force.simhash_groups(
        read_table_rows(small, "documents", "doc_id", "text")
    )
    assert row_multiset(queries.simhash_groups(spark, small)) == expected


def test_edge_case_rows_match_brute_force(spark):
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, edge_case_documents())
    )
    hex_groups_df = groups_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )
    assert row_multiset(hex_groups_df) == brute_force.simhash_groups(
        edge_case_documents()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    result = simhash.drop_near_duplicates(
        make_documents_df(spark, edge_case_documents())
    ).collect()
    assert sorted(row.doc_id or 0 for row in result) == [
        -3,
        0,
        5,
        7,
        10,
        11,
        12,
        12,
        14,
        15,
        16,
        17,
        2**40,
    ]
    assert preserves_extra_columns(result)


def test_deduplication_shuffles_text_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain_plan(
        simhash.drop_near_duplicates(
            make_documents_df(spark, [(1, "one"), (2, "two")])
        ),
        "formatted",
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*(row|valueWithExtremumOrdering)#", plan))
        == 1
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 2)
    rng = random.Random(3)
    fingerprints = {
        0xF0E1D2C3B4A59687 ^ sum(1 << bit for bit in rng.sample(range(64), 2 + n % 4))
        for n in range(300)
    }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    components = defaultdict(set)
    for row in connected_components(simhash.near_duplicate_edges(signed_df)).collect():
        components[row.component].add(row.node % 2**64)
    expected = [
        members for members in brute_force.components(fingerprints) if len(members) > 1
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_rejects_hamming_distance_above_index_limit(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicate_edges(spark.range(1).toDF("fingerprint"), 5)
