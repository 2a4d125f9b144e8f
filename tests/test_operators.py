"""Tests for the graph, counting and keyed operators on small inputs."""

import random
import statistics

import pytest

from samplelake.operators.counts import exact_medians, value_counts, with_count_rank
from samplelake.operators.frames import exclude_values, union_with_table_name
from samplelake.operators.graph import (
    connected_components,
    greedily_covered,
    minimum_spanning_forest,
)
from samplelake.operators.keyed import upsert
from tests import brute_force
from tests.support import assert_same_rows, frame


@pytest.fixture(scope="module")
def graph():
    """Return edges ``(weight, a, b)`` with ``a < b`` for a long chain, a star and a random graph."""
    rng = random.Random(1)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    star_edges = [("hub", f"s{n}") for n in range(80)]
    random_edges = [
        (f"t{src}", f"t{dst}")
        for src, dst in (rng.sample(range(120), 2) for _ in range(200))
    ]
    unique_edges = sorted(
        {
            tuple(sorted(edge))
            for edge in [
                *chain_edges,
                *star_edges,
                *random_edges,
                ("", "é"),
                ("z", "🧫"),
            ]
        }
    )
    return [(rng.randint(1, 3), *edge) for edge in unique_edges]


@pytest.fixture
def edges(spark, graph):
    return frame(spark, graph, "weight int, a string, b string")


@pytest.mark.parametrize("local_edges", [20, 10_000])
def test_connected_components(graph, edges, local_edges):
    components = brute_force.components(
        {node for edge in graph for node in edge[1:]}, [edge[1:] for edge in graph]
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(connected_components(edges, local_edges), expected)


@pytest.mark.parametrize("local_edges", [60, 10_000])
def test_minimum_spanning_forest(graph, edges, local_edges):
    assert_same_rows(
        minimum_spanning_forest(edges, local_edges), brute_force.spanning_forest(graph)
    )


@pytest.mark.parametrize("local_edges", [60, 10_000])
def test_greedy_cover(graph, edges, local_edges):
    covered = set()
    for node in sorted({edge[2] for edge in graph}):
        if any(dst == node and src not in covered for _, src, dst in graph):
            covered.add(node)
    assert_same_rows(
        greedily_covered(edges, local_edges), [(node,) for node in covered]
    )


def test_medians_are_exact_for_large_groups(spark):
    rng = random.Random(2)
    group_sizes = {
        "even": 120_000,
        "odd": 100_001,
        "barely large": 10_002,
        "small": 4,
        None: 1,
    }
    values_by_group = {
        name: [rng.randrange(10**9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    values_by_group["two values"] = [1, 10**6] * 60_000
    df = frame(
        spark,
        [(name, value) for name in values_by_group for value in values_by_group[name]],
        "name string, value long",
    )
    expected = [
        (name, len(values), float(statistics.median(values)))
        for name, values in values_by_group.items()
    ]
    assert_same_rows(exact_medians(df, "name", "value"), expected)


def test_count_threshold_is_inclusive_and_ties_share_a_rank(spark):
    df = frame(
        spark, [(name,) for name in [*"aaabbc", None, None]], "`the.taxon` string"
    )
    assert_same_rows(value_counts(df, "the.taxon", 2), [("a", 3), ("b", 2), (None, 2)])
    ranked_df = with_count_rank(value_counts(df, "the.taxon"))
    assert_same_rows(ranked_df, [("a", 3, 1), ("b", 2, 2), (None, 2, 2), ("c", 1, 4)])


def test_exclude_values_matches_exactly_and_keeps_nulls(spark):
    rows = [("d'eux",), ("D'eux",), ("d'eux ",), (None,)]
    df = frame(spark, rows, "Species string")
    assert_same_rows(exclude_values(df, "species", ["d'eux"]), rows[1:])
    assert_same_rows(exclude_values(df, "species", []), rows)


def test_upsert_keeps_latest_value_even_if_null(spark):
    current_df = frame(spark, [("A", "m1"), ("B", "m2")], "key string, md5 string")
    updates_df = frame(
        spark,
        [(3, "B", None), (1, "B", "m3"), (2, "C", "m4")],
        "seq long, key string, md5 string",
    )
    upserted_df = upsert(current_df, updates_df, ["key"], "seq")
    assert_same_rows(upserted_df, [("A", "m1"), ("B", None), ("C", "m4")])
    assert_same_rows(upsert(upserted_df, updates_df, ["key"], "seq"), upserted_df)


def test_union_of_no_tables_returns_empty_df_with_schema(spark):
    union_df = union_with_table_name(spark, {}, "count long")
    assert (
        union_df.dtypes == [("table_name", "string"), ("count", "bigint")]
        and union_df.isEmpty()
    )
