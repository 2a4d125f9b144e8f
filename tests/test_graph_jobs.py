"""Tests that graph jobs return the same rows when the graph is too large for a single task."""

import pytest

from samplelake.operators import graph
from samplelake.plans.genomes import clusters, dereplication
from samplelake.plans.metadata import audits
from samplelake.plans.mlst import population
from samplelake.queries import QUERIES
from samplelake.workspace import materialize
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query, module, algorithm",
    [
        ("linked_samples", audits, "connected_components"),
        ("clonal_complexes", population, "connected_components"),
        ("profile_spanning_forest", population, "minimum_spanning_forest"),
        ("genome_clusters", clusters, "connected_components"),
        ("representative_genomes", dereplication, "greedily_covered"),
    ],
)
def test_distributed_execution_matches_single_task_result(
    spark, tiny, monkeypatch, query, module, algorithm
):
    expected = collect_rows(QUERIES[query](spark, tiny))
    edge_counts = []

    def run_distributed(edges):
        edges = materialize(edges)
        edge_counts.append(edges.select("a", "b").distinct().count())
        return getattr(graph, algorithm)(edges, local_edges=edge_counts[-1] // 2)

    monkeypatch.setattr(module, algorithm, run_distributed)
    assert_same_rows(QUERIES[query](spark, tiny), expected)
    assert max(edge_counts) > 1
