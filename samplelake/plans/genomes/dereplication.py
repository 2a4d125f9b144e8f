"""Dereplicate genomes by greedily selecting representatives based on exact 21-mer similarity.

A genome's ``node`` ID is a zero-padded sort key followed by its sample accession. Node IDs sort in processing
order, and an edge ``(a, b)`` always points from the earlier node to the later one.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from samplelake.names import SAMPLE
from samplelake.operators.frames import union_all
from samplelake.operators.graph import greedily_covered
from samplelake.operators.joins import join_null_safe, tiled_join
from samplelake.operators.similarity import (
    bucketed_genomes,
    estimated_similarity,
    shared_buckets,
    verified_links,
)
from samplelake.workspace import materialize

# Buckets are pruned before the self-join while the average bucket size per member exceeds this threshold.
LARGE_BUCKET_THRESHOLD = 64

_RANK_DIGITS = 12
_NODE_ID_EXPR = f"concat(lpad({10**_RANK_DIGITS - 1} - kmers, {_RANK_DIGITS}, '0'), {SAMPLE}) AS node"


def select_representatives(
    files: DataFrame,
    threshold: float = 0.9,
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each genome's ``representative``: the first selected genome with similarity >= ``threshold``, or itself.

    Genomes are processed by descending k-mer count, and selected unless an earlier representative meets the threshold.
    """
    genomes = bucketed_genomes(files, threshold)
    members = shared_buckets(genomes.selectExpr("*", _NODE_ID_EXPR), "node")

    filter_similar = partial(_filter_similar_pairs, genomes, files, threshold)
    unresolved, pruning_edges = _thin_out(members, filter_similar, crowded_bucket)
    edges = union_all(
        [*pruning_edges, filter_similar(_join_on_bucket(unresolved, unresolved))]
    )
    covered = greedily_covered(edges)
    if pruning_edges:
        # A pruned genome may also match an earlier-ranked representative that was selected only after it was pruned.
        covered = materialize(covered)
        representatives = members.join(covered, "node", "left_anti")
        pruned_members = members.join(
            _find_first_covering_node(union_all(pruning_edges)), "node"
        )
        edges = edges.unionByName(
            filter_similar(
                _join_on_bucket(representatives, pruned_members).filter("a < cover")
            )
        )

    covering_nodes = _find_first_covering_node(
        join_null_safe(edges, covered.toDF("a"), ["a"], "left_anti")
    )
    assignments = genomes.selectExpr(SAMPLE, "kmers", _NODE_ID_EXPR).join(
        covering_nodes, "node", "left"
    )
    return assignments.selectExpr(
        SAMPLE,
        "kmers",
        f"{_node_sample_expr('coalesce(cover, node)')} AS representative",
    )


def _thin_out(
    members: DataFrame, close: Callable[[DataFrame], DataFrame], crowded_bucket: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Prune large groups of near-duplicates at linear cost. Return the unresolved memberships and the edges found.

    A genome that ranks first in all its buckets is guaranteed to be a representative, so its matches can be pruned.
    The bucket size limit rises with each pass, so the loop also terminates on large buckets of dissimilar genomes.
    """
    pruning_edges = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            F.min("node").alias("a"), count("*").alias("size")
        )
        members_with_stats = materialize(
            join_null_safe(
                members, bucket_stats.filter("size > 1").hint("merge"), ["bucket"]
            )
        )
        members = members_with_stats.select("bucket", "node")
        if (members_with_stats.agg(avg("size")).first()[0] or 0) <= (
            len(pruning_edges) + 1
        ) * crowded_bucket:
            return members, pruning_edges
        representatives = (
            members_with_stats.groupBy("node")
            .agg(expr("every(node = a) AS leads"))
            .filter("leads")
            .select("node")
        )
        candidate_pairs = join_null_safe(
            members_with_stats, representatives.toDF("a"), ["a"]
        ).withColumnRenamed("node", "b")
        pruning_edges.append(close(candidate_pairs))
        members = members.join(
            representatives.union(pruning_edges[-1].select("b")), "node", "left_anti"
        )


def _join_on_bucket(earlier: DataFrame, later: DataFrame) -> DataFrame:
    join_sides = earlier.withColumnRenamed("node", "a"), later.withColumnRenamed(
        "node", "b"
    )
    return tiled_join(*join_sides, "bucket", ("a", "b"))


def _filter_similar_pairs(
    genomes: DataFrame, files: DataFrame, threshold: float, pairs: DataFrame
) -> DataFrame:
    """Return the distinct node pairs with ``a < b`` whose genomes have similarity >= ``threshold``."""
    ordered_pairs = (
        pairs.filter("a < b").selectExpr("a AS earlier", "b AS later").distinct()
    )
    sample_pairs = ordered_pairs.selectExpr(
        "*",
        f"{_node_sample_expr('earlier')} AS a",
        f"{_node_sample_expr('later')} AS b",
    )
    similar_pairs = verified_links(
        estimated_similarity(sample_pairs, genomes, threshold), files, threshold
    )
    return similar_pairs.selectExpr("earlier AS a", "later AS b")


def _find_first_covering_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("cover"))


def _node_sample_expr(node: str) -> str:
    return f"substring({node}, {_RANK_DIGITS + 1})"
