"""Single-linkage clustering of genomes by exact 21-mer similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplelake.names import SAMPLE
from samplelake.operators.graph import connected_components, star_edges
from samplelake.operators.joins import join_null_safe, tiled_join
from samplelake.operators.similarity import (
    bucketed_genomes,
    estimate_margin,
    estimated_similarity,
    shared_buckets,
    verified_links,
)
from samplelake.workspace import materialize


def cluster_single_linkage(files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each genome's ``cluster_id`` and ``cluster_size``, linking genomes with similarity >= ``threshold``.

    Bucket members are initially compared only with the bucket's pivot (its first genome), so each genome needs
    just a few comparisons, even among millions of near-duplicates. Members that remain in different clusters
    are compared pairwise only if the triangle inequality allows an edge between them. These comparisons use
    sketches; files are read only to verify the pairs whose estimated similarity allows an edge.
    """
    genomes = bucketed_genomes(files, threshold)
    pivot_edges = materialize(
        star_edges(shared_buckets(genomes, SAMPLE), ["bucket"], SAMPLE)
    )
    pivot_scores = estimated_similarity(
        pivot_edges.select("a", "b").distinct(), genomes, threshold
    )
    edges = verified_links(pivot_scores, files, threshold)
    clusters = materialize(connected_components(edges))

    scores_with_cluster = pivot_scores.join(
        clusters.withColumnRenamed("node", "b"), "b", "left"
    )
    members = join_null_safe(
        _filter_unresolved_buckets(pivot_edges, pivot_scores, clusters),
        scores_with_cluster,
        ["a", "b"],
    )
    members = materialize(
        members.selectExpr(
            "bucket", "coalesce(component, b) AS cluster", "b", "similarity"
        )
    )
    max_distance = 1 - threshold + estimate_margin(threshold)
    candidate_pairs = materialize(
        _find_candidate_pairs(members, max_distance).join(
            pivot_scores, ["a", "b"], "left_anti"
        )
    )
    if not candidate_pairs.isEmpty():
        extra_edges = verified_links(
            estimated_similarity(candidate_pairs, genomes, threshold), files, threshold
        )
        clusters = connected_components(edges.unionByName(extra_edges))

    assignments = clusters.withColumnRenamed("node", SAMPLE)
    return genomes.join(assignments, SAMPLE, "left").selectExpr(
        SAMPLE,
        f"coalesce(component, {SAMPLE}) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _filter_unresolved_buckets(
    pivot_edges: DataFrame, pairs: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the pivot edges of buckets that still span multiple clusters. ``pairs`` must cover every pivot edge."""
    for endpoint in "ab":
        pairs = join_null_safe(
            pairs,
            clusters.selectExpr(f"node AS {endpoint}", f"component AS of_{endpoint}"),
            [endpoint],
            "left",
        )
    cross_cluster_pairs = pairs.filter("coalesce(of_a, a) != coalesce(of_b, b)").select(
        "a", "b"
    )
    unresolved_buckets = (
        join_null_safe(pivot_edges, cross_cluster_pairs, ["a", "b"], "left_semi")
        .select("bucket")
        .distinct()
    )
    return join_null_safe(
        pivot_edges, materialize(unresolved_buckets), ["bucket"], "left_semi"
    )


def _find_candidate_pairs(members: DataFrame, max_distance: float) -> DataFrame:
    """Return same-bucket, cross-cluster pairs whose similarities to the pivot differ by at most ``max_distance``.

    Sketch distance (1 - similarity) is a metric, so that difference is a lower bound on the distance between two
    genomes. The same bound prunes whole clusters by their similarity range before any genomes are paired.
    """
    ranges = members.groupBy("bucket", "cluster").agg(
        F.min("similarity"), F.max("similarity")
    )
    left = ranges.toDF("bucket", "cluster", "low", "high")
    right = ranges.toDF("bucket", "other", "bottom", "top")
    cluster_pairs = tiled_join(left, right, "bucket", ("cluster", "other"))
    cluster_pairs = cluster_pairs.filter(
        f"cluster < other AND low <= top + {max_distance} AND high >= bottom - {max_distance}"
    )

    probes = (
        join_null_safe(members, cluster_pairs, ["bucket", "cluster"])
        .filter(f"similarity BETWEEN bottom - {max_distance} AND top + {max_distance}")
        .selectExpr(
            "xxhash64(bucket, other) AS target", "b AS a", "similarity AS level"
        )
    )
    targets = members.selectExpr(
        "xxhash64(bucket, cluster) AS target", "b", "similarity"
    )
    return (
        tiled_join(materialize(probes), targets, "target", ("a", "b"))
        .filter(f"abs(level - similarity) <= {max_distance}")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
