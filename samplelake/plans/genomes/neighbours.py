"""Approximate genome similarity and nearest-neighbour search, using sketches only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, struct

from samplelake.names import SAMPLE
from samplelake.operators.joins import expand_pairs, join_null_safe, tiled_join
from samplelake.operators.similarity import (
    bucketed_genomes,
    estimated_similarity,
    shared_buckets,
)
from samplelake.workspace import materialize

# The error of a similarity estimate exceeds this tolerance with probability below 1e-9.
SIMILARITY_TOLERANCE = 0.1

# A match with this estimated similarity cannot be beaten by more than the tolerance, so the search can stop early.
EARLY_STOP_SIMILARITY = 0.95

# Width of the bins (``ring``) that group a bucket's genomes by similarity to its pivot (its first genome).
SIMILARITY_STEP = 0.05


def find_similar_pairs(
    files: DataFrame, threshold: float = 0.7, miss_rate: float = 1e-3
) -> DataFrame:
    """Return the pairs of genomes whose estimated similarity is at least ``threshold``.

    A pair whose true similarity exceeds the threshold by the tolerance is missed with probability at most
    ``miss_rate``. Genomes with identical sketches are deduplicated for the search and expanded again in the result.
    """
    sketches = bucketed_genomes(
        files, min(threshold + SIMILARITY_TOLERANCE, EARLY_STOP_SIMILARITY), miss_rate
    )
    genomes = sketches.filter("kmers > 0").select(SAMPLE, "number", "digest", "buckets")
    digest_groups = genomes.groupBy("digest").agg(
        F.min(SAMPLE).alias("first"), count("*").alias("copies")
    )
    genomes = materialize(
        join_null_safe(genomes, digest_groups, ["digest"]).drop("digest")
    )

    distinct_genomes = genomes.filter(f"{SAMPLE} = first")
    members = shared_buckets(distinct_genomes, SAMPLE)
    scored_pairs = _score_candidate_pairs(
        _select_bucket_members(members, "a"),
        _select_bucket_members(members, "b"),
        sketches,
        threshold,
        "a < b",
    )
    self_pairs = distinct_genomes.filter("copies > 1").selectExpr(
        "first AS a", "first AS b", "1D AS similarity"
    )
    similar_pairs = scored_pairs.filter(col("similarity") >= threshold).unionByName(
        self_pairs
    )
    return expand_pairs(similar_pairs, genomes.select("first", SAMPLE)).toDF(
        "sample_a", "sample_b", "similarity"
    )


def find_nearest_registered(
    files: DataFrame, registry: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return the ``nearest`` registered genome for each unregistered genome, or null if none reaches ``threshold``.

    Registered genomes with identical sketches are deduplicated, keeping the lowest sample accession.
    """
    genomes = bucketed_genomes(
        files,
        min(threshold + SIMILARITY_TOLERANCE, EARLY_STOP_SIMILARITY),
        miss_rate=1e-9,
    )
    unregistered = genomes.join(registry, SAMPLE, "left_anti")
    registered = genomes.join(registry, SAMPLE, "left_semi")
    distinct_registered = registered.groupBy("digest").agg(
        F.min(struct(SAMPLE, "number")).alias("first")
    )
    registration_flags = distinct_registered.selectExpr(
        "first.number", "true AS known"
    ).union(unregistered.selectExpr("number", "false"))
    search_genomes = materialize(
        genomes.select(SAMPLE, "number", "buckets").join(registration_flags, "number")
    )
    members = shared_buckets(search_genomes, SAMPLE, "known", across="known")
    queries = _select_bucket_members(members.filter("NOT known"), "a")
    references = _select_bucket_members(members.filter("known"), "b")

    best_matches = (
        _search_buckets(queries, references, genomes, threshold)
        .filter(col("similarity") >= threshold)
        .groupBy(col("a").alias(SAMPLE))
        .agg(expr("max(struct(similarity, b AS nearest)) AS best"))
    )
    return unregistered.join(best_matches, SAMPLE, "left").select(
        SAMPLE, "best.nearest", "best.similarity"
    )


def _select_bucket_members(members: DataFrame, name: str) -> DataFrame:
    return members.selectExpr("bucket", f"{SAMPLE} AS {name}")


def _score_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    genomes: DataFrame,
    threshold: float,
    condition: str = "true",
) -> DataFrame:
    """Estimate the similarity of each ``(a, b)`` pair that shares a bucket and satisfies ``condition``."""
    pairs = (
        tiled_join(left, right, "bucket", ("a", "b"))
        .filter(condition)
        .select("a", "b")
        .distinct()
    )
    return estimated_similarity(pairs, genomes, threshold)


def _search_buckets(
    seekers: DataFrame, known: DataFrame, genomes: DataFrame, threshold: float
) -> DataFrame:
    """Score query genomes (``seekers``) against each bucket's pivot, then against other ``known`` genomes if needed.

    Only queries with no match at ``EARLY_STOP_SIMILARITY`` or above are searched further. By the triangle inequality,
    a better match must be about as similar to the pivot as the query is, so only non-empty bins in that range are probed.
    """
    pivots = materialize(known.groupBy("bucket").agg(F.min("b").alias("first")))
    query_pivots = materialize(join_null_safe(seekers, pivots, ["bucket"]))
    pivot_scores = estimated_similarity(
        query_pivots.selectExpr("a", "first AS b").distinct(), genomes, threshold
    )
    best_scores = (
        pivot_scores.groupBy("a")
        .agg(F.max("similarity").alias("best"))
        .filter(f"best < {EARLY_STOP_SIMILARITY}")
    )
    unresolved = join_null_safe(
        pivot_scores.withColumnRenamed("b", "first"), best_scores, ["a"]
    )

    non_pivots = join_null_safe(
        known, pivots.withColumnRenamed("first", "a"), ["bucket"]
    ).filter("a != b")
    non_pivot_scores = estimated_similarity(
        non_pivots.select("a", "b").distinct(), genomes, threshold
    )
    non_pivots = join_null_safe(non_pivots, non_pivot_scores, ["a", "b"])
    non_pivots = materialize(
        non_pivots.selectExpr(
            "bucket", f"floor(similarity / {SIMILARITY_STEP}) AS ring", "b"
        )
    )
    non_empty_bins = non_pivots.groupBy("bucket").agg(
        collect_set("ring").alias("rings")
    )

    radius_expr = f"(1 - greatest(best, {threshold}))"
    max_bin, min_bin = (
        f"floor((similarity {sign} {radius_expr}) / {SIMILARITY_STEP})" for sign in "+-"
    )
    probes = (
        join_null_safe(
            join_null_safe(query_pivots, non_empty_bins, ["bucket"]),
            unresolved,
            ["a", "first"],
        )
        .withColumn("ring", explode("rings"))
        .filter(f"ring BETWEEN {min_bin} AND {max_bin}")
        .selectExpr("xxhash64(bucket, ring) AS bucket", "a")
    )
    targets = non_pivots.selectExpr("xxhash64(bucket, ring) AS bucket", "b")
    return pivot_scores.unionByName(
        _score_candidate_pairs(materialize(probes), targets, genomes, threshold)
    )
