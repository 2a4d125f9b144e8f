"""Sample-level and population-level analyses of the delivered allele profiles.

The distance between two profiles of a scheme is the number of loci at which their calls differ (Hamming
distance). To avoid an all-pairs comparison, subsets of loci are masked so that profiles differing only at
those loci share a grouping key.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from samplelake.functions.profiles import NUM_LOCI, delivery_order, has_complete_profile
from samplelake.names import SAMPLE
from samplelake.operators.graph import (
    connected_components,
    minimum_spanning_forest,
    star_edges,
)
from samplelake.operators.joins import join_null_safe
from samplelake.operators.keyed import latest_per_key
from samplelake.plans.mlst.calling import with_sequence_type
from samplelake.workspace import materialize


def compute_sequence_type_frequencies(
    deliveries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count samples per allele profile and their share of the scheme, using each sample's latest complete delivery."""
    latest_deliveries = latest_per_key(
        _filter_complete_deliveries(deliveries), [SAMPLE], delivery_order()
    )
    profile_counts = latest_deliveries.groupBy("scheme", "mlst_alleles").agg(
        count("*").alias("samples")
    )
    scheme_totals = profile_counts.groupBy("scheme").agg(
        F.sum("samples").alias("total")
    )
    typed_counts = with_sequence_type(
        join_null_safe(profile_counts, scheme_totals, ["scheme"]), profiles
    )
    return typed_counts.selectExpr(
        "scheme", "mlst_alleles", "st", "samples", "samples / total AS share"
    )


def compute_locus_diversity(deliveries: DataFrame) -> DataFrame:
    """Compute the allelic diversity per scheme and locus, using each sample's latest complete delivery.

    ``diversity`` is Simpson's index: the probability that two distinct samples differ at the locus. It is null
    for a single sample. Ties for ``commonest_allele`` resolve to the lexicographically smallest allele.
    """
    latest_deliveries = latest_per_key(
        _filter_complete_deliveries(deliveries), [SAMPLE], delivery_order()
    )
    calls = latest_deliveries.selectExpr(
        "scheme", "posexplode(split(mlst_alleles, ',')) AS (position, allele)"
    )
    allele_counts = calls.groupBy(
        "scheme", expr("position + 1 AS locus"), "allele"
    ).agg(count("*").alias("n"))
    return allele_counts.groupBy("scheme", "locus").agg(
        expr("sum(n) AS samples"),
        expr("count(*) AS alleles"),
        expr("min(struct(-n, allele)).allele AS commonest_allele"),
        expr(
            "try_divide(pow(sum(n), 2) - sum(pow(n, 2)), pow(sum(n), 2) - sum(n)) AS diversity"
        ),
    )


def find_discordant_samples(deliveries: DataFrame) -> DataFrame:
    """Return samples with conflicting profiles within a scheme, along with their consensus profile.

    The consensus takes the most frequent call at each locus, breaking ties by the highest ``result_id``.
    """
    keys = [SAMPLE, "scheme"]
    distinct_deliveries = (
        _filter_complete_deliveries(deliveries)
        .select(*keys, "mlst_alleles", "result_id")
        .distinct()
    )
    profile_votes = distinct_deliveries.groupBy(*keys, "mlst_alleles").agg(
        expr("count(*) AS votes"), expr("max(result_id) AS last")
    )
    call_votes = (
        profile_votes.selectExpr(
            "*", "posexplode(split(mlst_alleles, ',')) AS (locus, call)"
        )
        .groupBy(*keys, "locus", "call")
        .agg(
            expr("sum(votes) AS votes"),
            expr("max(last) AS last"),
            expr("count(*) AS profiles"),
        )
    )
    locus_consensus = call_votes.groupBy(*keys, "locus").agg(
        expr("sum(votes) AS deliveries"),
        expr("sum(profiles) AS profiles"),
        expr("count(*) AS calls"),
        expr("max(struct(votes, last, call)).call AS call"),
    )
    sample_consensus = locus_consensus.groupBy(*keys).agg(
        expr("max(deliveries) AS deliveries"),
        expr("max(profiles) AS profiles"),
        expr("int(count_if(calls > 1)) AS differing_loci"),
        expr(
            "concat_ws(',', sort_array(collect_list(struct(locus, call))).call) AS consensus"
        ),
    )
    return sample_consensus.filter("profiles > 1")


def clonal_complexes(deliveries: DataFrame) -> DataFrame:
    """Return each profile's number of single-locus ``variants`` and the founder and size of its clonal complex."""
    masked_profiles = materialize(_build_masked_profiles(deliveries, max_distance=1))
    pattern_counts = masked_profiles.groupBy("pattern").agg(
        expr("count(*) - 1 AS others")
    )
    variant_counts = (
        join_null_safe(masked_profiles, pattern_counts, ["pattern"])
        .groupBy("node")
        .agg(expr("sum(others) AS variants"))
    )
    components = connected_components(star_edges(masked_profiles, ["pattern"], "node"))
    members = materialize(
        variant_counts.join(components, "node", "left").selectExpr(
            "node",
            "variants",
            "coalesce(component, node) AS component",
            "coalesce(size, 1) AS complex_size",
        )
    )
    founders = members.groupBy("component").agg(
        expr("min(struct(-variants, node)).node AS founder")
    )
    return join_null_safe(members, founders, ["component"]).selectExpr(
        f"{_node_scheme_expr('node')} AS scheme",
        f"{_node_calls_expr('node')} AS mlst_alleles",
        "variants",
        f"{_node_calls_expr('founder')} AS founder",
        "complex_size",
    )


def build_minimum_spanning_forest(
    deliveries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Build the minimum spanning forest of the profiles over edges of at most ``max_distance``.

    Ties are broken by profile string. Among profiles that share a masked pattern, only the edges from the
    smallest profile are needed: any other edge that differs at every masked locus sorts after the two edges
    from the smallest profile to its endpoints, so it would create a cycle.
    """
    candidate_edges = (
        star_edges(
            _build_masked_profiles(deliveries, max_distance), ["pattern"], "node"
        )
        .select("a", "b")
        .distinct()
    )
    mismatches_expr = f"zip_with(split({_node_calls_expr('a')}, ','), split({_node_calls_expr('b')}, ','), (one, other) -> one != other)"
    distance_expr = f"size(array_remove({mismatches_expr}, false))"
    forest = minimum_spanning_forest(
        candidate_edges.selectExpr("a", "b", f"{distance_expr} AS weight")
    )
    return forest.selectExpr(
        f"{_node_scheme_expr('a')} AS scheme",
        f"{_node_calls_expr('a')} AS profile_a",
        f"{_node_calls_expr('b')} AS profile_b",
        "weight AS distance",
    )


def _filter_complete_deliveries(deliveries: DataFrame) -> DataFrame:
    complete_deliveries = deliveries.filter(
        has_complete_profile() & col(SAMPLE).isNotNull()
    )
    return complete_deliveries.select(
        SAMPLE, "scheme", "mlst_alleles", "finished_at", "result_id"
    )


def _build_masked_profiles(deliveries: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct profile as a ``node``, with one ``pattern`` per mask of up to ``max_distance`` loci.

    Node IDs have the form ``<calls> <scheme>``, so nodes within a scheme sort by their calls.
    """
    locus_subsets = [
        loci
        for size in range(1, max_distance + 1)
        for loci in combinations(range(NUM_LOCI), size)
    ]
    bitmasks = ", ".join(
        str(sum(1 << locus for locus in loci)) for loci in locus_subsets
    )
    masked_calls_expr = ", ".join(
        f"if(getbit(mask, {locus}) = 1, '', calls[{locus}])"
        for locus in range(NUM_LOCI)
    )
    return (
        deliveries.filter(has_complete_profile())
        .select("scheme", "mlst_alleles")
        .distinct()
        .selectExpr("*", "split(mlst_alleles, ',') AS calls")
        .selectExpr("*", f"explode(array({bitmasks})) AS mask")
        .selectExpr(
            "concat(mlst_alleles, ' ', scheme) AS node",
            f"concat_ws(',', {masked_calls_expr}, scheme) AS pattern",
        )
    )


def _node_calls_expr(node: str) -> str:
    return f"substring_index({node}, ' ', 1)"


def _node_scheme_expr(node: str) -> str:
    return f"substring({node}, instr({node}, ' ') + 1)"
