"""Test clustering, similarity search, SNPs and trees against all-pairs similarities and simulated mutations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from samplelake.plans.genomes import (
    clusters,
    dereplication,
    diversity,
    neighbours,
    queries,
    snps,
)
from samplelake.plans.metadata.sql import SAMPLE_SPECIES
from samplelake.workspace import scratch_location, temporary_scratch
from tests import brute_force
from tests.support import (
    assert_same_rows,
    frame,
    make_genome_files_df,
    mutate_bases,
    make_snapshot_test,
    random_bases,
    collect_rows,
    run_sql,
    substitute_bases,
    read_table_rows,
)


@pytest.fixture(scope="module")
def crowd():
    """Return 200 genomes and their pairwise similarities.

    Includes exact duplicates, near-duplicates, and a divergent lineage whose similarities straddle every threshold.
    """
    rng = random.Random(5)
    duplicate, clonal, divergent = (random_bases(rng, 1000) for _ in range(3))
    sequences = (
        [duplicate] * 60
        + [mutate_bases(rng, clonal, rng.randint(0, 2)) for _ in range(60)]
        + [divergent]
    )
    while len(sequences) < 200:
        sequences.append(
            mutate_bases(rng, rng.choice(sequences[120:]), rng.randint(1, 7))
        )
    rng.shuffle(sequences)
    trimmed = [
        bases if bases == duplicate else bases[rng.randint(0, 30) :]
        for bases in sequences
    ]
    genomes = {f"SAM{n:03}": [bases] for n, bases in enumerate(trimmed)}
    return genomes, brute_force.pairwise_similarities(genomes)


def assert_similar_pairs(result_df, similarity):
    rows = collect_rows(result_df)
    pairs = {(a, b) for a, b, _ in rows}
    assert len(pairs) == len(rows)
    for a, b, estimate in rows:
        assert (
            a < b and 0.7 <= estimate <= 1 and abs(estimate - similarity[a, b]) <= 0.1
        )
    expected_pairs = {
        (a, b) for (a, b), value in similarity.items() if a < b and value >= 0.8
    }
    assert len(expected_pairs - pairs) <= math.ceil(0.02 * len(expected_pairs))


def assert_nearest(result_df, genomes, registered, similarity):
    rows = collect_rows(result_df)
    assert sorted(row[0] for row in rows) == sorted(set(genomes) - registered)
    for sample, nearest, estimate in rows:
        best = max(
            (similarity[sample, candidate] for candidate in registered & set(genomes)),
            default=0,
        )
        if nearest is None:
            assert best < 0.8 and estimate is None
        else:
            assert nearest in registered and best >= 0.6
            assert (
                best - similarity[sample, nearest] <= 0.1
                and abs(estimate - similarity[sample, nearest]) <= 0.1
            )


@make_snapshot_test()
def test_clusters(spark, snapshot):
    expected = brute_force.clusters(
        brute_force.genomes(snapshot), brute_force.snapshot_similarities(snapshot)
    )
    assert_same_rows(queries.genome_clusters(spark, snapshot), expected)


def test_clusters_with_many_near_duplicates(spark, crowd):
    assert_same_rows(
        clusters.cluster_single_linkage(make_genome_files_df(spark, crowd[0])),
        brute_force.clusters(*crowd),
    )


def test_only_buckets_spanning_multiple_clusters_are_unresolved(spark):
    edges = [("A", "B", 1), ("A", "C", 1), ("A", "B", 2), ("A", "D", 2), ("D", "E", 3)]
    edges_df = frame(spark, edges, "a string, b string, bucket long")
    components_df = frame(
        spark, [(sample, "A") for sample in "ABC"], "node string, component string"
    )
    assert_same_rows(
        clusters._filter_unresolved_buckets(
            edges_df, edges_df.select("a", "b").distinct(), components_df
        ),
        edges[2:],
    )


def test_links_pair_when_neither_genome_is_first_in_any_bucket(spark):
    rng = random.Random(2)
    core = random_bases(rng, 1000)
    genomes = {f"A{n}": [core, random_bases(rng, 330)] for n in range(120)}
    genomes |= {"Y": [core], "Z": [core[:-20]]}
    rows = collect_rows(
        clusters.cluster_single_linkage(make_genome_files_df(spark, genomes))
    )
    assert sorted(row for row in rows if row[2] > 1) == [("Y", "Y", 2), ("Z", "Y", 2)]


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(3)
    bases_a = random_bases(rng, 1020)
    bases_c = random_bases(rng, 1020)
    files_df = make_genome_files_df(
        spark,
        {"A": [bases_a], "B": [bases_a[:820]], "C": [bases_c], "D": [bases_c[:819]]},
    )
    assert_same_rows(
        clusters.cluster_single_linkage(files_df),
        [("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("D", "D", 1)],
    )


@make_snapshot_test("odd", "empty")
def test_cluster_report(spark, snapshot):
    species = dict(collect_rows(run_sql(snapshot, SAMPLE_SPECIES)))
    members = defaultdict(set)
    similarity = brute_force.snapshot_similarities(snapshot)
    for sample, cluster, size in brute_force.clusters(
        brute_force.genomes(snapshot), similarity
    ):
        if size > 1:
            members[cluster].add(sample)
    runs = read_table_rows(
        snapshot, "run", "sample_accession", "study_accession", "released_at"
    )
    expected = []
    for cluster, samples in members.items():
        names = sorted(species[sample] for sample in samples if sample in species)
        top_species = max(names, key=names.count, default=None)
        studies, release_times = (
            {run[column] for run in runs if run[0] in samples} - {None}
            for column in (1, 2)
        )
        time_range = min(release_times, default=None), max(release_times, default=None)
        expected.append(
            (
                cluster,
                len(samples),
                top_species,
                len(names) - names.count(top_species),
                len(studies),
                *time_range,
            )
        )
    assert_same_rows(queries.cluster_report(spark, snapshot), expected)


@make_snapshot_test()
def test_representatives(spark, snapshot):
    expected = brute_force.representatives(
        brute_force.genomes(snapshot), brute_force.snapshot_similarities(snapshot)
    )
    assert_same_rows(queries.representative_genomes(spark, snapshot), expected)


def test_representatives_with_many_near_duplicates(spark, crowd):
    result_df = dereplication.select_representatives(
        make_genome_files_df(spark, crowd[0]), crowded_bucket=2
    )
    assert_same_rows(result_df, brute_force.representatives(*crowd))


def test_dereplication_uses_one_bucket_per_near_duplicate_pair_and_none_for_singletons(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_thin_out = dereplication._thin_out
    membership_counts = []

    def spy_thin_out(members_df, *args):
        membership_counts.append(members_df.count())
        return original_thin_out(members_df, *args)

    monkeypatch.setattr(dereplication, "_thin_out", spy_thin_out)
    genomes = {f"S{n}": [random_bases(rng, 3000)] for n in range(20)}
    genomes |= {f"T{n}": [mutate_bases(rng, genomes[f"S{n}"][0], 1)] for n in range(8)}
    expected = brute_force.representatives(
        genomes, brute_force.pairwise_similarities(genomes)
    )
    assert_same_rows(
        dereplication.select_representatives(make_genome_files_df(spark, genomes)),
        expected,
    )
    assert membership_counts == [16]


@make_snapshot_test()
def test_similar_pairs(spark, snapshot):
    assert_similar_pairs(
        queries.similar_genome_pairs(spark, snapshot),
        brute_force.snapshot_similarities(snapshot),
    )


def test_similar_pairs_with_many_near_duplicates(spark, crowd):
    assert_similar_pairs(
        neighbours.find_similar_pairs(make_genome_files_df(spark, crowd[0])), crowd[1]
    )


@make_snapshot_test()
def test_nearest_registered(spark, snapshot):
    registered = {sample for sample, *_ in read_table_rows(snapshot, "genomes")}
    result_df = queries.nearest_registered_genome(spark, snapshot)
    assert_nearest(
        result_df,
        brute_force.genomes(snapshot),
        registered,
        brute_force.snapshot_similarities(snapshot),
    )


def test_nearest_registered_with_many_near_duplicates(spark, crowd):
    genomes, similarity = crowd
    registered = set(list(genomes)[::2])
    registry_df = frame(
        spark, [(sample,) for sample in registered], "sample_accession string"
    )
    result_df = neighbours.find_nearest_registered(
        make_genome_files_df(spark, genomes), registry_df
    )
    assert_nearest(result_df, genomes, registered, similarity)


def test_searches_only_distinct_buckets_with_both_query_and_registered_genomes(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_search = neighbours._search_buckets
    searched_samples = []

    def spy_search_buckets(query_df, registered_df, *args):
        searched_samples.extend(
            sorted(sample for _, sample in collect_rows(df))
            for df in (query_df, registered_df)
        )
        return original_search(query_df, registered_df, *args)

    monkeypatch.setattr(neighbours, "_search_buckets", spy_search_buckets)
    strains = {name: random_bases(rng, 3000) for name in "ABC"}
    genomes = {
        f"{name}{variant}": [mutate_bases(rng, bases, variant)]
        for name, bases in strains.items()
        for variant in (0, 1)
    }
    registered = {"A0", "A1", "B0"}
    registry_df = frame(
        spark, [(sample,) for sample in registered], "sample_accession string"
    )
    result_df = neighbours.find_nearest_registered(
        make_genome_files_df(spark, genomes), registry_df
    )
    assert_nearest(
        result_df, genomes, registered, brute_force.pairwise_similarities(genomes)
    )
    assert searched_samples == [["B1"], ["B0"]]


@make_snapshot_test()
def test_species_kmers(spark, snapshot):
    species = dict(collect_rows(run_sql(snapshot, SAMPLE_SPECIES)))
    kmer_sets = defaultdict(list)
    for sample, contigs in brute_force.genomes(snapshot).items():
        kmer_sets[species.get(sample)].append(brute_force.kmers(contigs))
    rows = collect_rows(queries.approx_species_kmers(spark, snapshot))
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, len(sets)) for name, sets in kmer_sets.items()],
    )
    for name, _, estimate in rows:
        assert estimate == pytest.approx(len(set().union(*kmer_sets[name])), rel=0.05)


def test_kmer_estimate_merges_large_and_small_genomes(spark):
    bases = random_bases(random.Random(9), 900_000)
    files_df = make_genome_files_df(
        spark, {"large": [bases[:600_000]], "small": [bases[550_000:]]}
    )
    empty_calls_df = frame(
        spark, [], "sample_accession string, species string, abundance double"
    )
    assert files_df.filter(f"length(body) > {diversity.SKETCH_BYTES}").count() == 1
    assert collect_rows(diversity.estimate_species_kmers(files_df, empty_calls_df)) == [
        (None, 2, pytest.approx(900_000, rel=0.05))
    ]


def test_snp_distances_count_simulated_substitutions(spark):
    reference = random_bases(random.Random(4), 3000)
    snp_sites = {
        "A": set(),
        "B": {3, 500, 505},
        "C": {500, 1499, 2996},
        "D": {500, 2000},
        "E": {3, 500, 505},
        "F": {900},
    }
    bases = {
        sample: substitute_bases(reference, sites)
        for sample, sites in snp_sites.items()
    }
    genomes = {sample: [sequence] for sample, sequence in bases.items()}
    genomes["C"] = [
        brute_force.reverse_complement(bases["C"][1500:]),
        bases["C"][:1500],
    ]
    genomes["D"] = [bases["D"][:1000] + "GATTACA" + bases["D"][1000:]]
    genomes["F"] = [bases["F"][:495] + "N" * 8 + bases["F"][503:]]
    masked_sites = {
        sample: set(range(495, 503)) if sample == "F" else set() for sample in snp_sites
    }
    expected = {
        (a, b): len((snp_sites[a] ^ snp_sites[b]) - masked_sites[b])
        for a, b in combinations(snp_sites, 2)
    }
    assert snp_distances(spark, genomes) == expected


def test_counts_snps_in_contigs_missing_or_duplicated_in_first_genome(spark):
    rng = random.Random(8)
    core, plasmid, repeat = (random_bases(rng, length) for length in (3000, 300, 200))
    genomes = {
        "A": [core, repeat, repeat],
        "B": [core, plasmid],
        "C": [core, substitute_bases(plasmid, [30, 80, 130, 180, 230])],
        "Q": [core, repeat],
        "R": [substitute_bases(repeat, [40, 90, 140]), core],
    }
    expected = dict.fromkeys(combinations(genomes, 2), 0) | {
        ("B", "C"): 5,
        ("Q", "R"): 3,
        ("A", "R"): 3,
    }
    assert snp_distances(spark, genomes) == expected


def test_single_slice_cluster_shuffles_only_variable_sites(spark):
    reference = random_bases(random.Random(4), 3000)
    files_df = make_genome_files_df(
        spark, {"A": [reference], "B": [substitute_bases(reference, [700])]}
    )
    sites = snps._merge_slice_sites(
        files_df.selectExpr("'A' AS cluster_id", "1 AS slices", "body").toArrow()
    )
    assert sorted(
        Counter(site >> 2 for site in sites["site"].to_pylist()).values()
    ) == [2, 2, 2]


def snp_distances(spark, genomes: dict[str, list[str]]) -> dict[tuple, int]:
    members = [(sample, "A", len(genomes)) for sample in genomes]
    members = frame(
        spark, members, "sample_accession string, cluster_id string, cluster_size long"
    )
    rows = collect_rows(
        snps.compute_snp_distances(
            make_genome_files_df(spark, genomes), members, slice_genomes=2
        )
    )
    assert len(rows) == math.comb(len(genomes), 2)
    return {(a, b): distance for _, a, b, distance in rows}


@make_snapshot_test("tiny", "odd", "empty")
def test_snp_distances_cover_all_cluster_pairs_and_snps_with_matching_flanks(
    spark, snapshot
):
    genomes = brute_force.genomes(snapshot)
    alleles = defaultdict(lambda: defaultdict(set))
    assignments = brute_force.clusters(
        genomes, brute_force.snapshot_similarities(snapshot)
    )
    expected = [
        (left[1], left[0], right[0])
        for left, right in combinations(sorted(assignments), 2)
        if left[1] == right[1]
    ]
    rows = collect_rows(queries.cluster_snp_distances(spark, snapshot))
    assert_same_rows([row[:3] for row in rows], expected)
    for sample in {sample for row in rows for sample in row[1:3]}:
        for kmer in brute_force.kmers(genomes[sample]):
            for strand in (kmer, brute_force.reverse_complement(kmer)):
                alleles[sample][strand[:10] + strand[11:]].add(strand[10])
    for _, a, b, distance in rows:
        shared_sites = (
            (alleles[a][flanks], alleles[b][flanks])
            for flanks in alleles[a].keys() & alleles[b].keys()
        )
        isolated_snps = (
            sum(
                len(bases_a) == len(bases_b) == 1 and bases_a != bases_b
                for bases_a, bases_b in shared_sites
            )
            // 2
        )
        assert distance >= isolated_snps and (distance == 0 or alleles[a] != alleles[b])


def clades(nodes: list[tuple]) -> dict[tuple, set]:
    """Return the samples descending from each node, asserting that the rows form one rooted tree per species."""
    parents = {(species, node): parent for species, node, parent, _, _ in nodes}
    assert len(parents) == len(nodes)
    descendants = defaultdict(set)
    for species, node, parent, sample, branch_length in nodes:
        assert (parent is None) == (node == "root") and (
            parent is None or branch_length >= 0
        )
        while sample is not None and node is not None:
            assert sample not in descendants[species, node]
            descendants[species, node].add(sample)
            node = parents[species, node]
    assert set(descendants) == set(parents)
    return descendants


def scratch_bytes_per_genome(spark, job) -> float:
    """Return the scratch bytes per genome that ``job`` uses on 200 pairs of small, near-duplicate genomes."""
    rng = random.Random(2)
    strains = [random_bases(rng, 3000) for _ in range(200)]
    genomes = {
        f"S{n}-{variant}": [mutate_bases(rng, bases, variant)]
        for n, bases in enumerate(strains)
        for variant in (0, 1)
    }
    with temporary_scratch(spark):
        assert job(make_genome_files_df(spark, genomes)).count() >= len(strains)
        scratch_dir = Path(
            scratch_location(spark, "beside").removeprefix("file:")
        ).parent
        return sum(
            file.stat().st_size for file in scratch_dir.rglob("*.parquet")
        ) / len(genomes)
