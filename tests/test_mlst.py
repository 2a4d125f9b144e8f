"""Tests for allele search, sequence typing, run stats and profile graphs, checked against brute-force references."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from samplelake.names import RUN_STATS_TABLE
from samplelake.operators.search import Panel
from samplelake.plans.catalogue.curation import seed_run_stats
from samplelake.plans.catalogue.sql import DISTINCT_RUN_KEYS
from samplelake.plans.metadata.sql import QC_VERDICTS
from samplelake.plans.mlst import calling, queries, run_stats
from samplelake.plans.mlst.sql import MERGED_RUN_STATS
from samplelake.sources.snapshot import (
    open_store,
    read_packed_files,
    read_table,
    read_tables,
)
from tests import brute_force
from tests.support import (
    FILES_SCHEMA,
    FIXED_TIMESTAMP,
    assert_matches_sql,
    assert_same_rows,
    make_gzipped_fasta,
    frame,
    make_snapshot_test,
    collect_rows,
    run_sql,
    read_table_rows,
)


@make_snapshot_test()
def test_allele_search(spark, snapshot):
    assert_same_rows(
        queries.allele_search(spark, snapshot),
        [hit[:5] for hit in brute_force.allele_hits(snapshot)],
    )


@pytest.mark.parametrize("broadcast_seeds, fits", [(10, False), (150, True)])
def test_allele_hits_are_independent_of_broadcast_threshold(
    spark, odd, broadcast_seeds, fits
):
    panel = Panel.of(
        read_table(spark, odd, "scheme_alleles"), broadcast_seeds=broadcast_seeds
    )
    assert panel.fits_broadcast == fits
    assert not fits or panel.seeds.count() <= broadcast_seeds
    hits = panel.exact_matches(
        calling.prepare_contigs_for_search(read_packed_files(spark, odd))
    )
    actual = hits.select(
        "sample_accession", "contig_no", "start", "allele_name", "strand"
    )
    assert_same_rows(actual, [hit[:5] for hit in brute_force.allele_hits(odd)])


@make_snapshot_test()
def test_sequence_typing(spark, snapshot):
    expected = [
        (sample, *result)
        for sample, result in brute_force.sequence_types(snapshot).items()
    ]
    assert_same_rows(queries.mlst_typing(spark, snapshot), expected)


@make_snapshot_test("tiny", "odd", "empty")
def test_novel_alleles(spark, snapshot):
    assert_same_rows(
        queries.mlst_novel_alleles(spark, snapshot), brute_force.novel_alleles(snapshot)
    )


@pytest.mark.parametrize("broadcast_seeds", [1, 1000])
@pytest.mark.parametrize("alleles", [["AT"], ["AT", "G" * 60]])
def test_seedless_allele_is_compared_once_per_distinct_substring(
    spark, alleles, broadcast_seeds
):
    panel = Panel.of(
        frame(spark, [(bases,) for bases in alleles], "bases string"),
        2,
        broadcast_seeds,
    )
    contigs = frame(
        spark, [(1, b"AC" * 5000), (2, b"T"), (3, b"")], "contig_no int, bases binary"
    )
    candidates = panel.candidates(contigs)
    substring_rows = [(1, 1, "A"), (1, 2, "C"), (1, 1, "AC"), (1, 2, "CA"), (2, 1, "T")]
    sentinel_rows = [(contig_no, None, None) for contig_no in (1, 2, 3)]
    assert_same_rows(
        candidates.selectExpr("contig_no", "start", "string(stretch)"),
        substring_rows + sentinel_rows,
    )

    near_matches = panel.near_patterns(candidates).selectExpr(
        "string(stretch)", "strand", "mismatches"
    )
    assert_same_rows(near_matches, [("AC", "+", 1), ("CA", "+", 2)])


@make_snapshot_test()
def test_fill_run_stats(spark, snapshot):
    genomes = brute_force.genomes(snapshot)
    sequence_types = brute_force.sequence_types(snapshot)
    qc_verdicts = {
        sample: passed
        for sample, passed, _ in collect_rows(run_sql(snapshot, QC_VERDICTS))
    }
    expected = []
    for sample, run in collect_rows(run_sql(snapshot, DISTINCT_RUN_KEYS)):
        _, calls, st = sequence_types.get(sample, (None, None, None))
        expected.append(
            (
                sample,
                run,
                brute_force.gc_content(genomes.get(sample, [])),
                qc_verdicts.get(sample),
                st,
                calls,
            )
        )
    assert_same_rows(queries.fill_run_stats(spark, snapshot), expected)


def test_stored_genome_results_are_recomputed_only_when_inputs_change(spark, store):
    def compute_gc_by_sample(files: dict[str, tuple[str, int]], allele: str):
        file_rows = [
            (
                f"{name}.fa.gz",
                make_gzipped_fasta(bases),
                FIXED_TIMESTAMP + timedelta(offset_days),
            )
            for name, (bases, offset_days) in files.items()
        ]
        alleles_df = frame(
            spark,
            [("a", 1, 1, allele)],
            "scheme string, locus int, allele int, bases string",
        )
        results = run_stats.analyse_new_genomes(
            store, frame(spark, file_rows, FILES_SCHEMA), alleles_df
        )
        return dict(collect_rows(results.select("sample_accession", "gc_content")))

    initial_files = {"kept": ("AT", 0), "touched": ("AT", 0), "gone": ("AT", 0)}
    assert compute_gc_by_sample(initial_files, "AAAA") == {
        "kept": 0,
        "touched": 0,
        "gone": 0,
    }
    updated_files = {"kept": ("GC", 0), "touched": ("GC", 1), "new": ("GC", 0)}
    assert compute_gc_by_sample(updated_files, "AAAA") == {
        "kept": 0,
        "touched": 100,
        "new": 100,
    }
    assert compute_gc_by_sample(updated_files, "CCCC") == {
        "kept": 100,
        "touched": 100,
        "new": 100,
    }


def test_run_results_merge_is_order_independent_and_idempotent(spark, odd):
    store = open_store(spark, odd, "run")
    seed_run_stats(store)
    run_results, profiles = read_tables(spark, odd, "run_results", "scheme_profiles")
    for batch_filter in ("result_id >= 250", "result_id < 300", "result_id < 100"):
        run_stats.merge_deliveries(store, run_results.filter(batch_filter), profiles)
    assert_matches_sql(store.read(RUN_STATS_TABLE), odd, MERGED_RUN_STATS)

    run_keys = set(collect_rows(run_sql(odd, DISTINCT_RUN_KEYS)))
    unmatched_ids = {
        row[:1]
        for row in read_table_rows(odd, "run_results")
        if row[1:3] not in run_keys
    }
    assert_same_rows(
        store.read(run_stats.UNMATCHED_TABLE).select("result_id"), list(unmatched_ids)
    )


def test_merge_keeps_stored_values_when_updates_are_null(spark, odd):
    store = open_store(spark, odd, "run")
    populated_df = seed_run_stats(store).withColumns(
        {"gc_content": lit(1.0), "mlst_st": lit("5")}
    )
    store.replace(RUN_STATS_TABLE, populated_df)
    run_results, profiles = read_tables(spark, odd, "run_results", "scheme_profiles")
    qc_only_df = run_results.filter("gc_content IS NULL AND mlst_alleles IS NULL")
    merged_df = run_stats.merge_deliveries(store, qc_only_df, profiles)
    assert collect_rows(merged_df.select("gc_content", "mlst_st").distinct()) == [
        (1.0, "5")
    ]


@make_snapshot_test()
def test_clonal_complexes(spark, snapshot):
    profiles, edges = brute_force.profile_edges(snapshot)
    single_locus_edges = [(src, dst) for distance, src, dst in edges if distance == 1]
    variant_counts = Counter(profile for edge in single_locus_edges for profile in edge)
    expected = [
        (
            *profile,
            variant_counts[profile],
            min(component, key=lambda member: (-variant_counts[member], member))[1],
            len(component),
        )
        for profile, component in brute_force.components(
            profiles, single_locus_edges
        ).items()
    ]
    assert_same_rows(queries.clonal_complexes(spark, snapshot), expected)


@make_snapshot_test()
def test_spanning_forest(spark, snapshot):
    forest = brute_force.spanning_forest(
        [edge for edge in brute_force.profile_edges(snapshot)[1] if edge[0] <= 2]
    )
    expected = [(*src, dst[1], distance) for distance, src, dst in forest]
    assert_same_rows(queries.profile_spanning_forest(spark, snapshot), expected)
