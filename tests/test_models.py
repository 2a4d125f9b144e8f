"""Tests that the models score every sample, perform well on the holdout set and do not leak holdout labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from samplelake.plans.metadata.sql import SAMPLE_SPECIES
from samplelake.plans.models import assembly_quality, composition, queries
from samplelake.sources.snapshot import read_packed_files, read_table, read_tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    frame,
    make_genome_files_df,
    make_snapshot_test,
    random_bases,
    collect_rows,
    run_sql,
    read_table_rows,
)

HOLDOUT_PREDICATE = "right(sample_accession, 1) IN ('0', '1')"


def assert_labelled(rows: list[tuple], samples, labels: dict) -> None:
    expected = [
        (sample, labels.get(sample), sample.endswith(("0", "1")))
        for sample in set(samples) - {None}
    ]
    assert_same_rows([row[:3] for row in rows], expected)


def predictions_by_sample(rows: list[tuple]) -> dict:
    return {sample: prediction for sample, _, _, prediction in rows}


@make_snapshot_test("odd", "empty")
def test_qc_model_scores_every_assembled_sample(spark, snapshot):
    run_results = sorted(
        set(
            read_table_rows(
                snapshot, "run_results", "result_id", "sample_accession", "passed_qc"
            )
        )
    )
    predictions = collect_rows(queries.predict_qc_verdict(spark, snapshot))
    labels = {sample: passed for _, sample, passed in run_results if passed is not None}
    assert_labelled(
        predictions, [row[0] for row in read_table_rows(snapshot, "assembly")], labels
    )
    assert all(
        0 <= probability <= 1
        for probability in predictions_by_sample(predictions).values()
    )


def test_qc_model_meets_auc_threshold_without_label_leakage(spark, small):
    *feature_dfs, run_results = read_tables(
        spark, small, "assembly", "assembly_stats", "checkm2", "run_results"
    )
    predictions = collect_rows(
        assembly_quality.predict_verdicts(*feature_dfs, run_results)
    )
    passed_scores, failed_scores = (
        np.array([row[3] for row in predictions if row[2] and row[1] is label])
        for label in (True, False)
    )
    assert (np.sign(passed_scores[:, None] - failed_scores).mean() + 1) / 2 >= 0.8

    relabelled_df = run_results.withColumn(
        "passed_qc", expr(f"passed_qc != ({HOLDOUT_PREDICATE})")
    )
    assert predictions_by_sample(
        collect_rows(assembly_quality.predict_verdicts(*feature_dfs, relabelled_df))
    ) == pytest.approx(predictions_by_sample(predictions))


@make_snapshot_test("odd", "empty")
def test_completeness_model_scores_every_sample_with_assembly_stats(spark, snapshot):
    min_completeness_sql = "SELECT sample_accession, min(completeness) FROM checkm2 WHERE NOT isnan(completeness) GROUP BY 1"
    labels = dict(collect_rows(run_sql(snapshot, min_completeness_sql)))
    predictions = collect_rows(queries.estimate_completeness(spark, snapshot))
    assert_labelled(
        predictions,
        [row[0] for row in read_table_rows(snapshot, "assembly_stats")],
        labels,
    )
    assert all(
        0 <= estimate <= 100 for estimate in predictions_by_sample(predictions).values()
    )


def test_completeness_model_beats_mean_baseline_without_label_leakage(spark, small):
    stats, checkm2, sylph = read_tables(
        spark, small, "assembly_stats", "checkm2", "sylph"
    )
    predictions = collect_rows(
        assembly_quality.estimate_completeness(stats, checkm2, sylph)
    )
    train_mean = np.mean(
        [
            label
            for _, label, held_out, _ in predictions
            if label is not None and not held_out
        ]
    )
    labels, estimates = np.array(
        [(row[1], row[3]) for row in predictions if row[1] is not None and row[2]]
    ).T
    assert np.linalg.norm(labels - estimates) <= 0.75 * np.linalg.norm(
        labels - train_mean
    )

    relabelled_df = checkm2.withColumn(
        "completeness", expr(f"if({HOLDOUT_PREDICATE}, 1, completeness)")
    )
    retrained_predictions = collect_rows(
        assembly_quality.estimate_completeness(stats, relabelled_df, sylph)
    )
    assert predictions_by_sample(retrained_predictions) == pytest.approx(
        predictions_by_sample(predictions)
    )


@make_snapshot_test("odd", "empty")
def test_species_model_assigns_a_training_label_to_every_genome(spark, snapshot):
    predictions = collect_rows(queries.predict_species_from_sequence(spark, snapshot))
    assert_labelled(
        predictions,
        brute_force.genomes(snapshot),
        dict(collect_rows(run_sql(snapshot, SAMPLE_SPECIES))),
    )
    assert set(predictions_by_sample(predictions).values()) <= {
        label for _, label, held_out, _ in predictions if not held_out
    } - {None}


def test_species_model_meets_accuracy_threshold_without_label_leakage(spark, small):
    files = read_packed_files(spark, small)
    sylph = read_table(spark, small, "sylph")
    predictions = collect_rows(composition.predict_species(files, sylph))
    train_counts = Counter(
        label
        for _, label, held_out, _ in predictions
        if label is not None and not held_out
    )
    is_correct = [
        label == predicted
        for _, label, held_out, predicted in predictions
        if held_out and train_counts[label] >= 5
    ]
    assert np.mean(is_correct) >= 0.7

    relabelled_df = sylph.withColumn(
        "species", expr(f"if({HOLDOUT_PREDICATE}, 'another', species)")
    )
    assert predictions_by_sample(
        collect_rows(composition.predict_species(files, relabelled_df))
    ) == predictions_by_sample(predictions)


@make_snapshot_test()
def test_every_contig_is_screened(spark, snapshot):
    actual = queries.foreign_contig_screen(spark, snapshot).select(
        "sample_accession", "contig_no", "length"
    )
    genomes = brute_force.genomes(snapshot)
    expected = [
        (sample, contig_no, len(bases))
        for sample in genomes
        for contig_no, bases in enumerate(genomes[sample], 1)
    ]
    assert_same_rows(actual, expected)


def test_injected_foreign_contigs_are_flagged(spark):
    rng = random.Random(8)
    gc_by_species = {"low": 0.35, "high": 0.6}
    genomes = {
        f"{species}{n}": [
            random_bases(rng, rng.randint(300, 2000), gc_by_species[species])
            for _ in range(4)
        ]
        for species in gc_by_species
        for n in range(15)
    }
    genomes["low0"].append(random_bases(rng, 800, gc_by_species["high"]))
    genomes["high0"] += [random_bases(rng, 1500, 0.48), random_bases(rng, 50, 0.1)]
    genomes["low1"] += [random_bases(rng, 30, gc_by_species["low"]), "G", "NNN", ""]
    genomes["unnamed"] = [random_bases(rng, 2000, 0.5) for _ in range(5)] + [
        random_bases(rng, 600, 0.2)
    ]
    species_calls = [
        (sample, sample.rstrip("0123456789"), 1.0)
        for sample in genomes
        if sample != "unnamed"
    ]
    species_calls = frame(
        spark,
        species_calls,
        "sample_accession string, species string, abundance double",
    )

    screened_df = composition.screen_contigs(
        make_genome_files_df(spark, genomes), species_calls
    )
    flagged_df = screened_df.filter("is_foreign IS NOT FALSE")
    assert_same_rows(
        flagged_df.select(
            "sample_accession", "contig_no", "species_weight", "is_foreign"
        ),
        [
            ("low0", 5, 14 / 15, True),
            ("high0", 5, 14 / 15, True),
            ("high0", 6, 14 / 15, True),
            ("unnamed", 6, 0.0, True),
        ],
    )
