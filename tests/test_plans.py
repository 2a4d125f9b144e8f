"""Tests for physical plan properties that determine whether a job scales to large tables."""

import random
import re

import pytest

from samplelake.operators.joins import left_join_chain
from samplelake.plans.catalogue import queries as catalogue
from samplelake.plans.catalogue.integration import join_source_tables
from samplelake.plans.metadata import queries as metadata
from samplelake.plans.metadata import species
from samplelake.plans.mlst import calling
from samplelake.plans.mlst import queries as mlst
from samplelake.plans.registry import queries as registry
from samplelake.sources.snapshot import read_sources
from tests.brute_force import reverse_complement
from tests.support import (
    frame,
    make_genome_files_df,
    explain_plan,
    random_bases,
    collect_rows,
)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "query",
    [
        metadata.conflicting_values,
        metadata.declared_vs_observed_species,
        metadata.join_coverage_audit,
        metadata.mixed_runs,
        metadata.qc_verdicts,
        metadata.run_species_table,
        metadata.species_cooccurrence,
        metadata.species_growth,
        metadata.study_quality,
        mlst.discordant_samples,
        mlst.sequence_type_frequencies,
        registry.download_plan,
        registry.registry_audit,
        registry.registry_coverage,
    ],
)
def test_metadata_plans_are_parallel_and_jvm_only(spark, tiny, query):
    assert not re.findall(
        "Python|Arrow|Cartesian|Broadcast|SinglePartition",
        explain_plan(query(spark, tiny)),
    )


def test_wide_join_shuffles_each_table_once(spark, tiny):
    assert (
        explain_plan(join_source_tables(read_sources(spark, tiny))).count("Exchange")
        == 5
    )


def test_skewed_join_adds_no_extra_sort_for_non_skewed_keys(spark):
    df = spark.range(100).selectExpr("if(id < 30, 0, id) AS key", "id")
    plan = explain_plan(
        left_join_chain(df, [(df, ("", "_right"))], "key", cell_rows=50)
    )
    regular_plan, skewed_plan = plan.split("Union")[1].split("\n   +- ")
    assert (
        "LeftAnti" in regular_plan
        and regular_plan.count("Sort [") == 2
        and skewed_plan.count("Sort [") == 4
    )


def test_taxon_counts_reads_only_species_column(spark, tiny):
    assert "ReadSchema: struct<species:string>" in explain_plan(
        catalogue.taxon_counts(spark, tiny), "formatted"
    )


def test_distinct_count_partitions_scale_with_number_of_calls(spark, monkeypatch):
    monkeypatch.setattr(species, "CALLS_PER_TASK", 10)
    columns = "string(id % 7) AS sample_accession", "string(id % 20) AS run_accession"
    report_df = species.count_by_taxon_rank(
        spark.range(130).selectExpr(*columns, "'p' AS lineage", "'s' AS species")
    )
    plan = explain_plan(report_df)
    assert "Expand" not in plan and re.findall(
        r"hashpartitioning\(.*accession.*, (\d+)\)", plan
    ) == ["13", "13"]
    assert [row[2:] for row in collect_rows(report_df)] == [(130, 20, 7)] * 6


def test_best_genomes_applies_group_limit_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .* Partial",
        explain_plan(metadata.best_genomes_per_species(spark, tiny)),
    )


def test_mlst_typing_decompresses_each_genome_once(spark, tiny):
    assert explain_plan(mlst.mlst_typing(spark, tiny)).count("MapInArrow") == 1


def test_finds_allele_at_end_of_full_size_contig(spark):
    contig = random_bases(random.Random(1), 3_000_000)
    alleles_df = frame(
        spark,
        [("last", reverse_complement(contig[-60:]))],
        "allele_name string, bases string",
    )
    hits_df = calling.find_allele_hits(
        make_genome_files_df(spark, {"SAM1": [contig]}), alleles_df
    )
    assert collect_rows(hits_df) == [("SAM1", 1, 2_999_941, "last", "-")]
