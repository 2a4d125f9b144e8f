"""Tests for the CLI commands that populate a store from attached tables and landing directories."""

import shutil
from pathlib import Path

import pytest

from samplelake import cli
from samplelake.names import RUN_STATS_TABLE, SOURCE_TABLES
from samplelake.plans.metadata.samples import SUMMARY_TABLE
from samplelake.plans.metadata.sql import SAMPLE_SUMMARY
from samplelake.plans.mlst.sql import MERGED_RUN_STATS
from samplelake.sources.delimited import resolve_latest_export
from samplelake.streaming import genomes, sql
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, store, odd):
    def run_cli(command: str) -> None:
        cli.run(spark, cli.parse_args([*command.split(), "--store", store.root]))

    run_cli(
        f"attach --snapshot {odd} --tables {' '.join(SOURCE_TABLES)} scheme_alleles scheme_profiles remote_files"
    )
    return run_cli


@pytest.fixture
def landed(odd, tmp_path):
    """Return a factory that creates a landing directory containing one table's Parquet file."""

    def make_landing_dir(table_name: str) -> Path:
        (tmp_path / table_name).mkdir()
        return Path(
            shutil.copy(f"{odd}/{table_name}.parquet", tmp_path / table_name)
        ).parent

    return make_landing_dir


def test_metadata_commands(spark, run, store, odd, landed, tmp_path):
    run("validate-sources")
    run("summarise-samples")
    assert_matches_sql(store.read(SUMMARY_TABLE), odd, SAMPLE_SUMMARY)

    run(f"publish --release r6 --output {tmp_path}/release")
    run(f"merge-results --results {landed('run_results')}")
    assert_matches_sql(store.read(RUN_STATS_TABLE), odd, MERGED_RUN_STATS)

    for output_name, expect_empty in [("first", False), ("second", True)]:
        run(f"exclude-rare-species --min-samples 9 --output {tmp_path}/{output_name}")
        assert spark.read.parquet(f"{tmp_path}/{output_name}").isEmpty() == expect_empty


def test_multipart_report_matches_single_file_report(run, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    run(f"taxa-report --column sample_accession --output {tmp_path}/whole.tsv")
    run(f"taxa-report --column sample_accession --output {tmp_path}/parts --in-parts")
    header, *lines = (tmp_path / "whole.tsv").read_bytes().splitlines()
    export_dir = Path(
        resolve_latest_export(f"{tmp_path}/parts").removeprefix("file://")
    )
    parts = [
        part_file.read_bytes().splitlines()
        for part_file in sorted(export_dir.glob("part-*"))
    ]
    assert len(parts) > 1 and all(part[0] == header for part in parts)
    assert [line for part in parts for line in part[1:]] == lines
