"""End-to-end tests for work list processing."""

from collections import Counter

import pytest

from samplelake import cli
from samplelake.names import (
    ALLELES_TABLE,
    PROFILES_TABLE,
    REGISTRY_TABLE,
    RUN_STATS_SCHEMA,
    RUN_STATS_TABLE,
)
from samplelake.plans.mlst import queries, work_list
from samplelake.sources.delimited import resolve_latest_export, read_delimited
from samplelake.sources.snapshot import open_store
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_gzipped_fasta,
    frame,
    make_snapshot_test,
    read_table_rows,
)


@make_snapshot_test()
def test_process_requested_genomes_matches_brute_force(spark, snapshot):
    file_tables = (
        read_table_rows(snapshot, name, "file_name", "body")
        for name in ("remote_files", "local_files")
    )
    files = {
        name: body for file_rows in file_tables for name, body in file_rows if body
    }
    run_counts = Counter(
        sample
        for sample, _ in set(
            read_table_rows(snapshot, "run", "sample_accession", "run_accession")
        )
    )
    failure_statuses, genomes = {}, {}
    for (sample,) in set(read_table_rows(snapshot, "requests", "sample_accession")):
        if sample is None or not sample.lower().startswith("sam"):
            failure_statuses[sample] = "invalid"
        elif f"{sample}.fa.gz" not in files:
            failure_statuses[sample] = "unavailable"
        elif isinstance(
            contigs := brute_force.parse_fasta(files[f"{sample}.fa.gz"]), str
        ):
            failure_statuses[sample] = "unreadable"
        else:
            genomes[sample] = [bases for _, bases in contigs]
    expected = [
        (sample, status, None, None, None, None, 0)
        for sample, status in failure_statuses.items()
    ]
    for sample, typing_result in brute_force.sequence_types(snapshot, genomes).items():
        expected.append(
            (
                sample,
                "done",
                brute_force.gc_content(genomes[sample]),
                *typing_result,
                run_counts[sample],
            )
        )
    assert_same_rows(queries.process_requested_genomes(spark, snapshot), expected)


def test_restart_updates_and_exports_run_stats_without_refetching(
    spark, odd, tmp_path, monkeypatch
):
    store = open_store(spark, odd, ALLELES_TABLE, PROFILES_TABLE)
    unchanged_rows = [
        ("SAM2", "r3", 2.0, False, "2", "b"),
        (None, None, 3.0, None, None, None),
    ]
    initial_rows = [
        ("SAM1", "r1", 1.0, True, "1", "a"),
        ("SAM1", None, None, None, None, None),
        *unchanged_rows,
    ]
    store.replace(RUN_STATS_TABLE, frame(spark, initial_rows, RUN_STATS_SCHEMA))
    (source_dir := tmp_path / "source").mkdir()
    (source_dir / "SAM1.fa.gz").write_bytes(make_gzipped_fasta("G"))
    # This corrupt file is synthetic test data.
    (source_dir / "SAM2.fa.gz").write_bytes(b"not gzip")
    (tmp_path / "ids.txt").write_text("SAM1\nSAM2\nSAM3\nERR4\nSAM1\n")
    path_options = f"--folder {tmp_path}/genomes --export {tmp_path}/export --output {tmp_path}/outcomes"
    args = cli.parse_args(
        f"process --store {store.root} --ids {tmp_path}/ids.txt --base-url {source_dir} {path_options}".split()
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(work_list, "call_alleles", raise_interrupted)
        cli.run(spark, args)
    (source_dir / "SAM1.fa.gz").write_bytes(make_gzipped_fasta("A"))
    cli.run(spark, args)

    outcomes_df = spark.read.parquet(f"{tmp_path}/outcomes").select(
        "sample_accession", "status", "runs_filled"
    )
    expected_outcomes = [
        ("SAM1", "done", 2),
        ("SAM2", "unreadable", 0),
        ("SAM3", "unavailable", 0),
        ("ERR4", "invalid", 0),
    ]
    assert_same_rows(outcomes_df, expected_outcomes)
    assert_same_rows(
        store.read(REGISTRY_TABLE).select("sample_accession"), [("SAM1",), ("SAM2",)]
    )
    expected_run_stats = [
        ("SAM1", "r1", 100.0, True, None, None),
        ("SAM1", None, 100.0, None, None, None),
        *unchanged_rows,
    ]
    assert_same_rows(store.read(RUN_STATS_TABLE), expected_run_stats)
    assert_same_rows(
        read_delimited(
            spark, resolve_latest_export(tmp_path / "export"), RUN_STATS_SCHEMA
        ),
        expected_run_stats,
    )
