"""Tests for building, curating, reporting on and exporting the wide table."""

import gzip
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from samplelake import cli
from samplelake.names import RUN_STATS_TABLE, WIDE_TABLE
from samplelake.plans.catalogue import (
    curation,
    exports,
    integration,
    queries,
    release,
    reports,
    sql,
)
from samplelake.plans.metadata.audits import validate_sources
from samplelake.sources.delimited import resolve_latest_export, read_delimited
from samplelake.sources.filesystem import resolve
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    make_snapshot_test,
    collect_rows,
)

# Synthetic release data: the samples and their values are not real.
TABLES = {
    "assembly": (
        "sample_accession string, dataset string, note string",
        [
            *((f"SAMD{n}", "r1" if n < 3 else "r2", f"a{n}") for n in range(1, 6)),
            (None, "r2", "a6"),
        ],
    ),
    "assembly_stats": (
        "sample_accession string, total_length bigint, note string",
        [
            ("SAMD1", 5_000_000, "s1"),
            ("SAMD2", 4_800_000, "s2"),
            ("SAMD9", 3_000_000, "orphan"),
            (None, 100, "no key"),
        ],
    ),
    "checkm2": (
        "sample_accession string, score double, dataset string",
        [("SAMD1", 99.5, "qc"), ("SAMD3", 71.0, "qc")],
    ),
    "run": (
        "sample_accession string, run_accession string, dataset string",
        [
            *(
                ("SAMD1", "ERR1", "b1"),
                ("SAMD1", "ERR2", "b1"),
                ("SAMD2", "ERR3", "b1"),
            ),
            *(("SAMD2", "ERR3", "b2"), ("SAMD3", "ERR4", "b1"), ("SAMD4", None, "b1")),
        ],
    ),
    "sylph": (
        "sample_accession string, run_accession string, Species string",
        [
            ("SAMD1", "ERR1", "Escherichia coli"),
            ("SAMD1", "ERR2", "Escherichia coli"),
            ("SAMD2", "ERR3", "Salmonella diarizonae"),
            ("SAMD3", "ERR4", "Sarcina perfringens"),
            ("SAMD4", None, "salmonella diarizonae"),
        ],
    ),
}
WIDE_HEADER = (
    "sample_accession,dataset,note_x,total_length,note_y,score,dataset_checkm2,run_accession,dataset_run,"
    "run_accession_sylph,Species"
)
CURATED_COUNTS = [("Escherichia coli", 4), (None, 2), ("salmonella diarizonae", 1)]


@pytest.fixture
def sources(spark):
    return {name: frame(spark, rows, schema) for name, (schema, rows) in TABLES.items()}


@pytest.fixture
def sqlite_file(tmp_path):
    with closing(sqlite3.connect(tmp_path / "release.sqlite")) as conn, conn:
        conn.execute("CREATE TABLE unrelated (remark TEXT)")
        for name, (schema, rows) in TABLES.items():
            conn.execute(f"CREATE TABLE {name} ({schema.replace('string', 'text')})")
            conn.executemany(f"INSERT INTO {name} VALUES (?, ?, ?)", rows)
    return tmp_path / "release.sqlite"


def read_exported_lines(location, pattern: str = "*.csv", decode=bytes) -> set[str]:
    part_files = Path(resolve(resolve_latest_export(location))[1]).glob(
        f"part-{pattern}"
    )
    return {
        line
        for part_file in part_files
        for line in decode(part_file.read_bytes()).decode().splitlines()
    }


def test_cli_end_to_end_from_sqlite_to_reports(spark, store, sqlite_file, tmp_path):
    def run_cli(command: str) -> None:
        cli.run(spark, cli.parse_args([*command.split(), "--store", store.root]))

    store.replace("notes", spark.range(1))
    run_cli(f"integrate --sqlite {sqlite_file} --output {tmp_path}/wide.csv")
    assert store.names() == [WIDE_TABLE, "notes", "run"]
    csv_lines = read_exported_lines(tmp_path / "wide.csv")
    assert (
        len(csv_lines) == 11 and {WIDE_HEADER, ",r2,a6,100,no key,,,,,,"} <= csv_lines
    )
    assert (
        read_exported_lines(tmp_path / "wide.csv.gz", "*.csv.gz", gzip.decompress)
        == csv_lines
    )

    run_cli("curate")
    assert RUN_STATS_TABLE not in store.names() and store.read("run").count() == 6
    run_cli("curate --rebuild-run-stats")
    run_cli(f"export --table nf_stats --output {tmp_path}/runs.csv")
    assert (
        len(lines := read_exported_lines(tmp_path / "runs.csv")) == 6
        and "SAMD4,,,,," in lines
    )

    run_cli(f"species-report --output {tmp_path}/reports")
    expected_report = "species,count\nEscherichia coli,4\n,2\nsalmonella diarizonae,1\n"
    assert (tmp_path / "reports/species_report.csv").read_text() == expected_report

    run_cli(f"import-sqlite --sqlite {sqlite_file}")
    run_cli(f"taxa-report --min-count 2 --output {tmp_path}/taxa.tsv")
    assert (tmp_path / "taxa.tsv").read_text().splitlines() == [
        "table_name\ttaxon\tcount",
        "atb_tables\tEscherichia coli\t4",
        "atb_tables\t\t2",
        "sylph\tEscherichia coli\t2",
    ]
    run_cli(f"describe --output {tmp_path}/dictionary.tsv")
    assert (
        "run\t2\trun_accession\tstring\t6\t1"
        in (tmp_path / "dictionary.tsv").read_text().splitlines()
    )

    run_cli(f"integrate --reset --output {tmp_path}/wide.csv")
    assert store.names() == [WIDE_TABLE, "run"] and store.read(WIDE_TABLE).count() == 10


def test_cli_runs_query_on_snapshot(spark, odd, tmp_path):
    cli.run(
        spark,
        cli.parse_args(
            [
                "query",
                "--name",
                "taxon_counts",
                "--snapshot",
                odd,
                "--output",
                f"{tmp_path}/counts",
            ]
        ),
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"), odd, sql.CALLS_PER_SPECIES
    )


def test_empty_store_returns_empty_results_with_schema(store, tmp_path):
    assert reports.describe_store(store).isEmpty()
    reports.write_taxa_report(store, tmp_path / "taxa.tsv")
    assert (tmp_path / "taxa.tsv").read_text() == "table_name\ttaxon\tcount\n"
    run_stats_df = curation.seed_run_stats(store)
    assert run_stats_df.isEmpty()
    assert [dtype for _, dtype in run_stats_df.dtypes] == [
        "string",
        "string",
        "double",
        "boolean",
        "string",
        "string",
    ]


@pytest.mark.parametrize("table", ["run", "ATB_TABLES"])
def test_export_rejects_unpublished_tables(spark, store, tmp_path, table):
    store.replace(table, spark.range(1))
    with pytest.raises(ValueError, match=table):
        exports.export_table(store, table, tmp_path / "export")
    assert not (tmp_path / "export").exists()


def test_wide_table_reports_count_only_stored_rows(store, sources, tmp_path):
    store.commit(replace=sources)
    with pytest.raises(LookupError, match=WIDE_TABLE):
        reports.write_species_report(store, tmp_path)
    store.replace(
        WIDE_TABLE, integration.join_source_tables(sources).filter("species IS NULL")
    )
    assert collect_rows(reports.write_species_report(store, tmp_path)) == [(None, 2)]
    taxa_rows = collect_rows(reports.write_taxa_report(store, tmp_path / "taxa.tsv"))
    assert [row for row in taxa_rows if row[0] == WIDE_TABLE] == [(WIDE_TABLE, None, 2)]


def test_cli_adds_release_to_integrated_store(spark, store, sources, tmp_path):
    for folder, tables in {
        "earlier": integration.split_by_release(sources, "r2")[0],
        "later": sources,
    }.items():
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    for command in (
        f"integrate --snapshot {tmp_path}/earlier --output {tmp_path}/wide.csv",
        f"add-release --snapshot {tmp_path}/later --release r2",
    ):
        cli.run(spark, cli.parse_args([*command.split(), "--store", store.root]))
    assert_same_rows(store.read(WIDE_TABLE), integration.join_source_tables(sources))


@make_snapshot_test()
def test_species_index_counts_match_exported_rows(spark, snapshot):
    index_df = queries.export_by_species(spark, snapshot)
    assert_matches_sql(
        index_df.drop("folder"), snapshot, sql.ROWS_AND_SAMPLES_PER_SPECIES
    )
    assert (
        len({folder.lower() for (folder,) in collect_rows(index_df.select("folder"))})
        == index_df.count()
    )


def test_species_reexport_has_no_stale_folders(spark, sources, tmp_path):
    wide_df = integration.join_source_tables(sources)
    exports.export_by_species(wide_df, tmp_path)
    ecoli_df = wide_df.filter("species = 'Escherichia coli'")
    [(_, folder, _, _)] = collect_rows(exports.export_by_species(ecoli_df, tmp_path))
    export_dir = Path(resolve(resolve_latest_export(tmp_path))[1])
    assert [path for path in export_dir.iterdir() if path.is_dir()] == [
        export_dir / folder
    ]
    assert_same_rows(
        read_delimited(spark, export_dir / folder, wide_df.schema), ecoli_df
    )
    assert (export_dir / exports.SPECIES_INDEX_FILE).read_text().splitlines()[1:] == [
        f"Escherichia coli,{folder},4,1"
    ]


def test_add_release_is_idempotent_and_does_not_rewrite_unaffected_files(
    store, sources
):
    base_tables, release_tables = integration.split_by_release(sources, "r2")
    store.commit(
        replace={**base_tables, WIDE_TABLE: integration.join_source_tables(base_tables)}
    )
    original_files = set(store.read(WIDE_TABLE).inputFiles())
    for _ in range(2):
        assert_same_rows(
            integration.add_release(store, "r2", release_tables),
            integration.join_source_tables(sources),
        )
    assert store.version() == 2 and original_files < set(
        store.read(WIDE_TABLE).inputFiles()
    )
    assert_same_rows(store.read("assembly"), sources["assembly"])


def test_diff_detects_values_moved_between_columns(spark):
    schema = "sample_accession string, x int, y int"
    before_df = frame(
        spark, [("moved", 1, None), ("gone", 1, 1), (None, 1, 1), (None, 1, 1)], schema
    )
    after_df = frame(spark, [("moved", None, 1), (None, 1, 1)], schema)
    expected = [
        ("moved", "changed", 1, 1, 1, 1),
        ("gone", "removed", 1, 0, 0, 1),
        (None, "changed", 2, 1, 0, 1),
    ]
    assert_same_rows(integration.find_changed_samples(before_df, after_df), expected)


@pytest.mark.parametrize("stage", ["curate", "write_species_report"])
def test_interrupted_release_resumes_and_skips_completed_stages(
    store, sources, tmp_path, monkeypatch, stage
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, stage, raise_interrupted)
        release.publish_release(store, sources, tmp_path, "r2")

    monkeypatch.setattr(release, "store_wide_table", raise_interrupted)
    monkeypatch.setattr(release, "seed_run_stats", raise_interrupted)
    assert (
        collect_rows(release.publish_release(store, sources, tmp_path, "r2"))
        == CURATED_COUNTS
    )
    assert (
        len(read_exported_lines(tmp_path / "atb_tables.csv")) == 8
        and len(read_exported_lines(tmp_path / "nf_stats.csv")) == 6
    )


def test_validation_stores_clean_and_quarantined_rows(spark, store):
    rows = [("SAM1", 1), ("SAM1", 1), ("SAM1", 2), ("ERR1", 3), ("ERR1", 3)]
    df = frame(spark, rows, "sample_accession string, n int")
    assert collect_rows(validate_sources(store, {"run": df})) == [("run", 5, 2, 1, 2)]
    assert_same_rows(store.read("run_clean"), [("SAM1", 1), ("SAM1", 2)])
    assert collect_rows(store.read("run_quarantine")) == [("run", "ERR1", 3)] * 2
    with pytest.raises(ValueError, match="sylph"):
        validate_sources(store, {"run": df, "sylph": df.drop("sample_accession")})
