"""Tests for the side effects of registry jobs on files and stored tables, including failures and reruns."""

import hashlib

import pytest

from samplelake import cli
from samplelake.plans.registry import checksums, downloads, registration, upkeep
from samplelake.sources.snapshot import open_store, unpack_folders
from tests.support import (
    assert_same_rows,
    read_files,
    frame,
    collect_rows,
    read_table_rows,
)

# Placeholder contents are sufficient because these jobs never parse the files.
SOURCE_FILES = {
    "SAM1.fa.gz": b"one",
    "SAM2.fa.gz": b"two",
    "SAM3.fa.gz": b"three",
    "SAM4.fa.gz": b"",
}
LOCAL_FILES = {"SAM1.fa.gz": b"o", "SAM1.fa.gz.md5": b" Stale\n", "SAM2.fa.gz": b""}


def md5(body: bytes) -> str:
    return hashlib.md5(body).hexdigest()


def with_sidecars(files: dict[str, bytes]) -> dict[str, bytes]:
    return files | {
        f"{name}.md5": f"{md5(body)}\n".encode() for name, body in files.items()
    }


def populate_folder(path, files: dict[str, bytes]) -> str:
    path.mkdir()
    for name, body in files.items():
        (path / name).write_bytes(body)
    return str(path)


@pytest.fixture
def source(tmp_path):
    return populate_folder(tmp_path / "source", SOURCE_FILES)


@pytest.fixture
def folder(tmp_path):
    return populate_folder(tmp_path / "genomes", LOCAL_FILES)


@pytest.fixture
def ids(spark):
    return lambda *samples: frame(
        spark, [(sample,) for sample in samples], "sample_accession string"
    )


def test_fetch_skips_existing_files_and_leaves_no_partial_downloads(
    store, source, folder, ids
):
    requests_df = ids(
        "SAM1",
        "SAM2",
        "SAM3",
        "SAM3",
        "SAM4",
        "SAM5",
        "sam/../../SAM3",
        "SAM" + "9" * 300,
        "ERR1",
        None,
    )
    first_run_df = downloads.fetch_files(store, requests_df, source, folder)
    assert dict(collect_rows(first_run_df.groupBy("status").count())) == {
        "present": 1,
        "fetched": 2,
        "failed": 4,
    }
    assert read_files(folder) == LOCAL_FILES | {
        "SAM2.fa.gz": b"two",
        "SAM3.fa.gz": b"three",
    }

    second_run_df = downloads.fetch_files(store, requests_df, source, folder)
    assert dict(collect_rows(second_run_df.groupBy("status").count())) == {
        "present": 3,
        "failed": 4,
    }


def test_strict_mode_rejects_invalid_id_before_downloading(store, source, folder, ids):
    with pytest.raises(registration.RegistrationError, match="' SAM2'"):
        registration.register_genomes(store, ids("SAM3", " SAM2"), source, folder)
    assert read_files(folder) == LOCAL_FILES and store.names() == []


def test_failed_strict_run_commits_nothing_and_retry_reuses_downloads(
    store, source, folder, ids, tmp_path
):
    with pytest.raises(registration.RegistrationError, match="SAM5"):
        registration.register_genomes(store, ids("SAM3", "SAM5"), source, folder)
    assert store.names() == []
    registry_df = registration.register_genomes(
        store, ids("SAM3"), str(tmp_path / "no source"), folder
    )
    assert collect_rows(registry_df) == [
        ("SAM3", f"{folder}/SAM3.fa.gz", md5(b"three"))
    ]


def test_lenient_mode_records_rejection_reasons_and_writes_sidecars(
    store, source, folder, ids
):
    for _ in range(2):
        requests_df = ids("SAM1", "SAM2", "SAM4", "", None)
        registry_df = registration.register_genomes(
            store, requests_df, source, folder, strict=False
        )
        assert_same_rows(
            registry_df.drop("file_path"), [("SAM1", md5(b"o")), ("SAM2", md5(b"two"))]
        )
    assert read_files(folder) == with_sidecars(
        {"SAM1.fa.gz": b"o", "SAM2.fa.gz": b"two"}
    )
    invalid_reason = registration.INVALID_ID_REASON
    expected_rejected = [
        ("SAM4", "not at the source"),
        ("", invalid_reason),
        (None, invalid_reason),
    ]
    assert_same_rows(store.read(registration.REJECTED_TABLE), expected_rejected)


def test_checksum_folder_overwrites_stale_sidecars(spark, folder):
    assert_same_rows(
        checksums.checksum_folder(spark, folder),
        [("SAM1", 1, md5(b"o")), ("SAM2", 0, md5(b""))],
    )
    assert read_files(folder) == with_sidecars({"SAM1.fa.gz": b"o", "SAM2.fa.gz": b""})


def test_sync_repairs_mismatches_reported_by_audit(
    spark, store, source, folder, tmp_path
):
    def run_cli(command: str) -> None:
        cli.run(
            spark,
            cli.parse_args(
                [*command.split(), "--store", store.root, "--folder", folder]
            ),
        )

    def run_audit(output_name: str) -> list[tuple]:
        run_cli(f"audit --output {tmp_path}/{output_name}")
        return sorted(
            collect_rows(
                spark.read.parquet(f"{tmp_path}/{output_name}").drop("file_md5")
            )
        )

    (tmp_path / "ids.txt").write_text("SAM1\nSAM2\n")
    run_cli(f"adopt-sidecars --ids {tmp_path}/ids.txt")
    assert collect_rows(registration.read_registry(store).select("md5")) == [("Stale",)]
    assert run_audit("before") == [("SAM1", "mismatch", False)]

    run_cli(f"sync --base-url {source}")
    assert read_files(folder) == with_sidecars(
        {"SAM1.fa.gz": b"one", "SAM2.fa.gz": b"two"}
    )
    assert run_audit("after") == [("SAM1", "ok", True), ("SAM2", "unregistered", True)]
    resync_df = upkeep.sync_folder(store, source, folder)
    assert (
        collect_rows(resync_df.select("action", "registry_changed"))
        == [("kept", False)] * 2
    )

    run_cli(f"register --ids {tmp_path}/ids.txt --base-url {source}")
    assert run_audit("last") == [("SAM1", "ok", True), ("SAM2", "ok", True)]


def test_purge_deletes_only_targeted_samples_and_is_idempotent(spark, odd):
    store = open_store(spark, odd, "sylph", "run", "genomes", "local_files")
    purged_ids = {row[0] for row in collect_rows(upkeep.purge_samples(store))}
    deleted_keys = purged_ids | {
        sample + suffix for sample in purged_ids for suffix in (".fa.gz", ".fa.gz.md5")
    }
    for name in ("run", "genomes", "local_files"):
        assert_same_rows(
            store.read(name),
            [row for row in read_table_rows(odd, name) if row[0] not in deleted_keys],
        )
    assert_same_rows(
        upkeep.purge_samples(store), [(sample, 0, 0, 0, 0) for sample in purged_ids]
    )


def test_purge_lists_files_in_plain_folder_without_deleting_them(spark, odd):
    store, [folder] = open_store(spark, odd, "sylph", "run"), unpack_folders(
        spark, odd, "local_files"
    )
    files_before = read_files(folder)
    report_df = upkeep.purge_samples(store, folder=folder)
    totals_df = report_df.groupBy().sum(
        "deleted_files", "freed_bytes", "pending_files", "pending_bytes"
    )
    assert collect_rows(totals_df) == [(0, 0, 2, 2)]
    pending_df = store.read(upkeep.PURGED_FILES_TABLE).select("file_name", "size_bytes")
    assert_same_rows(pending_df, [("SAMP1.fa.gz", 0), ("SAMP1.fa.gz.md5", 2)])
    assert read_files(folder) == files_before
