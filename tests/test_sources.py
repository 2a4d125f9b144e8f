"""Tests for SQLite, delimited text, folder and download I/O."""

import csv
import io
import itertools
import math
import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime
from urllib.error import HTTPError

import pytest

from samplelake.sources import folders, transfer
from samplelake.sources.delimited import (
    resolve_latest_export,
    read_delimited,
    write_export,
    write_report,
)
from samplelake.sources.filesystem import Folder
from samplelake.sources.folders import list_folder, read_folder
from samplelake.sources.sqlite import read_sqlite
from tests.support import (
    assert_same_rows,
    read_files,
    frame,
    explain_plan,
    collect_rows,
)


def create_database(path, script: str) -> str:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_sqlite_rows_are_read_once_across_ranges_and_files(spark, tmp_path):
    ids = [-(2**63), -5, *range(1, 50), 10**12, 2**63 - 1]
    values = ", ".join(f"({n}, {n})" for n in ids)
    scripts = [
        f"CREATE TABLE t (n BIGINT); INSERT INTO t (rowid, n) VALUES {values};",
        "CREATE TABLE t (n BIGINT PRIMARY KEY) WITHOUT ROWID; INSERT INTO t VALUES (1), (2);",
        "CREATE TABLE u (n BIGINT); INSERT INTO u VALUES (3), (4); CREATE VIEW t AS SELECT n FROM u;",
        "CREATE TABLE t (n BIGINT);",
        "CREATE TABLE unrelated (n TEXT);",
    ]
    files = [
        create_database(tmp_path / f"{index}?#.db", script)
        for index, script in enumerate(scripts)
    ]
    files_before = read_files(tmp_path)
    assert_same_rows(
        read_sqlite(spark, files, "t", bytes_per_task=2000),
        [(n,) for n in [*ids, 1, 2, 3, 4]],
    )
    assert read_files(tmp_path) == files_before


def test_sqlite_schema_uses_declared_types_and_overrides(spark, tmp_path):
    script = """
        CREATE TABLE t ("a ""b" VARCHAR(9), x NUMERIC, y BLOB, at DATETIME, day DATE, ok BOOLEAN, loose, n TEXT);
        INSERT INTO t VALUES ('', 1, x'00', '2024-01-01 00:00:00.000001', '2024-01-02', 1, 7, '42'),
                             (' é', 1.5, NULL, '2024-01-01T01:00:00+01:00', NULL, 0, 'seven', NULL);
    """
    files = [create_database(tmp_path / "t.db", script)]
    assert collect_rows(read_sqlite(spark, files, "t", types={"n": "bigint"})) == [
        (
            "",
            1.0,
            b"\0",
            datetime(2024, 1, 1, 0, 0, 0, 1, UTC),
            date(2024, 1, 2),
            True,
            "7",
            42,
        ),
        (" é", 1.5, None, datetime(2024, 1, 1, tzinfo=UTC), None, False, "seven", None),
    ]
    assert read_sqlite(spark, files, "t", columns=["x", 'a "b']).dtypes == [
        ("x", "double"),
        ('a "b', "string"),
    ]


@pytest.mark.parametrize(
    "kind, value",
    [("INTEGER", "'many'"), ("INTEGER", "1.5"), ("REAL", "''"), ("TIMESTAMP", "5")],
)
def test_sqlite_type_mismatch_error_includes_column_name(spark, tmp_path, kind, value):
    files = [
        create_database(
            tmp_path / "t.db",
            f"CREATE TABLE t (n50 {kind}); INSERT INTO t VALUES (1), ({value});",
        )
    ]
    with pytest.raises(Exception, match=r"column t\.n50"):
        read_sqlite(spark, files, "t").count()


def test_sqlite_table_is_not_auto_broadcast(spark, tmp_path):
    df = read_sqlite(
        spark, [create_database(tmp_path / "t.db", "CREATE TABLE t (n INT);")], "t"
    )
    assert "Broadcast" not in explain_plan(df.join(df, "n"))


def test_missing_sqlite_table_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="sylph"):
        read_sqlite(
            spark, [create_database(tmp_path / "t.db", "CREATE TABLE t (n);")], "sylph"
        )


@pytest.mark.parametrize("sep, gzip", [(",", False), ("\t", True)])
def test_export_round_trips_edge_case_values(spark, tmp_path, sep, gzip):
    tokens = ["", ",", "\t", '"', "\\", "\n", "\r", " ", "#", "N", "🧫", "\0", "﻿"]
    texts = [
        None,
        "NULL",
        "null",
        "x" * 50_000,
        *map("".join, itertools.product(tokens, repeat=3)),
    ]
    numbers = itertools.cycle([None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2])
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 1, UTC)
    rows = [(text, next(numbers), 2**63 - 1, timestamp, text) for text in texts] + [
        (None,) * 5
    ]
    df = frame(spark, rows, "first string, x double, n long, at timestamp, last string")
    export_dir = write_export(df, tmp_path, sep=sep, gzip=gzip)
    assert_same_rows(read_delimited(spark, export_dir, df.schema, sep), rows)


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    write_export(spark.range(5), tmp_path)
    write_export(spark.range(1), tmp_path)
    with pytest.raises(Exception, match="stopped"):
        write_export(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            tmp_path,
        )
    assert collect_rows(
        read_delimited(spark, resolve_latest_export(tmp_path), "id long")
    ) == [(0,)]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.csv(str(tmp_path), header=True)


def test_report_is_single_ordered_file_with_header(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = tmp_path / "new" / "report.csv"
    df = spark.range(100).selectExpr("id", """'a "b",\\nc' AS text""")
    write_report(df.orderBy("id", ascending=False), path)
    expected = [["id", "text"], *([str(n), 'a "b",\nc'] for n in reversed(range(100)))]
    assert list(csv.reader(io.StringIO(path.read_text()))) == expected

    write_report(df.limit(0), path)
    assert read_files(path.parent) == {"report.csv": b"id,text\n"}


def test_folder_source_includes_empty_hidden_and_special_character_files(
    spark, tmp_path
):
    files = {"empty.gz": b"", "_a.gz": b"1", ".b.gz": b"22", "c: [*] é%41.gz": b"333"}
    for name, body in (files | {"other.txt": b""}).items():
        (tmp_path / name).write_bytes(body)
    (tmp_path / "folder.gz").mkdir()
    assert_same_rows(
        read_folder(spark, tmp_path, ".gz").drop("modified_at"), list(files.items())
    )
    assert_same_rows(
        list_folder(spark, tmp_path, ".gz"),
        [(name, len(body)) for name, body in files.items()],
    )
    assert list_folder(spark, tmp_path / "absent").isEmpty()


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch, settings):
    settings({"fs.viewfs.mounttable.remote.link./files": tmp_path.as_uri()})
    monkeypatch.setattr(folders, "PAGE_NAMES", 2)
    names = ["a.gz", "_b.gz", ".c.gz", "d[1].gz", "é.gz"]
    for name in [*names, "other.txt"]:
        (tmp_path / name).touch()
    original_create = spark.createDataFrame
    page_sizes = []
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda page: page_sizes.append(len(page)) or original_create(page),
    )
    assert_same_rows(
        folders.list_file_names(spark, "viewfs://remote/files", ".gz"),
        [(name,) for name in names],
    )
    assert page_sizes == [2, 2, 1]


def test_folder_source_is_not_auto_broadcast(spark, tmp_path):
    files_df = read_folder(spark, tmp_path)
    assert "Broadcast" not in explain_plan(files_df.join(files_df, "file_name"))


class FakeResponse(io.BytesIO):
    def __init__(self, body: bytes, content_length: int):
        super().__init__(body)
        self.headers = {"Content-Length": str(content_length)}


@pytest.fixture
def web(monkeypatch):
    """Stub ``urlopen`` and return its response queue and the list of requested URLs."""
    responses, requested_urls = [], []

    def fake_urlopen(url: str, timeout: int):
        requested_urls.append(url)
        response = responses.pop(0)
        if isinstance(response, int):
            raise HTTPError(url, response, "refused", None, None)
        return response

    monkeypatch.setattr(transfer, "urlopen", fake_urlopen)
    monkeypatch.setattr(transfer, "RETRY_DELAYS_SECONDS", (0, 0))
    return responses, requested_urls


def test_download_retries_after_server_error_or_truncated_response(web, tmp_path):
    responses, requested_urls = web
    responses += [503, FakeResponse(b"ab", 3), FakeResponse(b"abc", 3)]
    size, md5 = transfer.FileSource("https://genomes.example/").download(
        "a b.gz", Folder(tmp_path)
    )
    assert (size, md5) == (3, "900150983cd24fb0d6963f7d28e17f72")
    assert (
        read_files(tmp_path) == {"a b.gz": b"abc"}
        and requested_urls == ["https://genomes.example/a%20b.gz"] * 3
    )


@pytest.mark.parametrize(
    "failures, error",
    [
        ([404], FileNotFoundError),
        ([403], PermissionError),
        ([FakeResponse(b"", 0)], FileNotFoundError),
        ([FakeResponse(b"ab", 3) for _ in range(3)], ConnectionError),
    ],
)
def test_failed_download_leaves_folder_unchanged(web, tmp_path, failures, error):
    web[0].extend(failures)
    (tmp_path / "a.gz").write_bytes(b"old")
    with pytest.raises(error):
        transfer.FileSource("https://genomes.example/").download(
            "a.gz", Folder(tmp_path)
        )
    assert read_files(tmp_path) == {"a.gz": b"old"}


def test_refresh_downloads_once_and_can_treat_forbidden_as_missing(web, tmp_path):
    responses, requested_urls = web
    responses += [FakeResponse(b"new", 3), 403]
    source = transfer.FileSource("https://genomes.example/", forbidden_is_missing=True)
    source.refresh("a.gz", Folder(tmp_path), "another digest")
    assert read_files(tmp_path) == {"a.gz": b"new"} and len(requested_urls) == 1
    with pytest.raises(FileNotFoundError):
        source.refresh("b.gz", Folder(tmp_path), "another digest")
