"""Tests for atomic store commits and shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from samplelake.sources import store as storage
from samplelake.sources.filesystem import resolve
from samplelake.sources.store import Store
from samplelake.workspace import (
    run_concurrently,
    default_settings,
    materialize,
    scratch_location,
    temporary_scratch,
)
from tests.support import assert_same_rows, frame, explain_plan, collect_rows

SCHEMA = "key string, value int"


def test_replace_can_read_from_target_table(spark, store):
    store.replace("numbers", spark.range(4))
    assert collect_rows(
        store.replace("numbers", store.read("numbers").filter("id > 2"))
    ) == [(3,)]
    assert store.read("numbers", version=1).count() == 4
    assert [spark.read.parquet(folder).count() for folder in store.superseded()] == [4]


def test_failed_commit_publishes_no_partial_changes(spark, store):
    store.replace("numbers", spark.range(1))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            replace={"other": spark.range(1), "numbers": failing_df},
            marks={"done": True},
        )
    reopened = Store(spark, store.root)
    assert (
        reopened.names(),
        collect_rows(reopened.read("numbers")),
        reopened.mark("done"),
    ) == (["numbers"], [(0,)], None)


def test_missing_table_raises_unless_fallback_schema_is_given(store):
    assert store.read("absent", or_empty=SCHEMA).dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


def test_upsert_replaces_all_matching_rows_without_rewriting_unaffected_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MERGE_PARTS", 3)
    store = Store(spark, tmp_path / "a store é")
    expected = {"untouched": 0}
    initial_files = set(
        store.replace(
            "table", frame(spark, [("untouched", 0)] * 2, SCHEMA).coalesce(1)
        ).inputFiles()
    )
    for value in range(7):
        expected |= dict.fromkeys(keys := [None, "ab"[value % 2], str(value)], value)
        store.commit(
            upsert={
                "table": (
                    frame(spark, [(key, value) for key in keys] * 2, SCHEMA),
                    ["key"],
                )
            }
        )
        assert_same_rows(store.read("table"), list(expected.items()) * 2)
    current_files = set(store.read("table").inputFiles())
    assert (
        initial_files < current_files
        and len({Path(file).parent for file in current_files}) < 7
    )

    store.commit(append={"table": frame(spark, [(-1, None)], "value int, key string")})
    assert_same_rows(
        store.read("table"), [*expected.items(), *expected.items(), (None, -1)]
    )


def test_delete_from_partitioned_table_preserves_partition_column(
    spark, store, tmp_path
):
    frame(spark, [("a", 1), ("b", 2)], SCHEMA).write.partitionBy("value").parquet(
        str(tmp_path / "table")
    )
    store.attach({"table": tmp_path / "table"}).commit(
        delete={"table": (frame(spark, [("a", 0)], SCHEMA), ["key"])}
    )
    assert collect_rows(store.read("table")) == [("b", 2)]


def test_commits_are_visible_to_other_store_instances(spark, store):
    assert store.names() == []
    Store(spark, store.root).replace("numbers", spark.range(1))
    assert store.names() == ["numbers"]


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        temp_files = run_concurrently(
            spark, *[lambda: materialize(spark.range(1)).inputFiles()[0]] * 2
        )
    assert outer_df.count() == 1 and not any(
        Path(resolve(file)[1]).exists() for file in temp_files
    )


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("table", frame(spark, [], SCHEMA))
    with pytest.raises(ValueError, match="do not fit"):
        store.commit(append={"table": frame(spark, [], "key string, value double")})


def test_reset_drops_other_tables_and_markers(spark, store):
    store.commit(replace={"old": spark.range(1)}, marks={"done": True})
    store.commit(replace={"new": store.read("old")}, reset=True)
    assert (store.names(), store.mark("done")) == (["new"], None)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(resolve(file)[1]).is_relative_to(resolve(checkpoint_dir)[1])
        for file in df.inputFiles()
    )


def test_highly_compressible_materialized_table_is_not_auto_broadcast(spark):
    duplicates_df = materialize(
        spark.range(5_000_000).selectExpr("repeat('x', 60) AS key")
    )
    assert "Broadcast" not in explain_plan(duplicates_df.join(duplicates_df, "key"))


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_default_settings_preserves_explicit_config_and_restores_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(explicit_key)
    with default_settings(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key) == "0"
