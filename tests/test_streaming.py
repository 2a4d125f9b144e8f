"""Test streaming queries on out-of-order input in three micro-batches, injecting failures around the second commit."""

import random
from contextlib import suppress
from functools import partial
from os import utime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from samplelake.names import GENOME_FOLDER, REGISTRY_TABLE
from samplelake.plans.registry.upkeep import audit_registry
from samplelake.sources.folders import read_folder
from samplelake.sources.snapshot import read_sources, read_table, unpack_folders
from samplelake.sources.store import Store
from samplelake.streaming import genomes, metadata, sql
from samplelake.streaming.plumbing import read_parquet_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_gzipped_fasta,
    collect_rows,
    read_table_rows,
)

BATCHES = 3


class FaultInjectingStore(Store):
    """Store that fails once just before and once just after committing the second micro-batch."""

    def __init__(self, *args):
        super().__init__(*args)
        self.stops = ["after", "before"]

    def commit(self, **changes):
        failure_point = (
            self.stops.pop()
            if self.stops and 1 in changes.get("marks", {}).values()
            else None
        )
        if failure_point != "before":
            super().commit(**changes)
        if failure_point:
            raise InterruptedError(failure_point)


@pytest.fixture
def store(spark, tmp_path):
    faulty_store = FaultInjectingStore(spark, tmp_path / "store")
    yield faulty_store
    assert not faulty_store.stops


def run_to_completion(start_query, store) -> None:
    while store.stops:
        pending_failures = len(store.stops)
        with suppress(StreamingQueryException):
            return start_query().awaitTermination()
        if len(store.stops) == pending_failures:
            break
    start_query().awaitTermination()


@pytest.fixture
def deliver(spark, odd, store, tmp_path):
    """Return a function that streams tables from the ``odd`` snapshot to the query created by ``start_query``."""

    def stream_tables(start_query, *table_names: str) -> None:
        streams = []
        for name in table_names:
            (tmp_path / name).mkdir()
            streams.append(
                read_parquet_stream(
                    spark, tmp_path / name, read_table(spark, odd, name).schema
                )
            )
        for batch in range(BATCHES):
            for name in table_names:
                table = pq.read_table(f"{odd}/{name}.parquet")
                row_order = random.Random(1).sample(range(len(table)), len(table))
                pq.write_table(
                    table.take(row_order[batch::BATCHES]),
                    tmp_path / name / f"{batch}.parquet",
                )
            run_to_completion(lambda: start_query(*streams), store)

    return stream_tables


def test_species_report(spark, odd, store, deliver):
    sources = read_sources(spark, odd)
    deliver(
        lambda calls_df: metadata.maintain_species_report(calls_df, sources, store),
        "sylph",
    )
    assert_matches_sql(
        store.read(metadata.SPECIES_REPORT_TABLE), odd, sql.FINAL_SPECIES_COUNTS
    )


def test_run_queue(spark, odd, store, deliver):
    run_results_df = read_table(spark, odd, "run_results")
    deliver(
        lambda runs_df: metadata.queue_unprocessed_runs(runs_df, run_results_df, store),
        "run",
    )
    assert_matches_sql(store.read(metadata.QUEUE_TABLE), odd, sql.UNPROCESSED_RUNS)


def test_run_intake(odd, store, deliver):
    deliver(lambda runs_df: metadata.monitor_run_intake(runs_df, store), "run")
    assert_matches_sql(store.read(metadata.INTAKE_TABLE), odd, sql.RUN_INTAKE)


def test_registration(spark, odd, store, deliver, tmp_path):
    [source], folder = unpack_folders(spark, odd, "remote_files"), str(
        tmp_path / "genomes"
    )
    start_query = partial(
        genomes.register_requests, store=store, base_url=source, folder=folder
    )
    deliver(partial(start_query, recorded_folder=GENOME_FOLDER), "requests")
    registry_df = store.read(genomes.LIVE_REGISTRY_TABLE)
    assert_matches_sql(registry_df, odd, sql.REQUESTED_GENOMES)
    registered = {row[0] for row in collect_rows(registry_df)}
    expected_rejected = [
        row for row in read_table_rows(odd, "requests") if row[1] not in registered
    ]
    assert_same_rows(
        store.read(genomes.REJECTED_REQUESTS_TABLE).drop("reason"), expected_rejected
    )
    audit_df = audit_registry(
        store.read(REGISTRY_TABLE), read_folder(spark, folder), GENOME_FOLDER
    )
    assert_same_rows(
        audit_df.select("sample_accession", "status"),
        [(sample, "ok") for sample in registered],
    )


def test_ingests_each_file_exactly_once_regardless_of_mtime_or_name(store, tmp_path):
    (folder := tmp_path / "watched").mkdir()
    (folder / "empty.fa.gz").touch()
    names = ["SAM", "_a", ".a", "a[1]", "a:b", "a *%41"]
    expected = []
    # Synthetic genome files, including a corrupt one.
    arrivals = [
        (make_gzipped_fasta("ACGT"), 1.7e9, 50.0),
        (b"not gzip", 1e9, None),
        (make_gzipped_fasta("GGGA"), 1, 75.0),
    ]
    for batch, (body, mtime, gc_content) in enumerate(arrivals):
        for name in names:
            (folder / f"{name}{batch}.fa.gz").write_bytes(body)
            utime(folder / f"{name}{batch}.fa.gz", (mtime, mtime))
            expected.append((f"{name}{batch}", gc_content is not None, gc_content))
        run_to_completion(lambda: genomes.ingest_genome_arrivals(folder, store), store)
    assert_same_rows(store.read(genomes.ARRIVALS_TABLE).drop("md5"), expected)
