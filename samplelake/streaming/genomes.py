"""Streaming ingestion of genome requests and genome files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from samplelake.functions.accessions import genome_path, is_valid_accession
from samplelake.functions.sequences import gc_content
from samplelake.names import GENOME_SUFFIX, REGISTRY_SCHEMA, REGISTRY_TABLE, SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.operators.tasks import flat_map_rows
from samplelake.plans.registry.downloads import (
    download_missing_files,
    get_requested_samples,
)
from samplelake.plans.registry.registration import INVALID_ID_REASON
from samplelake.sources.fasta import parse_contig_sequences, filter_genome_files
from samplelake.sources.filesystem import Folder
from samplelake.sources.folders import list_file_names
from samplelake.sources.store import Store
from samplelake.sources.transfer import compute_size_and_md5
from samplelake.streaming.plumbing import poll_into_store, write_to_store
from samplelake.workspace import materialize, repartition_evenly

LIVE_REGISTRY_TABLE = "requested_genomes"
REJECTED_REQUESTS_TABLE = "rejected_requests"
ARRIVALS_TABLE = "genome_arrivals"

LIVE_REGISTRY_SCHEMA = (
    f"{REGISTRY_SCHEMA}, request_count long, last_seq long, last_requested_at timestamp"
)
ARRIVALS_SCHEMA = (
    "sample_accession string, md5 string, readable boolean, gc_content double"
)


def register_requests(
    requests: DataFrame,
    store: Store,
    base_url: str,
    folder: str,
    *,
    recorded_folder: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Download each newly requested genome and upsert it into the registry.

    The same commit upserts ``requested_genomes``, which also tracks the request count and the latest request.
    Invalid requests and failed downloads are appended to ``rejected_requests`` with the rejection reason.
    """

    def build_changes(batch_df: DataFrame) -> dict:
        registry_df = store.read(LIVE_REGISTRY_TABLE, or_empty=LIVE_REGISTRY_SCHEMA)
        unregistered_df = get_requested_samples(batch_df).join(
            registry_df, SAMPLE, "left_anti"
        )
        downloads_df = download_missing_files(
            unregistered_df, base_url, folder, sidecars=True
        )

        request_stats_df = batch_df.selectExpr(
            SAMPLE,
            "1 AS request_count",
            "seq AS last_seq",
            "requested_at AS last_requested_at",
        )
        existing_df = registry_df.join(
            get_requested_samples(batch_df), SAMPLE, "left_semi"
        )
        combined_df = existing_df.unionByName(
            request_stats_df, allowMissingColumns=True
        ).unionByName(downloads_df, allowMissingColumns=True)
        updates_df = combined_df.groupBy(SAMPLE).agg(
            genome_path(recorded_folder or folder).alias("file_path"),
            F.max("md5").alias("md5"),
            F.sum("request_count").alias("request_count"),
            F.max("last_seq").alias("last_seq"),
            max_by("last_requested_at", "last_seq").alias("last_requested_at"),
        )
        updates_df = materialize(updates_df.filter("md5 IS NOT NULL"))
        new_entries_df = updates_df.join(downloads_df, SAMPLE, "left_semi").select(
            SAMPLE, "file_path", "md5"
        )

        failed_df = join_null_safe(
            batch_df,
            downloads_df.filter("reason IS NOT NULL").select(SAMPLE, "reason"),
            [SAMPLE],
        )
        invalid_df = batch_df.filter(~is_valid_accession()).withColumn(
            "reason", lit(INVALID_ID_REASON)
        )
        return {
            "upsert": {
                LIVE_REGISTRY_TABLE: (updates_df, [SAMPLE]),
                REGISTRY_TABLE: (new_entries_df, [SAMPLE]),
            },
            "append": {REJECTED_REQUESTS_TABLE: failed_df.unionByName(invalid_df)},
        }

    return write_to_store(
        requests, store, LIVE_REGISTRY_TABLE, build_changes, every=every
    )


def ingest_genome_arrivals(
    location: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the MD5, readability flag and GC content of each new non-empty genome file in a folder.

    Files must be moved into place atomically by renaming. Spark's file source skips, reprocesses or fails on some
    file names, so each trigger anti-joins the folder listing against the stored table, and tasks read the new files.
    """
    folder = Folder(location)

    def profile_genome(sample: str):
        try:
            body = folder.read(sample + GENOME_SUFFIX)
        except FileNotFoundError:
            return []
        sequences = parse_contig_sequences(body)
        return (
            [
                (
                    sample,
                    compute_size_and_md5([body])[1],
                    bool(sequences),
                    gc_content(sequences),
                )
            ]
            if body
            else []
        )

    def build_changes() -> dict:
        listing_df = filter_genome_files(
            list_file_names(store.spark, folder.location, GENOME_SUFFIX)
        )
        new_files_df = listing_df.join(
            store.read(ARRIVALS_TABLE, or_empty=ARRIVALS_SCHEMA), SAMPLE, "left_anti"
        )
        arrivals_df = materialize(
            flat_map_rows(
                repartition_evenly(new_files_df.select(SAMPLE), SAMPLE),
                profile_genome,
                ARRIVALS_SCHEMA,
            )
        )
        return (
            {} if arrivals_df.isEmpty() else {"append": {ARRIVALS_TABLE: arrivals_df}}
        )

    return poll_into_store(store, ARRIVALS_TABLE, build_changes, every)
