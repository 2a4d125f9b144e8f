"""Plan and run downloads. Any non-empty file counts as present, even if it is corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from samplelake.functions.accessions import (
    genome_file_name,
    genome_path,
    is_valid_accession,
)
from samplelake.names import GENOME_SUFFIX, SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.operators.tasks import flat_map_rows
from samplelake.sources.fasta import filter_genome_files
from samplelake.sources.filesystem import Folder
from samplelake.sources.store import Store
from samplelake.sources.transfer import (
    TRANSFER_ERRORS,
    FileSource,
    compute_file_size_and_md5,
    write_sidecar,
)
from samplelake.workspace import materialize, repartition_evenly

FETCH_STATUS_TABLE = "fetch_status"


def get_requested_samples(requests: DataFrame) -> DataFrame:
    """Return the distinct valid sample accessions in ``requests``."""
    return requests.select(SAMPLE).filter(is_valid_accession()).distinct()


def filter_present_genomes(listing: DataFrame) -> DataFrame:
    """Return the sample and size of each non-empty genome file in a ``(file_name, size_bytes)`` listing."""
    return (
        filter_genome_files(listing)
        .filter("size_bytes > 0")
        .select(SAMPLE, "size_bytes")
    )


def build_download_manifest(
    requests: DataFrame, base_url: str, folder: str
) -> DataFrame:
    """Return the source URL and destination path of each requested sample."""
    return get_requested_samples(requests).withColumns(
        {"url": genome_file_name(base_url), "file_path": genome_path(folder)}
    )


def find_pending_downloads(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the requested samples that have no non-empty file in the listing."""
    return get_requested_samples(requests).join(
        filter_present_genomes(listing), SAMPLE, "left_anti"
    )


def build_download_plan(
    requests: DataFrame, listing: DataFrame, base_url: str, folder: str
) -> DataFrame:
    """Return the dry-run action for each request: ``reject``, ``keep``, ``fetch`` or ``repeat``."""
    is_valid = is_valid_accession()
    samples = (
        requests.filter(is_valid).groupBy(SAMPLE).agg(F.min("seq").alias("first_seq"))
    )
    samples_with_sizes = samples.join(filter_present_genomes(listing), SAMPLE, "left")
    action = """
        CASE WHEN first_seq IS NULL THEN 'reject' WHEN size_bytes IS NOT NULL THEN 'keep'
             WHEN seq = first_seq THEN 'fetch' ELSE 'repeat' END AS action
    """
    return join_null_safe(requests, samples_with_sizes, [SAMPLE], "left").select(
        "seq",
        SAMPLE,
        when(is_valid, genome_file_name(base_url)).alias("url"),
        when(is_valid, genome_path(folder)).alias("file_path"),
        expr(action),
    )


def download_missing_files(
    samples: DataFrame,
    base_url: str,
    location: str,
    *,
    sidecars: bool,
    parallelism: int | None = None,
) -> DataFrame:
    """Download each sample's file unless it is already present, and hash it. ``samples`` must be distinct.

    Returns ``(sample_accession, size_bytes, md5, reason)``, with a reason instead of a checksum on failure.
    Each task checks only its own files, so the folder is never listed. Task retries and job reruns skip
    completed downloads. ``parallelism`` limits the number of concurrent downloads.
    """
    source = FileSource(base_url)
    folder = Folder(location).create()

    def download_if_missing(sample: str):
        file_name = sample + GENOME_SUFFIX
        try:
            size, md5 = (
                compute_file_size_and_md5(folder, file_name)
                if folder.size(file_name)
                else source.download(file_name, folder)
            )
            if sidecars:
                write_sidecar(folder, file_name, md5)
        except FileNotFoundError:
            return [(sample, None, None, "not at the source")]
        except (*TRANSFER_ERRORS, ValueError) as error:
            return [(sample, None, None, str(error))]
        return [(sample, size, md5, None)]

    partitioned = repartition_evenly(samples.select(SAMPLE), SAMPLE, tasks=parallelism)
    return materialize(
        flat_map_rows(
            partitioned,
            download_if_missing,
            f"{SAMPLE} string, size_bytes long, md5 string, reason string",
        )
    )


def fetch_files(
    store: Store,
    requests: DataFrame,
    base_url: str,
    location: str,
    parallelism: int | None = None,
) -> DataFrame:
    """Download the requested files and store one status per sample: ``present``, ``fetched`` or ``failed``.

    Existing file sizes are materialized before the first download, so a task retry cannot change a status.
    """
    folder = Folder(location)

    def get_existing_size(sample: str):
        try:
            return [(sample, folder.size(sample + GENOME_SUFFIX) or None)]
        except (OSError, ValueError):
            return [(sample, None)]

    samples = repartition_evenly(get_requested_samples(requests), SAMPLE)
    existing_sizes = materialize(
        flat_map_rows(samples, get_existing_size, f"{SAMPLE} string, size_bytes long")
    )
    present = existing_sizes.filter("size_bytes IS NOT NULL").selectExpr(
        SAMPLE, "'present' AS status", "size_bytes"
    )
    missing = existing_sizes.filter("size_bytes IS NULL")
    download_results = download_missing_files(
        missing, base_url, location, sidecars=False, parallelism=parallelism
    )
    statuses = download_results.selectExpr(
        SAMPLE,
        "if(reason IS NULL, 'fetched', 'failed') AS status",
        "size_bytes",
        "reason",
    )
    return store.replace(
        FETCH_STATUS_TABLE, statuses.unionByName(present, allowMissingColumns=True)
    )
