"""Maintenance jobs for the registry and the download folder: audit, sync, coverage and purge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, expr, lit, md5, when

from samplelake.functions.accessions import accession_from_file_name, genome_path
from samplelake.names import EXCLUDED_SPECIES, GENOME_SUFFIX, REGISTRY_TABLE, SAMPLE
from samplelake.operators.tasks import flat_map_rows
from samplelake.plans.metadata.samples import (
    aggregate_by_sample,
    get_dominant_species,
    get_distinct_samples,
)
from samplelake.plans.registry.checksums import (
    GENOME_SIDECAR_SUFFIX,
    parse_sidecar_digests,
)
from samplelake.plans.registry.downloads import filter_present_genomes
from samplelake.plans.registry.registration import read_registry
from samplelake.sources.fasta import filter_genome_files
from samplelake.sources.filesystem import Folder
from samplelake.sources.folders import get_file_sizes, list_folder, list_file_names
from samplelake.sources.store import Store
from samplelake.sources.transfer import (
    FileSource,
    compute_file_size_and_md5,
    write_sidecar,
)
from samplelake.workspace import materialize, repartition_evenly

PACKED_FOLDER_TABLE = "local_files"
PURGED_FILES_TABLE = "purged_files"


def audit_registry(
    registry: DataFrame, files: DataFrame, recorded_folder: str
) -> DataFrame:
    """Compare each sample's registry row, file and sidecar. ``files`` needs ``file_name`` and ``body`` columns."""
    file_checksums = (
        filter_genome_files(files)
        .filter("length(body) > 0")
        .select(SAMPLE, md5("body").alias("file_md5"))
    )
    path_matches = col("file_path").eqNullSafe(genome_path(recorded_folder))
    registry_entries = registry.select(SAMPLE, "md5", path_matches.alias("in_place"))
    sidecars = parse_sidecar_digests(files).withColumnRenamed("md5", "sidecar")
    status = """
        CASE WHEN in_place IS NULL THEN 'unregistered'
             WHEN file_md5 IS NULL THEN 'missing_file'
             WHEN md5 IS NULL OR md5 = '' THEN 'no_digest'
             WHEN lower(md5) != file_md5 THEN 'mismatch'
             WHEN NOT in_place THEN 'wrong_path'
             ELSE 'ok' END AS status
    """
    samples = registry_entries.join(
        file_checksums.join(sidecars, SAMPLE, "left"), SAMPLE, "full"
    )
    return samples.selectExpr(
        SAMPLE, "file_md5", status, "lower(sidecar) = file_md5 AS sidecar_ok"
    )


def sync_folder(
    store: Store, base_url: str, location: str, *, forbidden_is_missing: bool = False
) -> DataFrame:
    """Replace the genome files that differ from their source, and update the registry's checksums.

    The old checksums are materialized before any file changes, so a task retry reports the same result. Each
    file is fetched once, and its sidecar is written only after the file itself has been replaced.
    """
    source = FileSource(base_url, forbidden_is_missing=forbidden_is_missing)
    folder = Folder(location)

    def sync_file(file_name: str, old_md5: str):
        try:
            _, source_md5 = source.refresh(file_name, folder, old_md5)
        except FileNotFoundError:
            return [(file_name, old_md5, None)]
        if source_md5 != old_md5:
            write_sidecar(folder, file_name, source_md5)
        return [(file_name, old_md5, source_md5)]

    file_names = list_file_names(store.spark, location, GENOME_SUFFIX)
    schema = "file_name string, old_md5 string"
    old_checksums = materialize(
        flat_map_rows(
            file_names,
            lambda name: [(name, compute_file_size_and_md5(folder, name)[1])],
            schema,
        )
    )
    sync_results = materialize(
        flat_map_rows(
            repartition_evenly(old_checksums, "file_name"),
            sync_file,
            f"{schema}, source_md5 string",
        )
    )

    registry = read_registry(store).withColumn("registered", lit(True))
    report = (
        filter_genome_files(sync_results)
        .join(registry, SAMPLE, "left")
        .selectExpr(
            SAMPLE,
            "nvl2(source_md5, if(old_md5 = source_md5, 'kept', 'replaced'), 'no_source') AS action",
            "old_md5",
            "coalesce(source_md5, old_md5) AS new_md5",
            "registered IS NOT NULL AND source_md5 IS NOT NULL AND NOT md5 <=> source_md5 AS registry_changed",
            "file_path",
        )
    )
    updates = report.filter("registry_changed").selectExpr(
        SAMPLE, "file_path", "new_md5 AS md5"
    )
    store.commit(upsert={REGISTRY_TABLE: (updates, [SAMPLE])})
    return report.drop("file_path")


def compute_registry_coverage(
    assembly: DataFrame,
    sylph: DataFrame,
    registry: DataFrame,
    source_listing: DataFrame,
) -> DataFrame:
    """Count the assembled and registered samples per species, and the files and bytes left to download."""
    samples = (
        get_distinct_samples(assembly)
        .join(get_dominant_species(sylph), SAMPLE, "left")
        .join(registry.selectExpr(SAMPLE, "true AS registered"), SAMPLE, "left")
        .join(filter_present_genomes(source_listing), SAMPLE, "left")
        .selectExpr(
            "species",
            "registered",
            "if(registered IS NULL, size_bytes, NULL) AS to_fetch",
        )
    )
    return samples.groupBy("species").agg(
        expr("count(*) AS samples"),
        expr("count(registered) AS registered"),
        expr("count(to_fetch) AS fetchable"),
        expr("coalesce(sum(to_fetch), 0) AS fetch_bytes"),
    )


def purge_samples(
    store: Store,
    *,
    folder: str | None = None,
    excluded: Sequence[str] = EXCLUDED_SPECIES,
) -> DataFrame:
    """Delete samples that contain only excluded species from the run table, the registry and the downloads.

    Returns deletion counts per sample. If the download folder is packed in the store as ``local_files``, the
    genome files and sidecars are deleted in the same commit, which rewrites only the affected Parquet files.
    Nothing is deleted from a plain ``folder``, because jobs never delete files they did not create. Those files
    are listed in ``purged_files`` for the folder's owner and reported as ``pending_files`` and ``pending_bytes``.
    """
    species_calls = store.read("sylph").filter("species IS NOT NULL")
    purge_flags = aggregate_by_sample(
        species_calls, every(col("species").isin(list(excluded))).alias("purged")
    )
    samples_to_purge = materialize(purge_flags.filter("purged").select(SAMPLE))

    listing = (
        list_folder(store.spark, folder)
        if folder
        else get_file_sizes(store.read(PACKED_FOLDER_TABLE))
    )
    files = materialize(
        listing.withColumn(SAMPLE, _sample_from_file_name()).join(
            samples_to_purge, SAMPLE, "left_semi"
        )
    )
    run = store.read("run")
    registry = read_registry(store)
    deletions = {
        "run": (samples_to_purge, [SAMPLE]),
        REGISTRY_TABLE: (samples_to_purge, [SAMPLE]),
    }
    if not folder:
        deletions[PACKED_FOLDER_TABLE] = (files, ["file_name"])
    store.commit(delete=deletions, replace={PURGED_FILES_TABLE: files})

    file_counts, file_sizes = (
        files.selectExpr(SAMPLE, f"{amount} AS amount")
        for amount in ("1", "size_bytes")
    )
    metrics = {
        "run_rows": run.selectExpr(SAMPLE, "1 AS amount"),
        "registry_rows": registry.selectExpr(SAMPLE, "1 AS amount"),
        "deleted_files": file_counts.limit(0) if folder else file_counts,
        "freed_bytes": file_sizes.limit(0) if folder else file_sizes,
    }
    if folder:
        metrics |= {"pending_files": file_counts, "pending_bytes": file_sizes}
    report = samples_to_purge
    for metric_name, amounts in metrics.items():
        report = report.join(
            aggregate_by_sample(amounts, F.sum("amount").alias(metric_name)),
            SAMPLE,
            "left",
        )
    return report.fillna(0)


def _sample_from_file_name() -> Column:
    """Extract the sample accession from a genome or sidecar ``file_name``. Other files yield null."""
    suffixes = (GENOME_SUFFIX, GENOME_SIDECAR_SUFFIX)
    return coalesce(
        *(
            when(
                col("file_name").endswith(suffix),
                accession_from_file_name("file_name", suffix),
            )
            for suffix in suffixes
        )
    )
