"""Add genome files to the registry, which has one row per sample with its file path and checksum."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from samplelake.functions.accessions import genome_path, is_valid_accession
from samplelake.names import (
    EXCLUDED_SPECIES,
    GENOME_SUFFIX,
    REGISTRY_SCHEMA,
    REGISTRY_TABLE,
    SAMPLE,
)
from samplelake.plans.metadata.quality import QualityThresholds, is_high_quality
from samplelake.plans.metadata.samples import get_distinct_samples
from samplelake.plans.registry.checksums import attach_checksums, read_sidecars
from samplelake.plans.registry.downloads import (
    download_missing_files,
    filter_present_genomes,
    get_requested_samples,
)
from samplelake.sources.folders import list_folder
from samplelake.sources.store import Store
from samplelake.workspace import run_concurrently

REJECTED_TABLE = "rejected_ids"
INVALID_ID_REASON = "not a sample accession"


class RegistrationError(Exception):
    """Raised in strict mode when an ID is invalid or its file cannot be fetched."""


def read_registry(store: Store) -> DataFrame:
    """Read the registry, or return an empty DataFrame if nothing has been registered yet."""
    return store.read(REGISTRY_TABLE, or_empty=REGISTRY_SCHEMA)


def build_registry_rows(checksums: DataFrame, folder: str) -> DataFrame:
    """Build registry rows from samples and their ``md5`` checksums."""
    return checksums.select(SAMPLE, genome_path(folder).alias("file_path"), "md5")


def register_genomes(
    store: Store,
    requests: DataFrame,
    base_url: str,
    folder: str,
    *,
    strict: bool = True,
    recorded_folder: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Download any missing files for the requested samples, hash all their files and upsert into the registry.

    In strict mode, an invalid ID raises before any download, and a failed download raises before anything is
    committed. Otherwise, these IDs are written to ``rejected_ids`` with a reason. ``recorded_folder`` is
    the folder path to store in the registry and defaults to ``folder``.
    """
    invalid = (
        requests.filter(~is_valid_accession())
        .select(SAMPLE, lit(INVALID_ID_REASON).alias("reason"))
        .distinct()
    )
    if strict:
        _raise_if_rejected(invalid)
    files = download_missing_files(
        get_requested_samples(requests),
        base_url,
        folder,
        sidecars=True,
        parallelism=parallelism,
    )
    failed = files.filter("reason IS NOT NULL").select(SAMPLE, "reason")
    if strict:
        _raise_if_rejected(failed)
    updates = build_registry_rows(
        files.filter("reason IS NULL"), recorded_folder or folder
    )
    store.commit(
        upsert={REGISTRY_TABLE: (updates, [SAMPLE])},
        replace={REJECTED_TABLE: invalid.unionByName(failed)},
    )
    return read_registry(store)


def register_from_sidecars(
    store: Store,
    requests: DataFrame,
    folder: str,
    *,
    recorded_folder: str | None = None,
) -> DataFrame:
    """Register the requested files that are present, using their sidecar checksums instead of hashing them.

    An existing row is overwritten even if the sidecar is missing, which sets its checksum to null.
    """
    spark = store.spark
    listing, checksums = run_concurrently(
        spark,
        partial(list_folder, spark, folder, GENOME_SUFFIX),
        partial(read_sidecars, spark, folder),
    )
    present = get_requested_samples(requests).join(
        filter_present_genomes(listing), SAMPLE, "left_semi"
    )
    updates = build_registry_rows(
        attach_checksums(present, checksums), recorded_folder or folder
    )
    store.commit(upsert={REGISTRY_TABLE: (updates, [SAMPLE])})
    return read_registry(store)


def select_quality_cohort(
    assembly: DataFrame,
    checkm2: DataFrame,
    sylph: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    excluded_species: Sequence[str] = EXCLUDED_SPECIES,
) -> DataFrame:
    """Return the assembled samples with a high-quality CheckM2 result and no call for an excluded species."""
    return (
        get_requested_samples(assembly)
        .join(
            get_distinct_samples(checkm2.filter(is_high_quality(thresholds))),
            SAMPLE,
            "left_semi",
        )
        .join(
            get_distinct_samples(
                sylph.filter(col("species").isin(list(excluded_species)))
            ),
            SAMPLE,
            "left_anti",
        )
    )


def register_cohort(
    store: Store,
    cohort: DataFrame,
    base_url: str,
    folder: str,
    *,
    recorded_folder: str | None = None,
) -> DataFrame:
    """Register a cohort's fetchable samples and return each sample's status: ``registered`` or ``unavailable``."""
    registry = register_genomes(
        store, cohort, base_url, folder, strict=False, recorded_folder=recorded_folder
    )
    return cohort.join(
        registry.withColumn("status", lit("registered")), SAMPLE, "left"
    ).selectExpr(
        SAMPLE, "coalesce(status, 'unavailable') AS status", "file_path", "md5"
    )


def _raise_if_rejected(rejected: DataFrame) -> None:
    if (first_row := rejected.first()) is not None:
        raise RegistrationError(
            f"cannot register {first_row[SAMPLE]!r}: {first_row['reason']}"
        )
