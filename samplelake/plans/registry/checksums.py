"""Compute genome file checksums and read and write their sidecar files. Checksums cover the bytes as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from samplelake.functions.accessions import accession_from_file_name
from samplelake.functions.values import strip_whitespace
from samplelake.names import GENOME_SUFFIX, SAMPLE, SIDECAR_SUFFIX
from samplelake.operators.joins import join_null_safe
from samplelake.operators.tasks import flat_map_rows
from samplelake.sources.filesystem import Folder
from samplelake.sources.folders import list_file_names, read_folder
from samplelake.sources.transfer import compute_file_size_and_md5, write_sidecar
from samplelake.workspace import materialize

GENOME_SIDECAR_SUFFIX = GENOME_SUFFIX + SIDECAR_SUFFIX


def checksum_folder(spark: SparkSession, location: str) -> DataFrame:
    """Hash every genome file in a folder, including empty ones, write its sidecar and return its size and MD5."""
    folder = Folder(location)

    def checksum_file(file_name: str):
        size, md5 = compute_file_size_and_md5(folder, file_name)
        write_sidecar(folder, file_name, md5)
        return [(file_name.removesuffix(GENOME_SUFFIX), size, md5)]

    file_names = list_file_names(spark, location, GENOME_SUFFIX)
    return materialize(
        flat_map_rows(
            file_names, checksum_file, f"{SAMPLE} string, size_bytes long, md5 string"
        )
    )


def parse_sidecar_digests(files: DataFrame) -> DataFrame:
    """Return the sample and ``md5`` of each sidecar in ``files``. The MD5 is its full text, trimmed but not validated."""
    return files.filter(col("file_name").endswith(GENOME_SIDECAR_SUFFIX)).select(
        accession_from_file_name("file_name", GENOME_SIDECAR_SUFFIX).alias(SAMPLE),
        strip_whitespace(expr("make_valid_utf8(string(body))")).alias("md5"),
    )


def read_sidecars(spark: SparkSession, location: str) -> DataFrame:
    """Read and materialize the checksums currently stored in a folder's sidecars."""
    return materialize(
        parse_sidecar_digests(read_folder(spark, location, GENOME_SIDECAR_SUFFIX))
    )


def attach_checksums(samples: DataFrame, checksums: DataFrame) -> DataFrame:
    """Left join each row to its sample's checksum, which is null if there is no match."""
    return join_null_safe(samples, checksums, [SAMPLE], "left")
