"""Parse genome FASTA files into rows and export rows as FASTA.

A genome file is named ``<sample_accession>.fa.gz`` and contains gzipped FASTA. Spark has no function to
decompress a column value, and its text source fails the whole job on one corrupt file, so decompression
runs in Python tasks. Callers extract only the fields they need from each contig or genome before the data
returns to the JVM.
"""

import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from samplelake.functions.accessions import accession_from_file_name
from samplelake.names import GENOME_SUFFIX, SAMPLE
from samplelake.operators.tasks import flat_map_rows
from samplelake.sources.delimited import ROWS_PER_FILE, new_edition

GZIP_MAGIC = b"\x1f\x8b"
WHITESPACE = b" \t\n\r\f\v"
CONTIG_NAME_PATTERN = re.compile(rb"\S*")


class Contig(NamedTuple):
    """A contig's name and its bases, uppercased and with whitespace removed."""

    name: str
    bases: str


def parse_genome(body: bytes) -> tuple[str | None, list[Contig]]:
    """Parse a gzipped FASTA file into ``(error, contigs)``.

    The error is ``None`` on success, otherwise ``empty``, ``not_gzip``, ``corrupt`` or ``not_fasta``.
    """
    if not body.startswith(GZIP_MAGIC):
        return "not_gzip" if body else "empty", []
    text = _decompress(body)
    if text is None:
        return "corrupt", []
    if not text.startswith(b">"):
        return "not_fasta", []
    return None, [_parse_contig(record) for record in text[1:].split(b"\n>")]


def parse_contig_sequences(body: bytes) -> list[str]:
    """Return the sequence of each contig in a file. The list is empty only if the file is unreadable."""
    return [contig.bases for contig in parse_genome(body)[1]]


def filter_genome_files(files_df: DataFrame) -> DataFrame:
    """Keep only genome files and add the sample accession parsed from each file name."""
    return files_df.filter(col("file_name").endswith(GENOME_SUFFIX)).withColumn(
        SAMPLE, accession_from_file_name("file_name")
    )


def map_genomes(
    files_df: DataFrame, map_fn: Callable[[list[str]], tuple], schema: str
) -> DataFrame:
    """Return one row per readable genome: the sample accession and the fields from ``map_fn(sequences)``."""

    def build_rows(sample: str, body: bytes):
        sequences = parse_contig_sequences(body)
        return [(sample, *map_fn(sequences))] if sequences else []

    return flat_map_rows(
        filter_genome_files(files_df).select(SAMPLE, "body"),
        build_rows,
        f"{SAMPLE} string, {schema}",
    )


def map_contigs(
    files_df: DataFrame, map_fn: Callable[[Contig], tuple], schema: str
) -> DataFrame:
    """Return one row per contig of each readable genome.

    Each row has the sample accession, the 1-based contig number and the fields from ``map_fn(contig)``.
    """

    def build_rows(sample: str, body: bytes):
        return (
            (sample, contig_no, *map_fn(contig))
            for contig_no, contig in enumerate(parse_genome(body)[1], 1)
        )

    return flat_map_rows(
        filter_genome_files(files_df).select(SAMPLE, "body"),
        build_rows,
        f"{SAMPLE} string, contig_no int, {schema}",
    )


def write_fasta(records_df: DataFrame, location: str) -> str:
    """Write ``(name, sequence)`` rows as FASTA part files in a new export version and return its path."""
    fasta_df = records_df.select(concat(lit(">"), "name", lit("\n"), "sequence"))
    with new_edition(location) as export_path:
        fasta_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).text(export_path)
    return export_path


def _decompress(body: bytes) -> bytes | None:
    """Decompress all gzip members. Return ``None`` if the input is corrupt, truncated or has trailing data."""
    members = []
    while body:
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        try:
            members.append(decompressor.decompress(body))
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        body = decompressor.unused_data
    return b"".join(members)


def _parse_contig(record: bytes) -> Contig:
    header, _, lines = record.partition(b"\n")
    name = CONTIG_NAME_PATTERN.match(header).group()
    return Contig(
        name.decode(errors="replace"),
        lines.translate(None, WHITESPACE).decode(errors="replace").upper(),
    )
