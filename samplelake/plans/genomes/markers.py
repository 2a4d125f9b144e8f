"""Find diagnostic markers: 21-mers present in nearly all genomes of a species and in few other genomes.

A genome's k-mers are about 30 times the size of its file, and related genomes share most of them. To reduce
shuffle volume, files are grouped into per-species batches and k-mers are pre-aggregated within each batch.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, lpad, translate

from samplelake.functions.kmers import K, canonical_words, sorted_distinct
from samplelake.functions.sequences import BASES
from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.samples import get_dominant_species
from samplelake.sources.fasta import parse_contig_sequences, filter_genome_files
from samplelake.workspace import materialize, task_count

# Each species is split into batches of about this many genomes, to spread a skewed species across many tasks.
GENOMES_PER_BATCH = 256

# A batch flushes its partial counts whenever it has buffered this many distinct k-mers.
MAX_BUFFERED_KMERS = 8 << 20

# Sentinel k-mer added to every readable genome, so that genomes are counted in the same pass as their k-mers.
GENOME_COUNT_SENTINEL = -1


def find_species_markers(
    files: DataFrame,
    sylph: DataFrame,
    min_genomes: int = 10,
    min_sensitivity: float = 0.9,
    min_precision: float = 0.95,
) -> DataFrame:
    """Return the markers of each species with at least ``min_genomes`` genomes. Genomes without a species are ignored.

    A marker must occur in at least ``min_sensitivity`` of the species' genomes, and at least ``min_precision`` of the
    genomes containing it must belong to the species. Markers are reported as canonical k-mers. All counts are exact.
    """
    partial_counts = materialize(count_kmers_by_batch(files, sylph))
    genome_counts = (
        partial_counts.filter(col("kmer") == GENOME_COUNT_SENTINEL)
        .groupBy("species")
        .agg(F.sum("holders").alias("genome_count"))
    )
    # The aggregation and the window share one shuffle. Each window partition has at most one row per species.
    kmer_counts = (
        partial_counts.filter(col("kmer") != GENOME_COUNT_SENTINEL)
        .repartition("kmer")
        .groupBy("kmer", "species")
        .agg(F.sum("holders").alias("holders"))
        .withColumn("all_holders", F.sum("holders").over(Window.partitionBy("kmer")))
    )
    # Use decimals so that floating-point rounding cannot exclude a count that is exactly at a threshold.
    sensitivity, precision = (
        lit(Decimal(str(fraction))) for fraction in (min_sensitivity, min_precision)
    )
    marker = translate(
        lpad(conv(col("kmer").cast("string"), 10, 4), K, "0"), "0123", BASES
    )
    return (
        kmer_counts.filter(col("holders") >= precision * col("all_holders"))
        .transform(
            join_null_safe,
            genome_counts.filter(col("genome_count") >= min_genomes),
            ["species"],
        )
        .filter(col("holders") >= sensitivity * col("genome_count"))
        .withColumn("marker", marker)
        .selectExpr(
            "species",
            "marker",
            "genome_count",
            "holders",
            "all_holders - holders AS other_holders",
        )
    )


def count_kmers_by_batch(
    files: DataFrame,
    sylph: DataFrame,
    genomes_per_batch: int = GENOMES_PER_BATCH,
    max_buffered_kmers: int = MAX_BUFFERED_KMERS,
) -> DataFrame:
    """Return partial counts ``(species, kmer, holders)`` that sum to the number of a species' genomes with each k-mer."""
    genomes = filter_genome_files(files).select(SAMPLE, "body")
    sample_species = materialize(
        genomes.select(SAMPLE).join(get_dominant_species(sylph), SAMPLE)
    )
    batch_assignments = join_null_safe(
        sample_species, sample_species.groupBy("species").count(), ["species"]
    ).selectExpr(
        SAMPLE,
        "species",
        f"pmod(xxhash64({SAMPLE}), ceil(count / {genomes_per_batch})) AS batch",
    )

    def count_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kmers = counts = np.empty(0, np.int64)
        for batch in batches:
            species = batch["species"][0]
            for contigs in filter(
                None, (parse_contig_sequences(body.as_py()) for body in batch["body"])
            ):
                genome_kmers = np.append(
                    GENOME_COUNT_SENTINEL,
                    sorted_distinct(canonical_words(contigs, K)).view(np.int64),
                )
                kmers, counts = _update_kmer_counts(kmers, counts, genome_kmers)
                if len(kmers) >= max_buffered_kmers:
                    yield from _to_count_batches(species, kmers, counts)
                    kmers = counts = np.empty(0, np.int64)
        yield from _to_count_batches(species, kmers, counts)

    return (
        genomes.join(batch_assignments, SAMPLE)
        .repartition(task_count(files.sparkSession), "species", "batch")
        .groupBy("species", "batch")
        .applyInArrow(count_kmers, "species string, kmer long, holders long")
    )


def _update_kmer_counts(
    kmers: np.ndarray, counts: np.ndarray, genome_kmers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one genome's sorted, distinct k-mers into the sorted ``kmers`` and return the updated k-mers and counts."""
    indices = np.searchsorted(kmers, genome_kmers)
    exists = indices < len(kmers)
    exists[exists] = kmers[indices[exists]] == genome_kmers[exists]
    counts = counts + np.bincount(indices[exists], minlength=len(counts))
    return np.insert(kmers, indices[~exists], genome_kmers[~exists]), np.insert(
        counts, indices[~exists], 1
    )


def _to_count_batches(
    species: pa.Scalar, kmers: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in pa.table({"kmer": kmers, "holders": counts}).to_batches(
        max_chunksize=1 << 16
    ):
        yield batch.add_column(0, "species", pa.repeat(species, len(batch)))
