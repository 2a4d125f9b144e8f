"""Estimate the sequence diversity of each species as its number of distinct 21-mers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from samplelake.functions.kmers import kmer_set, sorted_distinct
from samplelake.names import SAMPLE
from samplelake.operators.tasks import flat_map_rows
from samplelake.plans.metadata.samples import get_dominant_species
from samplelake.sources.fasta import parse_contig_sequences, filter_genome_files
from samplelake.workspace import task_count

# Number of hashes in a k-minimum values (KMV) sketch. Smaller sets are counted exactly; larger ones are
# estimated with a standard error of 0.8%.
SKETCH_SIZE = 16_384
SKETCH_BYTES = 8 * SKETCH_SIZE

_MERGED_SKETCH_SCHEMA = (
    "species string, genome_count long, approx_kmers long, hashes binary"
)


def estimate_species_kmers(files: DataFrame, sylph: DataFrame) -> DataFrame:
    """Return ``genome_count`` and estimated distinct 21-mers per species. Genomes without a species form one group.

    Each genome is shuffled as its sketch, or as its raw file if that is smaller. Sketches are merged in two
    stages, first within salted groups, to spread a skewed species across many tasks.
    """

    def sketch_if_large(sample: str, body: bytes):
        if len(body) <= SKETCH_BYTES:
            return [(sample, None, None, body)]
        return [(sample, *_sketch_genome(body), None)]

    schema = f"{SAMPLE} string, genome_count long, hashes binary, body binary"
    genomes = flat_map_rows(
        filter_genome_files(files).select(SAMPLE, "body"), sketch_if_large, schema
    )
    num_partitions = task_count(files.sparkSession)
    return (
        genomes.join(get_dominant_species(sylph), SAMPLE, "left")
        .withColumn("salt", pmod(F.hash(SAMPLE), lit(num_partitions)))
        .repartitionById(num_partitions, "salt")
        .groupBy("species", "salt")
        .applyInArrow(_merge_sketches, _MERGED_SKETCH_SCHEMA)
        .groupBy("species")
        .applyInArrow(_merge_sketches, _MERGED_SKETCH_SCHEMA)
        .filter("genome_count > 0")
        .drop("hashes")
    )


def _sketch_genome(body: bytes) -> tuple[int, bytes]:
    """Return a file's genome count (1, or 0 if it is unreadable) and its serialized sketch."""
    contigs = parse_contig_sequences(body)
    return int(bool(contigs)), kmer_set(contigs)[:SKETCH_SIZE].tobytes()


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a group's raw files and sketches into a single sketch, one record batch at a time."""
    sketch, genome_count = np.empty(0, np.uint64), 0
    for batch in batches:
        species = batch["species"][:1]
        for row in batch.to_pylist():
            count, hash_bytes = (
                _sketch_genome(row["body"])
                if row["hashes"] is None
                else (row["genome_count"], row["hashes"])
            )
            hashes = np.frombuffer(hash_bytes, np.uint64)
            if len(sketch) == SKETCH_SIZE:
                hashes = hashes[hashes < sketch[-1]]
                hashes = hashes[sketch[np.searchsorted(sketch, hashes)] != hashes]
            if len(hashes):
                sketch = sorted_distinct(np.concatenate([sketch, hashes]))[:SKETCH_SIZE]
            genome_count += count
    approx_kmers = (
        len(sketch)
        if len(sketch) < SKETCH_SIZE
        else ((SKETCH_SIZE - 1) << 64) // int(sketch[-1])
    )
    yield pa.record_batch(
        {
            "species": species,
            "genome_count": [genome_count],
            "approx_kmers": [approx_kmers],
            "hashes": [sketch.tobytes()],
        }
    )
