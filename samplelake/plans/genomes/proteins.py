"""Find candidate genes in each genome and build a catalogue of their distinct proteins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from samplelake.functions.genes import find_genes
from samplelake.names import SAMPLE
from samplelake.operators.tasks import flat_map_rows
from samplelake.sources.fasta import filter_genome_files, parse_genome, write_fasta
from samplelake.sources.store import Store

GENES_TABLE = "genes"
PROTEINS_TABLE = "proteins"

GENES_SCHEMA = f"{SAMPLE} string, contig_no int, contig_name string, strand string, start long, end long, protein string"


def find_candidate_genes(files: DataFrame, min_codons: int = 30) -> DataFrame:
    """Return one row per open reading frame (ATG to the next in-frame stop, on either strand) in each readable genome."""

    def extract_genes(sample: str, body: bytes):
        for contig_no, contig in enumerate(parse_genome(body)[1], 1):
            yield from (
                (sample, contig_no, contig.name, *gene)
                for gene in find_genes(contig.bases, min_codons)
            )

    return flat_map_rows(
        filter_genome_files(files).select(SAMPLE, "body"), extract_genes, GENES_SCHEMA
    )


def aggregate_proteins(genes: DataFrame) -> DataFrame:
    """Return ``copies``, ``genome_count`` and ``first_sample`` per protein. Ubiquitous proteins do not cause skew."""
    return genes.groupBy("protein").agg(
        count("*").alias("copies"),
        count_distinct(SAMPLE).alias("genome_count"),
        F.min(SAMPLE).alias("first_sample"),
    )


def build_catalogue(
    store: Store, files: DataFrame, location: str, min_codons: int = 30
) -> DataFrame:
    """Write the ``genes`` and distinct ``proteins`` tables, and export the proteins as FASTA.

    Each FASTA record ID is the SHA-256 of its protein sequence, so IDs stay stable as the collection grows.
    """
    genes = store.replace(GENES_TABLE, find_candidate_genes(files, min_codons))
    proteins = store.replace(PROTEINS_TABLE, aggregate_proteins(genes))
    write_fasta(
        proteins.selectExpr("sha2(protein, 256) AS name", "protein AS sequence"),
        location,
    )
    return proteins
