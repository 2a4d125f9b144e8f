"""Multilocus sequence typing (MLST) of genome files against a panel of known alleles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    upper,
    when,
)

from samplelake.functions.profiles import NUM_LOCI
from samplelake.functions.sequences import (
    count_gc_and_known_bases,
    reverse_complement_column,
)
from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.operators.search import Panel
from samplelake.sources.fasta import map_contigs
from samplelake.workspace import materialize

# Collect the matched alleles per genome and scheme, then select the calls of the scheme with the most matched loci.
_FOUND_ALLELES_EXPR = "sort_array(collect_set(struct(locus, allele))) AS found"
_LOCUS_CALL_EXPR = "coalesce(nullif(concat_ws('/', filter(found, hit -> hit.locus = n).allele), ''), '-')"
_BEST_SCHEME_EXPR = f"""
    min(struct(-size(array_distinct(found.locus)), scheme,
               concat_ws(',', transform(sequence(1, {NUM_LOCI}), n -> {_LOCUS_CALL_EXPR})) AS mlst_alleles))
    FILTER (WHERE scheme IS NOT NULL) AS best
"""


def prepare_contigs_for_search(files: DataFrame) -> DataFrame:
    """Return contigs with their base counts, encoded as one byte per base so Spark can slice at any offset."""
    return map_contigs(
        files,
        lambda contig: (
            contig.bases.encode("ascii", "replace"),
            *count_gc_and_known_bases([contig.bases]),
        ),
        "bases binary, gc long, known long",
    )


def find_allele_hits(files: DataFrame, alleles: DataFrame) -> DataFrame:
    """Return the position of every exact allele match in each genome, on either strand."""
    hits = Panel.of(alleles.select("allele_name", "bases")).exact_matches(
        prepare_contigs_for_search(files)
    )
    return hits.select(SAMPLE, "contig_no", "start", "allele_name", "strand")


def call_alleles(files: DataFrame, alleles: DataFrame) -> DataFrame:
    """Compute each genome's best ``scheme``, allele calls (``mlst_alleles``) and ``gc_content`` in a single pass.

    The best scheme is the one with the most matched loci. A locus with no match is reported as ``-``, and
    multiple alleles at one locus are separated by ``/``.
    """
    panel = Panel.of(alleles.select("scheme", "locus", "allele", "bases"))
    hits = panel.exact_matches(prepare_contigs_for_search(files), keep_contigs=True)
    gc_content = expr("try_divide(100 * sum(gc), sum(known)) AS gc_content")
    hits_by_scheme = hits.groupBy(SAMPLE, "scheme").agg(
        expr(_FOUND_ALLELES_EXPR), gc_content
    )
    best_schemes = hits_by_scheme.groupBy(SAMPLE).agg(
        expr(_BEST_SCHEME_EXPR),
        expr("max(gc_content) FILTER (WHERE scheme IS NULL) AS gc_content"),
    )
    return best_schemes.select(SAMPLE, "best.scheme", "best.mlst_alleles", "gc_content")


def call_schemes(hits: DataFrame) -> DataFrame:
    """Aggregate allele hits into the best ``scheme`` and its ``mlst_alleles`` for each genome."""
    hits_by_scheme = hits.groupBy(SAMPLE, "scheme").agg(expr(_FOUND_ALLELES_EXPR))
    return (
        hits_by_scheme.groupBy(SAMPLE)
        .agg(expr(_BEST_SCHEME_EXPR))
        .select(SAMPLE, "best.scheme", "best.mlst_alleles")
    )


def with_sequence_type(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add an ``st`` column with the lowest sequence type matching the row's ``scheme`` and ``mlst_alleles``."""
    st_lookup = profiles.groupBy(
        "scheme", concat_ws(",", "alleles").alias("mlst_alleles")
    ).agg(F.min("st").alias("st"))
    return join_null_safe(calls, st_lookup, ["scheme", "mlst_alleles"], "left")


def type_genomes(
    files: DataFrame, alleles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each genome's scheme, allele calls and sequence type."""
    typed_calls = with_sequence_type(call_alleles(files, alleles), profiles)
    return typed_calls.selectExpr(
        SAMPLE, "scheme", "mlst_alleles", "string(st) AS mlst_st"
    )


def find_approximate_allele_matches(
    files: DataFrame, alleles: DataFrame, max_mismatches: int
) -> DataFrame:
    """Find genome sequences within ``max_mismatches`` substitutions of a known allele, per ``scheme`` and ``locus``.

    ``bases`` is the matched sequence, oriented to the allele's strand. ``alleles`` lists the known alleles
    that differ from it by exactly ``mismatches`` substitutions.
    """
    upper_bases = upper("bases")
    is_palindrome = (upper_bases == reverse_complement_column(upper_bases)).alias(
        "palindrome"
    )
    panel = Panel.of(
        alleles.select("scheme", "locus", "allele", "bases", is_palindrome),
        max_mismatches,
    )
    candidates = panel.candidates(prepare_contigs_for_search(files)).filter(
        "stretch IS NOT NULL"
    )
    # Deduplicate first: a very short allele approximately matches almost every position, but few distinct substrings.
    candidates = materialize(
        candidates.select(SAMPLE, "stretch", "seed", "offset").distinct()
    )

    forward_bases = col("stretch").cast("string")
    oriented_bases = array(
        when(col("strand") == "+", forward_bases),
        when(
            expr("strand = '-' OR palindrome"), reverse_complement_column(forward_bases)
        ),
    )
    matches = (
        panel.near_patterns(candidates)
        .withColumn("bases", explode(array_compact(oriented_bases)))
        .groupBy("stretch", "scheme", "locus", "bases", "mismatches")
        .agg(collect_set("allele").alias("alleles"))
    )
    return join_null_safe(
        candidates.select(SAMPLE, "stretch").distinct(), matches, ["stretch"]
    ).drop("stretch")


def find_novel_alleles(
    files: DataFrame, alleles: DataFrame, max_mismatches: int = 2
) -> DataFrame:
    """Return each genome's loci that have no exact allele match but one within ``max_mismatches`` substitutions."""
    return (
        find_approximate_allele_matches(files, alleles, max_mismatches)
        .groupBy(SAMPLE, "scheme", "locus")
        .agg(expr("min(struct(mismatches, array_min(alleles) AS allele)) AS nearest"))
        .filter("nearest.mismatches > 0")
        .selectExpr(
            SAMPLE,
            "scheme",
            "locus",
            "nearest.allele AS nearest_allele",
            "nearest.mismatches",
        )
    )
