"""Classify genomes by species and detect foreign contigs using sequence composition."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from samplelake.functions.kmers import bin_minima, canonical_words, kmer_set
from samplelake.functions.sequences import BASES, gc_content
from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.samples import get_dominant_species
from samplelake.plans.models.holdout import filter_training_rows, with_holdout
from samplelake.sources.fasta import Contig, map_contigs, map_genomes
from samplelake.workspace import materialize

MARKERS_PER_GENOME = 128

# The ten canonical dinucleotides (each is treated as equal to its reverse complement).
DINUCLEOTIDES = np.unique(
    canonical_words([first + second for first in BASES for second in BASES], 2)
)

# Lower bound on expected frequencies, so that a single rare dinucleotide cannot flag a contig as foreign.
MIN_DINUCLEOTIDE_FREQUENCY = 1e-3

# Dinucleotide count at which a contig's score is halved, since short contigs provide little evidence.
DINUCLEOTIDE_TOLERANCE = 25

# Prior weight, in contigs per length bucket, of the chi-square statistic expected under the null hypothesis.
PRIOR_CONTIGS = 10


def predict_species(files: DataFrame, sylph: DataFrame) -> DataFrame:
    """Return each genome's ``predicted`` species from its sequence alone. The ``label`` is its called species.

    A genome's markers are its MinHash 21-mers. Training assigns each marker its most frequent species,
    weighted by that species' share of the marker's occurrences. The prediction is a weighted vote of the
    genome's markers. Genomes without a known marker fall back to the most common species.
    """

    def extract_markers(contigs: list[str]):
        minima = bin_minima(kmer_set(contigs), MARKERS_PER_GENOME)
        return (minima[minima > 0].view(np.int64),)

    labels = get_dominant_species(sylph).withColumnRenamed("species", "label")
    genomes = materialize(
        with_holdout(
            map_genomes(files, extract_markers, "markers array<long>").join(
                labels, SAMPLE, "left"
            )
        )
    )
    training = filter_training_rows(genomes)
    most_common_species = (
        training.groupBy("label")
        .count()
        .selectExpr("min(struct(-count, label)).label")
        .first()[0]
    )

    marker_counts = (
        training.selectExpr("explode(markers) AS marker", "label")
        .groupBy("marker", "label")
        .count()
    )
    model = marker_counts.groupBy("marker").agg(
        expr("min(struct(-count, label)).label AS species"),
        expr("1000 * max(count) div sum(count) AS weight"),
    )
    votes = join_null_safe(
        genomes.selectExpr(SAMPLE, "explode(markers) AS marker"),
        model.hint("merge"),
        ["marker"],
    )
    vote_totals = votes.groupBy(SAMPLE, "species").agg(F.sum("weight").alias("weight"))
    top_species = vote_totals.groupBy(SAMPLE).agg(
        expr("min(struct(-weight, species)).species AS winner")
    )
    predicted = coalesce("winner", lit(most_common_species)).alias("predicted")
    return genomes.join(top_species, SAMPLE, "left").select(
        SAMPLE, "label", "held_out", predicted
    )


def screen_contigs(
    files: DataFrame, sylph: DataFrame, *, max_score: float = 5.0
) -> DataFrame:
    """Return one row per contig with a ``score`` for its deviation from its species and an ``is_foreign`` flag.

    A species' composition is the median frequency of each dinucleotide over its genomes, which is robust to
    a minority of contaminated or mislabelled genomes. Each contig is compared with a weighted average of the
    species' composition and its own genome's, where ``species_weight`` grows with the species' genome count.
    The score is the contig's chi-square statistic divided by the median for contigs of similar length, and
    is down-weighted for short contigs. Every contig is scored.
    """

    def compute_contig_stats(contig: Contig):
        counts = np.bincount(
            canonical_words([contig.bases], 2).astype(int), minlength=16
        )[DINUCLEOTIDES]
        return (
            contig.name,
            len(contig.bases),
            gc_content([contig.bases]),
            counts,
            int(counts.sum()),
        )

    schema = "contig_name string, length long, gc_content double, counts array<long>, pairs long"
    contigs = materialize(
        map_contigs(files, compute_contig_stats, schema).join(
            get_dominant_species(sylph), SAMPLE, "left"
        )
    )

    chi_square = " + ".join(
        f"pow(counts[{i}] - pairs * expected[{i}], 2) / (pairs * expected[{i}])"
        for i in range(len(DINUCLEOTIDES))
    )
    contig_stats = materialize(
        join_null_safe(
            contigs, _compute_expected_frequencies(contigs), [SAMPLE], "left"
        )
        .selectExpr("*", f"if(pairs > 0, {chi_square}, 0) AS chi_square")
        .selectExpr("*", "floor(log2(pairs)) AS size_class")
        .drop("counts", "expected")
    )
    weighted_log_median = (
        "count(*) * ln(greatest(percentile_approx(chi_square, 0.5), 1))"
    )
    smoothed_median = f"exp(({weighted_log_median} + {PRIOR_CONTIGS} * ln({len(DINUCLEOTIDES) - 1})) / (count(*) + {PRIOR_CONTIGS}))"
    baselines = contig_stats.groupBy("size_class").agg(
        expr(f"{smoothed_median} AS typical")
    )
    score = f"chi_square / typical * pairs / (pairs + {DINUCLEOTIDE_TOLERANCE})"
    return join_null_safe(contig_stats, baselines, ["size_class"]).selectExpr(
        SAMPLE,
        "contig_no",
        "contig_name",
        "length",
        "gc_content",
        "species",
        "coalesce(species_weight, 0) AS species_weight",
        f"{score} AS score",
        f"{score} > {max_score} AS is_foreign",
    )


def _compute_expected_frequencies(contigs: DataFrame) -> DataFrame:
    """Return each genome's ``expected`` dinucleotide frequencies and the ``species_weight`` used for them."""
    indices = range(len(DINUCLEOTIDES))
    frequencies = ", ".join(f"sum(counts[{i}]) / sum(pairs)" for i in indices)
    genome_profiles = (
        contigs.filter("pairs > 0")
        .groupBy(SAMPLE, "species")
        .agg(expr(f"array({frequencies}) AS own"))
    )
    medians = ", ".join(f"percentile_approx(own[{i}], 0.5)" for i in indices)
    weight = expr("1 - 1 / greatest(count(species), 1) AS species_weight")
    species_profiles = genome_profiles.groupBy("species").agg(
        expr(f"array({medians}) AS learnt"), weight
    )
    weighted_average = f"greatest(species_weight * theirs + (1 - species_weight) * ours, {MIN_DINUCLEOTIDE_FREQUENCY})"
    return join_null_safe(genome_profiles, species_profiles, ["species"]).selectExpr(
        SAMPLE,
        "species_weight",
        f"zip_with(learnt, own, (theirs, ours) -> {weighted_average}) AS expected",
    )
