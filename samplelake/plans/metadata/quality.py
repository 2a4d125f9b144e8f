"""Assembly quality: QC verdicts, top-ranked genomes, size outliers and per-study summaries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, row_number

from samplelake.functions.values import nan_to_null
from samplelake.names import SAMPLE
from samplelake.operators.counts import exact_medians
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.samples import (
    aggregate_by_sample,
    get_dominant_species,
    get_distinct_samples,
)
from samplelake.workspace import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds an assembly must meet to pass QC. All bounds are inclusive."""

    min_completeness: float = 90.0
    max_contamination: float = 5.0
    max_contigs: int = 2000
    min_n50: int = 5000


def is_high_quality(thresholds: QualityThresholds = QualityThresholds()) -> Column:
    """Check the completeness and contamination thresholds. A missing value gives null unless the other check fails."""
    is_complete = nan_to_null("completeness") >= thresholds.min_completeness
    return is_complete & (nan_to_null("contamination") <= thresholds.max_contamination)


def get_worst_metrics(
    assembly: DataFrame, assembly_stats: DataFrame, checkm2: DataFrame
) -> DataFrame:
    """Return the worst value of each QC metric per assembled sample, or null if the metric is missing."""
    worst_scores = aggregate_by_sample(
        checkm2,
        F.min(nan_to_null("completeness")).alias("completeness"),
        F.max(nan_to_null("contamination")).alias("contamination"),
    )
    worst_stats = aggregate_by_sample(
        assembly_stats, F.max("contigs").alias("contigs"), F.min("n50").alias("n50")
    )
    return (
        get_distinct_samples(assembly)
        .join(worst_scores, SAMPLE, "left")
        .join(worst_stats, SAMPLE, "left")
    )


def compute_qc_verdicts(
    assembly: DataFrame,
    assembly_stats: DataFrame,
    checkm2: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the QC verdict and failed rules for each assembled sample.

    ``passed_qc`` is null if a metric is missing and no other rule fails.
    """
    rules = {
        "completeness": col("completeness") >= thresholds.min_completeness,
        "contamination": col("contamination") <= thresholds.max_contamination,
        "contigs": col("contigs") <= thresholds.max_contigs,
        "n50": col("n50") >= thresholds.min_n50,
    }
    failed_rules_sql = ", ".join(
        f"CASE WHEN NOT {name} THEN '{name}' END" for name in rules
    )
    return (
        get_worst_metrics(assembly, assembly_stats, checkm2)
        .withColumns(rules)
        .selectExpr(
            SAMPLE,
            f"{' AND '.join(rules)} AS passed_qc",
            f"concat_ws(',', {failed_rules_sql}) AS failed_rules",
        )
    )


def select_top_genomes(
    assembly: DataFrame, checkm2: DataFrame, sylph: DataFrame, top_n: int = 10
) -> DataFrame:
    """Select the ``top_n`` assemblies per species, ranked by highest completeness, then lowest contamination.

    Spark applies the limit in each task before the shuffle, so a very common species does not skew one partition.
    """
    scores = checkm2.dropna(subset=["completeness", "contamination"])
    best_scores = aggregate_by_sample(
        scores, expr("min(struct(-completeness, contamination, completeness)) AS best")
    )
    candidates = best_scores.join(
        get_distinct_samples(assembly), SAMPLE, "left_semi"
    ).join(get_dominant_species(sylph), SAMPLE)
    position = row_number().over(Window.partitionBy("species").orderBy("best", SAMPLE))
    ranked = candidates.select(
        "species",
        position.alias("position"),
        SAMPLE,
        "best.completeness",
        "best.contamination",
    )
    return ranked.filter(col("position") <= top_n)


def find_size_outliers(
    assembly_stats: DataFrame,
    sylph: DataFrame,
    max_deviations: float = 5,
    min_samples: int = 10,
) -> DataFrame:
    """Find assemblies more than ``max_deviations`` median absolute deviations from their species' median length."""
    max_lengths = aggregate_by_sample(
        assembly_stats.filter("total_length > 0"),
        F.max("total_length").alias("total_length"),
    )
    lengths = materialize(get_dominant_species(sylph).join(max_lengths, SAMPLE))
    medians = exact_medians(lengths, "species", "total_length").filter(
        col("size") >= min_samples
    )
    medians = materialize(medians.selectExpr("species", "median AS median_length"))
    deviations = join_null_safe(lengths, medians, ["species"])
    deviations = deviations.selectExpr(
        "*", "abs(total_length - median_length) AS deviation"
    )
    species_mad = exact_medians(deviations, "species", "deviation").selectExpr(
        "species", "median AS mad"
    )
    with_mad = join_null_safe(deviations, species_mad, ["species"])
    return with_mad.filter(col("deviation") > max_deviations * col("mad")).drop(
        "deviation"
    )


def summarise_study_quality(
    run: DataFrame, checkm2: DataFrame, sylph: DataFrame
) -> DataFrame:
    """Compute each study's sample count, share of high-quality assemblies and Shannon diversity of species."""
    study_samples = run.select("study_accession", SAMPLE).dropna().distinct()
    quality_flags = aggregate_by_sample(
        checkm2, bool_or(is_high_quality().eqNullSafe(True)).alias("high_quality")
    )
    enriched = join_null_safe(
        study_samples,
        quality_flags.join(get_dominant_species(sylph), SAMPLE, "full"),
        [SAMPLE],
        "left",
    )
    by_species = enriched.groupBy("study_accession", "species").agg(
        expr("count(*) AS samples"),
        expr("count(high_quality) AS scored"),
        expr("count_if(high_quality) AS good"),
        expr("nullif(count(species), 0) AS named"),
    )
    return by_species.groupBy("study_accession").agg(
        expr("sum(samples) AS samples"),
        expr("sum(scored) AS scored"),
        expr("try_divide(sum(good), sum(scored)) AS high_quality_share"),
        expr("count(species) AS species_count"),
        expr(
            "if(count(species) = 1, 0, ln(sum(named)) - sum(named * ln(named)) / sum(named)) AS diversity"
        ),
    )
