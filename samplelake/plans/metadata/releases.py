"""Summary of the samples and species each release added to the catalogue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.quality import QualityThresholds, compute_qc_verdicts
from samplelake.plans.metadata.samples import aggregate_by_sample, get_dominant_species
from samplelake.workspace import materialize


def summarise_releases(
    sources: Mapping[str, DataFrame],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Count the newly assembled samples, their QC passes and failures, and the new species in each release.

    Releases are ordered by name. Samples without a release are excluded.
    """
    sample_first_release = aggregate_by_sample(
        sources["assembly"].filter("dataset IS NOT NULL"),
        F.min("dataset").alias("dataset"),
    )
    verdicts = compute_qc_verdicts(
        sources["assembly"], sources["assembly_stats"], sources["checkm2"], thresholds
    )
    samples = sample_first_release.join(verdicts, SAMPLE).join(
        get_dominant_species(sources["sylph"]), SAMPLE, "left"
    )
    counts = materialize(
        samples.groupBy("dataset", "species").agg(
            expr("count(*) AS samples"),
            expr("count_if(passed_qc) AS passed"),
            expr("count_if(NOT passed_qc) AS failed"),
        )
    )
    species_first_release = counts.groupBy("species").agg(
        F.min("dataset").alias("debut")
    )
    return (
        join_null_safe(counts, species_first_release, ["species"])
        .groupBy("dataset")
        .agg(
            expr("sum(samples) AS new_samples"),
            expr("sum(passed) AS passed_qc"),
            expr("sum(failed) AS failed_qc"),
            expr("count(species) AS species_count"),
            expr("count(species) FILTER (WHERE dataset = debut) AS new_species"),
        )
    )
