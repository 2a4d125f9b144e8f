"""Enrich clusters of near-identical genomes with species, study and release date metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.samples import get_dominant_species
from samplelake.workspace import materialize


def build_cluster_report(
    clusters: DataFrame, run: DataFrame, sylph: DataFrame
) -> DataFrame:
    """Return one row per cluster of two or more genomes, with its species, study count and run release date range.

    A cluster that spans several studies in a short period may indicate an outbreak. ``species`` is the cluster's most
    common species, and ``other_species`` counts genomes called as a different one, which are likely sample swaps.
    """
    members = materialize(
        clusters.filter("cluster_size > 1").select("cluster_id", SAMPLE)
    )
    species_counts = (
        members.join(get_dominant_species(sylph), SAMPLE, "left")
        .groupBy("cluster_id", "species")
        .agg(expr("count(*) AS genomes"), expr("count(species) AS named"))
    )
    species_summary = species_counts.groupBy("cluster_id").agg(
        expr("sum(genomes) AS genomes"),
        expr("min(struct(-named, species)).species AS species"),
        expr("sum(named) - max(named) AS other_species"),
    )
    sample_studies = run.groupBy(SAMPLE, "study_accession").agg(
        F.min("released_at").alias("first"), F.max("released_at").alias("last")
    )
    study_summary = (
        join_null_safe(sample_studies, members, [SAMPLE])
        .groupBy("cluster_id")
        .agg(
            count_distinct("study_accession").alias("studies"),
            F.min("first").alias("first_released_at"),
            F.max("last").alias("last_released_at"),
        )
    )
    return species_summary.join(study_summary, "cluster_id", "left").fillna(
        0, ["studies"]
    )
