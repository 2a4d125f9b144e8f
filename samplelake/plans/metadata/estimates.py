"""Approximate per-species statistics from fixed-size sketches, which are merged map-side before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from samplelake.names import SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.plans.metadata.samples import get_dominant_species
from samplelake.sources.store import Store

SKETCH_TABLE = "species_sample_sketches"
SKETCH_SCHEMA = "species string, dataset string, sketch binary"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def update_sample_sketches(store: Store, assembly: DataFrame, sylph: DataFrame) -> None:
    """Merge samples into the stored sketch for their species and release. The update is idempotent."""
    sample_releases = assembly.select(SAMPLE, "dataset").dropna().distinct()
    sample_species = sylph.select(SAMPLE, "species").dropna().distinct()
    new_sketches = (
        sample_releases.join(sample_species, SAMPLE)
        .groupBy("species", "dataset")
        .agg(
            # Hash the accession first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64(SAMPLE), SKETCH_LG_CONFIG_K).alias("sketch")
        )
    )
    all_sketches = store.read(SKETCH_TABLE, or_empty=SKETCH_SCHEMA).unionByName(
        new_sketches
    )
    store.replace(
        SKETCH_TABLE,
        all_sketches.groupBy("species", "dataset").agg(
            hll_union_agg("sketch").alias("sketch")
        ),
    )


def estimate_distinct_samples(store: Store) -> DataFrame:
    """Estimate distinct samples per species and release from the stored sketches.

    Rows with a null ``dataset`` are rollups across all releases.
    """
    grouped = store.read(SKETCH_TABLE).groupingSets(
        [["species", "dataset"], ["species"]], "species", "dataset"
    )
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_samples")
    )


def estimate_assembly_quantiles(
    assembly_stats: DataFrame, sylph: DataFrame
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of length, contig count and N50 per species."""
    metrics = join_null_safe(
        assembly_stats, get_dominant_species(sylph), [SAMPLE]
    ).unpivot("species", ["total_length", "contigs", "n50"], "metric", "value")
    quantiles = percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        metrics.filter("value IS NOT NULL")
        .groupBy("species", "metric")
        .agg(count("*").alias("value_count"), quantiles.alias("at"))
        .selectExpr(
            "species",
            "metric",
            "value_count",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )
