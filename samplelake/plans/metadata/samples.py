"""Per-sample and per-run summaries. Each table is aggregated to the target grain before joining to avoid fan-out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from samplelake.functions.values import nan_to_null
from samplelake.names import RUN, RUN_KEY, SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.sources.store import Store

SUMMARY_TABLE = "sample_summary"


def aggregate_by_sample(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a table by sample, excluding rows with a null sample key."""
    return df.filter(f"{SAMPLE} IS NOT NULL").groupBy(SAMPLE).agg(*aggregates)


def get_distinct_samples(df: DataFrame) -> DataFrame:
    """Return the distinct non-null sample keys in a table."""
    return df.select(SAMPLE).filter(f"{SAMPLE} IS NOT NULL").distinct()


def most_abundant_call() -> Column:
    """Return an aggregate expression for the most abundant species call, breaking ties by ascending name."""
    is_valid_sql = (
        "species IS NOT NULL AND abundance IS NOT NULL AND NOT isnan(abundance)"
    )
    return expr(
        f"min(CASE WHEN {is_valid_sql} THEN struct(-abundance AS rank, species, abundance) END)"
    )


def get_dominant_species(sylph: DataFrame) -> DataFrame:
    """Return the most abundant ``species`` per sample, excluding samples without a valid call."""
    return aggregate_by_sample(
        sylph, most_abundant_call()["species"].alias("species")
    ).filter("species IS NOT NULL")


def build_sample_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per assembled sample with its highest-N50 stats, latest quality score, run count and species."""
    score = struct(
        "dataset",
        nan_to_null("completeness").alias("completeness"),
        (-nan_to_null("contamination")).alias("purity"),
    )
    return (
        aggregate_by_sample(sources["assembly"], F.max("dataset").alias("dataset"))
        .join(
            aggregate_by_sample(
                sources["assembly_stats"],
                expr("max(struct(n50, total_length)) AS size"),
            ),
            SAMPLE,
            "left",
        )
        .join(
            aggregate_by_sample(sources["checkm2"], F.max(score).alias("score")),
            SAMPLE,
            "left",
        )
        .join(
            aggregate_by_sample(sources["run"], count_distinct(RUN).alias("runs")),
            SAMPLE,
            "left",
        )
        .join(get_dominant_species(sources["sylph"]), SAMPLE, "left")
        .selectExpr(
            SAMPLE,
            "dataset",
            "size.total_length",
            "size.n50",
            "score.completeness",
            "-score.purity AS contamination",
            "coalesce(runs, 0) AS runs",
            "species",
        )
    )


def write_sample_summary(store: Store, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the summary and overwrite the ``sample_summary`` table with it."""
    return store.replace(SUMMARY_TABLE, build_sample_summary(sources))


def join_run_species(run: DataFrame, sylph: DataFrame) -> DataFrame:
    """Join each run to its own species calls, excluding calls from other runs of the same sample."""
    runs = run.groupBy(*RUN_KEY).agg(
        count("*").alias("listings"), F.min("loaded_at").alias("first_loaded_at")
    )
    calls = sylph.groupBy(*RUN_KEY).agg(
        count_distinct("species").alias("detected"), most_abundant_call().alias("top")
    )
    return join_null_safe(runs, calls, RUN_KEY, "left").selectExpr(
        *runs.columns,
        "coalesce(detected, 0) AS species_count",
        "top.species AS top_species",
        "top.abundance AS top_abundance",
    )


def compute_sequencing_depth(run: DataFrame, assembly_stats: DataFrame) -> DataFrame:
    """Compute each sample's depth as sequenced bases divided by assembly length. Duplicate runs count once."""
    runs = (
        run.dropna(subset=list(RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(F.max("base_count").alias("bases"))
    )
    return (
        aggregate_by_sample(
            runs, count("*").alias("runs"), F.sum("bases").alias("total_bases")
        )
        .join(
            aggregate_by_sample(
                assembly_stats, F.max("total_length").alias("total_length")
            ),
            SAMPLE,
            "left",
        )
        .selectExpr(
            "*",
            "CASE WHEN total_length > 0 THEN total_bases / total_length END AS depth",
        )
    )
