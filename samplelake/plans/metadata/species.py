"""Species call analyses: name variants, taxon counts, growth, mixed runs, mislabelled samples and co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    expr,
    lit,
    max_by,
    split,
    transform,
    trunc,
)

from samplelake.functions.taxonomy import folded, split_words
from samplelake.functions.values import nan_to_null, utc_date
from samplelake.names import EXCLUDED_SPECIES, RUN, RUN_KEY, SAMPLE
from samplelake.operators.joins import join_null_safe, tiled_join
from samplelake.plans.metadata.samples import aggregate_by_sample, get_dominant_species
from samplelake.workspace import materialize, task_count

# Taxonomic ranks in a lineage string, from highest to lowest.
LINEAGE_LEVELS = ("phylum", "class", "order", "family", "genus")

# Target number of species calls per task when counting distinct runs or samples.
CALLS_PER_TASK = 200_000


def find_name_variants(
    sylph: DataFrame, excluded: Sequence[str] = EXCLUDED_SPECIES
) -> DataFrame:
    """List the variants of each species name with multiple spellings, with the most frequent as ``preferred``."""
    spellings = (
        sylph.filter("species IS NOT NULL")
        .groupBy("species")
        .agg(count("*").alias("row_count"))
    )
    spellings = spellings.select(
        "species", folded(col("species")).alias("folded"), "row_count"
    )
    name_groups = spellings.groupBy("folded").agg(
        count("*").alias("spellings"),
        expr("min(struct(-row_count, species)).species AS preferred"),
    )
    excluded_names = lit(list(excluded)).cast("array<string>")
    escapes_exclusion = array_contains(
        transform(excluded_names, folded), col("folded")
    ) & ~array_contains(excluded_names, col("species"))
    variants = join_null_safe(
        spellings, name_groups.filter("spellings > 1"), ["folded"]
    )
    return variants.drop("spellings").withColumn("escapes_exclusion", escapes_exclusion)


def count_by_taxon_rank(sylph: DataFrame) -> DataFrame:
    """Count rows, distinct runs and distinct samples per taxon, from phylum down to species.

    Calls are repartitioned by run (or sample) before being expanded to one row per rank. Each key is therefore
    deduplicated within a single task, and per-task memory does not grow with the table.
    """
    levels_sql = ", ".join(
        f"'{level}', get(names, {position})"
        for position, level in enumerate(LINEAGE_LEVELS)
    )
    num_partitions = max(
        task_count(sylph.sparkSession), sylph.count() // CALLS_PER_TASK
    )

    def explode_taxa(calls: DataFrame, passthrough_column: str) -> DataFrame:
        stacked = calls.withColumn("names", split("lineage", ";")).selectExpr(
            passthrough_column,
            f"stack({len(LINEAGE_LEVELS) + 1}, {levels_sql}, 'species', species) AS (taxon_level, name)",
        )
        return stacked.selectExpr(
            "taxon_level", "nullif(name, '') AS taxon", passthrough_column
        )

    def deduplicate_taxa_by(key: str) -> DataFrame:
        calls = sylph.select(key, "lineage", "species").filter(col(key).isNotNull())
        return (
            explode_taxa(calls.repartition(num_partitions, key), key)
            .distinct()
            .drop(key)
        )

    row_counts = explode_taxa(
        sylph.groupBy("lineage", "species").agg(count("*").alias("row_count")),
        "row_count",
    )
    return (
        row_counts.selectExpr("*", "0 AS runs", "0 AS samples")
        .union(
            deduplicate_taxa_by(RUN).selectExpr(
                "*", "0 AS row_count", "1 AS runs", "0 AS samples"
            )
        )
        .union(
            deduplicate_taxa_by(SAMPLE).selectExpr(
                "*", "0 AS row_count", "0 AS runs", "1 AS samples"
            )
        )
        .groupBy("taxon_level", "taxon")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "runs", "samples")))
    )


def compute_monthly_growth(run: DataFrame, sylph: DataFrame) -> DataFrame:
    """Count new samples per species by the UTC month of their first release, with running totals."""
    first_releases = aggregate_by_sample(
        run.filter("released_at IS NOT NULL"), F.min("released_at").alias("released_at")
    )
    monthly_counts = (
        first_releases.join(get_dominant_species(sylph), SAMPLE, "left")
        .groupBy("species", trunc(utc_date("released_at"), "month").alias("month"))
        .agg(count("*").alias("new_samples"))
    )
    cumulative_window = Window.partitionBy("species").orderBy("month")
    return monthly_counts.withColumn(
        "total_samples", F.sum("new_samples").over(cumulative_window)
    )


def find_mixed_runs(sylph: DataFrame, min_abundance: float = 5.0) -> DataFrame:
    """Find runs in which two or more species each account for at least ``min_abundance`` percent of the reads."""
    abundant_calls = sylph.dropna(subset=[*RUN_KEY, "species"]).filter(
        nan_to_null("abundance") >= min_abundance
    )
    calls = abundant_calls.groupBy(*RUN_KEY, "species").agg(
        F.max("abundance").alias("abundance")
    )
    top_call_sql = "min(struct(-abundance, species, abundance))"
    run_summary = calls.groupBy(*RUN_KEY).agg(
        count("*").alias("species_count"),
        expr(f"{top_call_sql}.species AS main_species"),
    )
    secondary_calls = join_null_safe(
        calls, run_summary.filter("species_count > 1"), RUN_KEY
    ).filter("species != main_species")
    return (
        secondary_calls.groupBy(*run_summary.columns)
        .agg(expr(f"{top_call_sql} AS second"))
        .selectExpr(
            *run_summary.columns,
            "second.species AS second_species",
            "second.abundance AS second_abundance",
            "substring_index(main_species, ' ', 1) = substring_index(second.species, ' ', 1) AS same_genus",
        )
    )


def compare_declared_to_observed(assembly: DataFrame, sylph: DataFrame) -> DataFrame:
    """Compare each declared name with the dominant species detected in the reads, by genus and specific epithet."""
    declared_names = (
        assembly.filter(f"{SAMPLE} IS NOT NULL")
        .select(SAMPLE, "scientific_name")
        .distinct()
    )
    verdict_sql = """
        CASE WHEN get(declared, 0) IS NULL OR get(observed, 0) IS NULL THEN 'unknown'
             WHEN get(declared, 0) != get(observed, 0) THEN 'different'
             WHEN get(declared, 1) = get(observed, 1) THEN 'same_species'
             ELSE 'same_genus' END AS verdict
    """
    return (
        join_null_safe(declared_names, get_dominant_species(sylph), [SAMPLE], "left")
        .withColumns(
            {
                "declared": split_words("scientific_name"),
                "observed": split_words("species"),
            }
        )
        .selectExpr(SAMPLE, "scientific_name", "species", verdict_sql)
    )


def compute_cooccurrence(sylph: DataFrame, min_samples: int = 2) -> DataFrame:
    """Return species pairs that co-occur in at least ``min_samples`` samples (two or more), with their lift.

    Pairs are generated once per distinct sample, and only for species that meet ``min_samples``. The sample with
    the most species, typically a control, is excluded from the self-join: any qualifying pair also occurs in
    another sample, so the excluded sample's contribution is added afterwards with a lookup.
    """
    if min_samples < 2:
        raise ValueError("min_samples must be at least 2")
    detections = materialize(sylph.select(SAMPLE, "species").dropna().distinct())
    species_per_sample = detections.groupBy(SAMPLE).count()
    total_samples, largest_sample = species_per_sample.agg(
        count("*"), max_by(SAMPLE, "count")
    ).first()

    is_largest_sample = col(SAMPLE) == lit(largest_sample)
    species_counts = detections.groupBy("species").agg(
        count("*").alias("samples"), bool_or(is_largest_sample).alias("in_widest")
    )
    species_counts = species_counts.filter(col("samples") >= min_samples)
    candidates = join_null_safe(
        detections.filter(~is_largest_sample),
        species_per_sample.filter("count > 1"),
        [SAMPLE],
        "left_semi",
    )
    candidates = materialize(
        join_null_safe(candidates, species_counts, ["species"], "left_semi")
    )
    pair_columns = ("species_a", "species_b")
    pairs = tiled_join(
        candidates.toDF(SAMPLE, pair_columns[0]),
        candidates.toDF(SAMPLE, pair_columns[1]),
        SAMPLE,
        pair_columns,
    )
    pair_counts = pairs.filter("species_a < species_b").groupBy(*pair_columns).count()
    for suffix in "ab":
        species_totals = species_counts.toDF(
            f"species_{suffix}", f"samples_{suffix}", f"widest_{suffix}"
        )
        pair_counts = join_null_safe(pair_counts, species_totals, [f"species_{suffix}"])
    return (
        pair_counts.selectExpr(
            *pair_columns,
            "count + int(widest_a AND widest_b) AS samples_both",
            "samples_a",
            "samples_b",
        )
        .filter(col("samples_both") >= min_samples)
        .selectExpr(
            "*",
            f"double(samples_both) * {total_samples} / (double(samples_a) * samples_b) AS lift",
        )
    )
