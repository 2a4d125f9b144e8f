"""Seed the per-run stats table and remove excluded or rare species."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from samplelake.names import (
    EXCLUDED_SPECIES,
    RUN_KEY,
    RUN_STATS_SCHEMA,
    RUN_STATS_TABLE,
    SAMPLE,
    WIDE_TABLE,
)
from samplelake.operators.frames import exclude_values, pad_to_schema
from samplelake.operators.joins import join_null_safe
from samplelake.sources.store import Store
from samplelake.workspace import materialize

RARE_SPECIES_TABLE = "rare_species"
RUN_KEY_SCHEMA = "sample_accession string, run_accession string"


def read_run_keys(store: Store) -> DataFrame:
    """Read the (sample, run) key of every row in the ``run`` table. The result is empty if the table is missing."""
    return store.read("run", or_empty=RUN_KEY_SCHEMA).select(*RUN_KEY)


def deduplicate_run_keys(runs: DataFrame) -> DataFrame:
    """Return the distinct (sample, run) keys, treating nulls as equal."""
    return runs.select(*RUN_KEY).distinct()


def init_run_stats(runs: DataFrame) -> DataFrame:
    """Return one row with null stats for each distinct (sample, run) key."""
    return pad_to_schema(deduplicate_run_keys(runs), RUN_STATS_SCHEMA)


def seed_run_stats(store: Store) -> DataFrame:
    """Rebuild the run stats table from the stored runs, discarding any existing stats."""
    return store.replace(RUN_STATS_TABLE, init_run_stats(read_run_keys(store)))


def curate(
    store: Store,
    *,
    rebuild_run_stats: bool = False,
    species: Sequence[str] = EXCLUDED_SPECIES,
    table: str = WIDE_TABLE,
) -> DataFrame:
    """Delete the rows of ``table`` whose species exactly matches one of ``species``, and return the remaining rows."""
    if rebuild_run_stats:
        seed_run_stats(store)
    df = store.read(table)
    return (
        store.replace(table, exclude_values(df, "species", species)) if species else df
    )


def exclude_rare_species(store: Store, min_samples: int = 5) -> DataFrame:
    """Delete the species found in fewer than ``min_samples`` samples, and return deleted row counts per sample.

    The deleted species are upserted into the ``rare_species`` table in the same commit.
    """
    wide_df = store.read(WIDE_TABLE)
    row_counts = materialize(wide_df.groupBy(SAMPLE, "species").count())
    sample_counts = (
        row_counts.filter("species IS NOT NULL")
        .groupBy("species")
        .agg(count(SAMPLE).alias("samples"))
    )
    rare_species = materialize(sample_counts.filter(col("samples") < min_samples))
    filtered_df = join_null_safe(wide_df, rare_species, ["species"], "left_anti")
    store.commit(
        replace={WIDE_TABLE: filtered_df},
        upsert={RARE_SPECIES_TABLE: (rare_species, ["species"])},
    )

    deletion_counts = (
        join_null_safe(row_counts, rare_species, ["species"], "left")
        .groupBy(SAMPLE)
        .agg(
            expr("sum(count) AS rows_before"),
            expr("sum(if(samples IS NULL, 0, count)) AS rows_deleted"),
        )
    )
    return deletion_counts.filter("rows_deleted > 0").selectExpr(
        "*", "rows_deleted = rows_before AS sample_lost"
    )
