"""Integrate the five metadata tables of a release into one wide table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from samplelake.functions.values import DIGEST_COLUMNS, quoted, row_digest
from samplelake.names import SAMPLE, SOURCE_TABLES, WIDE_TABLE
from samplelake.operators.frames import union_all
from samplelake.operators.joins import (
    join_null_safe,
    join_cardinality_sql,
    count_rows_per_key,
    left_join_chain,
)
from samplelake.sources.delimited import write_export
from samplelake.sources.sqlite import read_sqlite
from samplelake.sources.store import Store
from samplelake.workspace import run_concurrently, materialize

Sources = Mapping[str, DataFrame]

# The tables joined to assembly, in join order, with the (left, right) suffixes for colliding column names.
JOIN_SUFFIXES = {
    "assembly_stats": ("_x", "_y"),
    "checkm2": ("", "_checkm2"),
    "run": ("", "_run"),
    "sylph": ("", "_sylph"),
}


def import_sqlite(
    store: Store,
    files: Sequence[str],
    types: Mapping[str, Mapping[str, str]] | None = None,
) -> None:
    """Atomically load the five metadata tables from SQLite files into the store.

    ``types`` overrides declared types by table and column, such as ``{"run": {"loaded_at": "timestamp"}}``.
    """
    types = types or {}
    store.commit(
        replace={
            name: read_sqlite(store.spark, files, name, types=types.get(name))
            for name in SOURCE_TABLES
        }
    )


def read_source_tables(store: Store) -> dict[str, DataFrame]:
    """Read the five metadata tables from the store."""
    return {name: store.read(name) for name in SOURCE_TABLES}


def join_source_tables(sources: Sources) -> DataFrame:
    """Left-join ``assembly`` to the other four tables, keeping every combination of matching rows.

    All joins are null-safe and use the sample as the only join key, so two runs and two species calls give four rows.
    """
    right_inputs = [
        (sources[name], suffixes) for name, suffixes in JOIN_SUFFIXES.items()
    ]
    return left_join_chain(sources["assembly"], right_inputs, SAMPLE)


def store_wide_table(
    store: Store, sources: Sources, *, reset: bool = False
) -> DataFrame:
    """Store the wide table together with ``run``, which is later used to seed the run stats table."""
    store.commit(
        replace={WIDE_TABLE: join_source_tables(sources), "run": sources["run"]},
        reset=reset,
    )
    return store.read(WIDE_TABLE)


def integrate_sources(
    store: Store,
    source: Sources | Sequence[str],
    csv_location: str,
    *,
    reset: bool = False,
) -> DataFrame:
    """Build the wide table from DataFrames or SQLite files, store it, and export it as plain and gzipped CSV.

    The gzipped export is written to ``csv_location`` with a ``.gz`` suffix. Other stored tables are kept unless
    ``reset`` is set. Both exports read the stored table, so the joins run only once.
    """
    if not isinstance(source, Mapping):
        staging = Store.scratch(store.spark)
        import_sqlite(staging, source)
        source = read_source_tables(staging)
    wide_df = store_wide_table(store, source, reset=reset)
    run_concurrently(
        store.spark,
        partial(write_export, wide_df, csv_location),
        partial(write_export, wide_df, f"{csv_location}.gz", gzip=True),
    )
    return wide_df


def compute_join_fanout(sources: Sources) -> DataFrame:
    """Compute each assembled sample's join fan-out as ``weight``: the number of wide table rows per species call."""
    table_names = [name for name in SOURCE_TABLES if name != "sylph"]
    counts = count_rows_per_key(
        [sources[name] for name in table_names], SAMPLE, table_names
    )
    return counts.filter("assembly > 0").selectExpr(
        SAMPLE, f"{join_cardinality_sql(table_names)} AS weight"
    )


def count_wide_rows(sources: Sources, taxon: str = "species") -> DataFrame:
    """Count the wide table's ``rows`` per sample and taxon by multiplying counts instead of running the full join."""
    call_counts = (
        sources["sylph"].groupBy(SAMPLE, quoted(taxon)).agg(count("*").alias("calls"))
    )
    weighted = join_null_safe(
        compute_join_fanout(sources), call_counts, [SAMPLE], "left"
    )
    return weighted.selectExpr(
        SAMPLE, quoted(taxon), "weight * coalesce(calls, 1) AS rows"
    )


def split_by_release(
    sources: Sources, release: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the five tables without the rows added by ``release``, and the added rows keyed by table name."""
    in_release = col("dataset").eqNullSafe(release)
    new_rows = {
        name: table.filter(in_release)
        for name, table in sources.items()
        if "dataset" in table.columns
    }
    return {
        name: table.filter(~in_release) if name in new_rows else table
        for name, table in sources.items()
    }, new_rows


def add_release(
    store: Store,
    release: str,
    new_rows: Sources,
    fallback_sources: Sources | None = None,
) -> DataFrame:
    """Append a release's rows to the stored source tables and incrementally update the wide table.

    ``fallback_sources`` provides the pre-release state of any source tables missing from the store.
    Only the samples affected by the release are rejoined. The rows, the wide table and the release marker
    are committed atomically, so the operation is idempotent.
    """
    marker_key = f"release/{release}/added"
    stored_tables = store.names()
    if new_rows and not store.mark(marker_key):
        base_tables = {
            name: (
                fallback_sources[name]
                if fallback_sources and name not in stored_tables
                else store.read(name)
            )
            for name in SOURCE_TABLES
        }
        affected_samples = materialize(
            union_all(df.select(SAMPLE) for df in new_rows.values()).distinct()
        )
        affected_rows = {
            name: join_null_safe(table, affected_samples, [SAMPLE], "left_semi")
            for name, table in base_tables.items()
        }
        affected_rows |= {
            name: affected_rows[name].unionByName(df) for name, df in new_rows.items()
        }
        appends = {name: df for name, df in new_rows.items() if name in stored_tables}
        store.commit(
            append=appends,
            upsert={WIDE_TABLE: (join_source_tables(affected_rows), [SAMPLE])},
            marks={marker_key: True},
        )
    return store.read(WIDE_TABLE)


def find_changed_samples(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the samples whose rows differ between two versions of a table, compared as multisets of whole rows."""
    digest = row_digest(after.columns)
    versions = before.select(SAMPLE, *digest, lit(False).alias("is_new")).union(
        after.select(SAMPLE, *digest, lit(True))
    )
    digest_counts = versions.groupBy(SAMPLE, *DIGEST_COLUMNS).agg(
        expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new")
    )
    totals = digest_counts.groupBy(SAMPLE).agg(
        expr("sum(old) AS rows_before"),
        expr("sum(new) AS rows_after"),
        expr("sum(greatest(new - old, 0)) AS rows_added"),
        expr("sum(greatest(old - new, 0)) AS rows_removed"),
    )
    return totals.filter("rows_added + rows_removed > 0").selectExpr(
        SAMPLE,
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change",
        "rows_before",
        "rows_after",
        "rows_added",
        "rows_removed",
    )
