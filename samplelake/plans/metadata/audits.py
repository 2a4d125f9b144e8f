"""Data quality checks to run on the metadata tables before integration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get, lit, lower, trim

from samplelake.functions.accessions import is_valid_accession
from samplelake.functions.values import quoted
from samplelake.names import SAMPLE, SOURCE_TABLES
from samplelake.operators.frames import find_column, union_all
from samplelake.operators.graph import connected_components, star_edges
from samplelake.operators.joins import (
    join_null_safe,
    join_cardinality_sql,
    count_rows_per_key,
)
from samplelake.plans.metadata.samples import aggregate_by_sample
from samplelake.sources.store import Store

# MD5 of an empty file. Runs with this checksum have no reads, so it must not be used to link them.
EMPTY_FILE_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def validate_sources(store: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write each table's deduplicated valid rows to ``<name>_clean`` and its invalid rows to ``<name>_quarantine``.

    Returns the total, invalid, duplicate and clean row counts for each table.
    """
    if tables_missing_key := [
        name for name, table in tables.items() if not find_column(table, SAMPLE)
    ]:
        raise ValueError(
            f"these tables have no column {SAMPLE}: {', '.join(tables_missing_key)}"
        )
    is_valid = is_valid_accession()
    outputs = {}
    for name, table in tables.items():
        outputs[f"{name}_clean"] = table.filter(is_valid).distinct()
        outputs[f"{name}_quarantine"] = table.filter(~is_valid).select(
            lit(name).alias("table_name"), "*"
        )
    store.commit(replace=outputs)

    def tag_rows(name: str, table: DataFrame, is_clean: bool) -> DataFrame:
        return table.select(
            lit(name).alias("table_name"),
            is_valid.alias("valid"),
            lit(is_clean).alias("clean"),
        )

    tagged_rows = union_all(
        tag_rows(name, table, False).unionByName(
            tag_rows(name, store.read(f"{name}_clean"), True)
        )
        for name, table in tables.items()
    )
    # Add one placeholder row per table so that empty tables are reported with zero counts.
    placeholders = store.spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    return (
        tagged_rows.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            expr("count_if(NOT clean) AS row_count"),
            expr("count_if(NOT valid) AS invalid_rows"),
            expr("count_if(valid AND NOT clean) - count_if(clean) AS repeated_rows"),
            expr("count_if(clean) AS clean_rows"),
        )
    )


def audit_join_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report every join key that the integration would drop, leave incomplete or fan out.

    For a dropped key, ``likely_key`` is the probable intended assembly key: a match ignoring case and padding.
    """
    count_columns = [
        "assembly_rows",
        "stats_rows",
        "checkm2_rows",
        "run_rows",
        "sylph_rows",
    ]
    findings = (
        count_rows_per_key(
            [sources[name] for name in SOURCE_TABLES], SAMPLE, count_columns
        )
        .filter(" OR ".join(f"{name} != 1" for name in count_columns))
        .selectExpr(
            "*",
            f"{join_cardinality_sql(count_columns)} AS wide_rows",
            f"lower(trim({SAMPLE})) AS plain",
        )
    )
    assembly_keys = (
        sources["assembly"]
        .groupBy(lower(trim(SAMPLE)).alias("plain"))
        .agg(F.min(SAMPLE).alias("nearest"))
    )
    return findings.join(assembly_keys, "plain", "left").selectExpr(
        SAMPLE,
        *count_columns,
        "wide_rows",
        "CASE wide_rows WHEN 0 THEN 'dropped' WHEN 1 THEN 'incomplete' ELSE 'multiplied' END AS finding",
        "CASE WHEN assembly_rows = 0 THEN nearest END AS likely_key",
    )


def find_conflicting_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find columns with more than one distinct value for the same sample. Null counts as a distinct value."""

    def find_table_conflicts(name: str, table: DataFrame) -> DataFrame:
        columns = [column for column in table.columns if column != SAMPLE]
        duplicate_keys = aggregate_by_sample(table, count("*").alias("_rows")).filter(
            "_rows > 1"
        )
        # Adding zero normalises -0.0 to 0.0, so these equal values cast to the same string.
        string_casts = ", ".join(
            f"string({quoted(column)}{' + 0' if dtype in ('float', 'double') else ''})"
            for column, dtype in table.dtypes
            if column != SAMPLE
        )
        unpivoted = join_null_safe(table, duplicate_keys, [SAMPLE]).selectExpr(
            SAMPLE, "_rows", f"posexplode(array({string_casts}))"
        )
        conflicts = (
            unpivoted.distinct()
            .groupBy(SAMPLE, "_rows", "pos")
            .count()
            .filter("count > 1")
        )
        return conflicts.select(
            lit(name).alias("table_name"),
            SAMPLE,
            get(lit(columns), "pos").alias("column_name"),
            col("count").alias("distinct_values"),
            col("_rows").alias("row_count"),
        )

    return union_all(
        find_table_conflicts(name, table) for name, table in tables.items()
    )


def linked_samples(run: DataFrame) -> DataFrame:
    """Group samples that share a run accession or FASTQ checksum, directly or transitively."""
    link_keys = run.filter(f"{SAMPLE} IS NOT NULL").selectExpr(
        SAMPLE,
        f"stack(2, 'run', run_accession, 'reads', nullif(lower(fastq_md5), '{EMPTY_FILE_MD5}')) AS (kind, value)",
    )
    edges = star_edges(link_keys.filter("value != ''"), ["kind", "value"], SAMPLE)
    return connected_components(edges).toDF(SAMPLE, "group_id", "group_size")
