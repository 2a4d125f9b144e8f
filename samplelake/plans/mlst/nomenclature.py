"""Maintain the MLST schemes by assigning numbers to novel alleles and sequence types found in a collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, format_string

from samplelake.functions.profiles import NUM_LOCI
from samplelake.names import ALLELES_TABLE, PROFILES_TABLE, SAMPLE
from samplelake.operators.joins import join_null_safe
from samplelake.operators.numbering import with_group_row_number
from samplelake.plans.mlst.calling import (
    find_approximate_allele_matches,
    call_schemes,
    with_sequence_type,
)
from samplelake.sources.store import Store
from samplelake.workspace import materialize

LOCUS_KEY = ["scheme", "locus"]
PROFILE_KEY = ["scheme", "mlst_alleles"]


def extend_schemes(
    store: Store, files: DataFrame, max_mismatches: int = 2
) -> DataFrame:
    """Append novel alleles and sequence types to the stored schemes, and type each genome that matches a scheme.

    A locus with no exact match is assigned a new allele if the genome has exactly one sequence within
    ``max_mismatches`` of that locus's alleles. New numbers continue from the current maximum, in lexicographic
    order of the bases (for alleles) or the calls (for sequence types). ``new_alleles`` counts a genome's new
    calls, and ``new_st`` flags a new sequence type. Existing rows are never modified, both tables are written
    in a single commit, and the files are read only once.
    """
    alleles = store.read(ALLELES_TABLE)
    profiles = store.read(PROFILES_TABLE)
    matches = materialize(
        find_approximate_allele_matches(files, alleles, max_mismatches)
    )
    calls = materialize(
        call_schemes(
            matches.filter("mismatches = 0").withColumn("allele", explode("alleles"))
        )
    )

    variants = materialize(_find_unambiguous_variants(matches, calls))
    new_alleles = materialize(_assign_allele_numbers(variants, alleles))
    calls = _apply_new_calls(
        calls, join_null_safe(variants, new_alleles, [*LOCUS_KEY, "bases"])
    )
    typed_calls = materialize(with_sequence_type(calls, profiles))
    new_profiles = materialize(_assign_sequence_types(typed_calls, profiles))

    store.commit(append={ALLELES_TABLE: new_alleles, PROFILES_TABLE: new_profiles})
    return with_sequence_type(
        typed_calls.withColumnRenamed("st", "given_st"), new_profiles
    ).selectExpr(
        SAMPLE,
        *PROFILE_KEY,
        "coalesce(given_st, st) AS st",
        "new_alleles",
        "st IS NOT NULL AS new_st",
    )


def _find_unambiguous_variants(matches: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ``bases`` of each uncalled locus in a genome's scheme that has exactly one ACGT-only candidate."""
    locus_calls = calls.selectExpr(
        SAMPLE, "scheme", "posexplode(split(mlst_alleles, ',')) AS (place, call)"
    )
    uncalled_loci = locus_calls.filter("call = '-'").selectExpr(
        SAMPLE, "scheme", "place + 1 AS locus"
    )
    return (
        matches.filter(col("bases").rlike(r"\A[ACGT]+\z"))
        .join(uncalled_loci, [SAMPLE, *LOCUS_KEY])
        .groupBy(SAMPLE, *LOCUS_KEY)
        .agg(F.min("bases").alias("bases"), F.max("bases").alias("rival"))
        .filter("bases = rival")
        .drop("rival")
    )


def _assign_allele_numbers(variants: DataFrame, alleles: DataFrame) -> DataFrame:
    max_alleles = alleles.groupBy(*LOCUS_KEY).agg(F.max("allele").alias("greatest"))
    numbered_variants = with_group_row_number(
        variants.select(*LOCUS_KEY, "bases").distinct(), LOCUS_KEY, "bases"
    )
    new_alleles = join_null_safe(numbered_variants, max_alleles, LOCUS_KEY).selectExpr(
        *LOCUS_KEY, "int(greatest + number) AS allele", "bases"
    )
    return new_alleles.select(
        format_string("%s.locus%d_%d", *LOCUS_KEY, "allele").alias("allele_name"), "*"
    )


def _apply_new_calls(calls: DataFrame, new_calls: DataFrame) -> DataFrame:
    changes = new_calls.groupBy(SAMPLE).agg(
        expr("map_from_entries(collect_list(struct(locus, allele))) AS changes")
    )
    updated_calls_expr = "transform(split(mlst_alleles, ','), (call, place) -> coalesce(string(changes[place + 1]), call))"
    return calls.join(changes, SAMPLE, "left").selectExpr(
        SAMPLE,
        "scheme",
        f"concat_ws(',', {updated_calls_expr}) AS mlst_alleles",
        "nvl2(changes, size(changes), 0) AS new_alleles",
    )


def _assign_sequence_types(typed_calls: DataFrame, profiles: DataFrame) -> DataFrame:
    is_complete = col("mlst_alleles").rlike(
        rf"\A-?[0-9]+(,-?[0-9]+){{{NUM_LOCI - 1}}}\z"
    )
    unassigned_profiles = (
        typed_calls.filter(col("st").isNull() & is_complete)
        .select(PROFILE_KEY)
        .distinct()
    )
    existing_schemes = profiles.groupBy("scheme").agg(
        F.max("st").alias("greatest"), F.min("species").alias("species")
    )
    new_profiles = join_null_safe(
        with_group_row_number(unassigned_profiles, ["scheme"], "mlst_alleles"),
        existing_schemes,
        ["scheme"],
        "left",
    ).selectExpr(
        "scheme",
        "species",
        "int(coalesce(greatest, 0) + number) AS st",
        "cast(split(mlst_alleles, ',') AS array<int>) AS alleles",
    )
    return new_profiles.select(
        format_string("%s.ST%d", "scheme", "st").alias("profile_name"), "*"
    )
