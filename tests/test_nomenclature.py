"""Tests for extending the typing schemes, checked against a brute-force sliding-window allele search."""

import random

import numpy as np

from samplelake.names import ALLELES_TABLE, PROFILES_TABLE
from samplelake.operators.numbering import with_group_row_number
from samplelake.plans.mlst import nomenclature, queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    frame,
    make_genome_files_df,
    make_snapshot_test,
    random_bases,
    substitute_bases,
    read_table_rows,
)

ALLELES_SCHEMA = (
    "allele_name string, scheme string, locus int, allele int, bases string"
)
PROFILES_SCHEMA = (
    "profile_name string, scheme string, species string, st int, alleles array<int>"
)


def variants(contigs: list[str], patterns: set[str]) -> set[str]:
    text = " ".join([*contigs, *map(brute_force.reverse_complement, contigs)])
    matches = set()
    symbols = np.array(list(text))
    for pattern in (pattern for pattern in patterns if 0 < len(pattern) <= len(text)):
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols.view(np.uint32), len(pattern)
        )
        distances = (windows != np.array(list(pattern)).view(np.uint32)).sum(axis=1)
        matches.update(
            text[start : start + len(pattern)]
            for start in np.flatnonzero((distances == 1) | (distances == 2))
        )
    return {bases for bases in matches if set(bases) <= set("ACGT")}


@make_snapshot_test()
def test_extend_typing_schemes(spark, snapshot):
    alleles_by_locus, types_by_scheme = {}, {}
    for _, scheme, locus, allele, bases in read_table_rows(snapshot, ALLELES_TABLE):
        alleles_by_locus.setdefault((scheme, locus), []).append((allele, bases.upper()))
    for scheme, st, alleles in read_table_rows(
        snapshot, PROFILES_TABLE, "scheme", "st", "alleles"
    ):
        types_by_scheme.setdefault(scheme, []).append((st, ",".join(map(str, alleles))))
    typing_results = brute_force.sequence_types(snapshot).items()
    calls = {
        (sample, scheme): profile.split(",")
        for sample, (scheme, profile, _) in typing_results
        if scheme is not None
    }

    novel_alleles = {}
    for (sample, scheme), allele_calls in calls.items():
        for locus in (
            locus for locus, call in enumerate(allele_calls, 1) if call == "-"
        ):
            patterns = {bases for _, bases in alleles_by_locus.get((scheme, locus), [])}
            if (
                len(
                    near_matches := variants(
                        brute_force.genomes(snapshot)[sample], patterns
                    )
                )
                == 1
            ):
                novel_alleles[sample, scheme, locus] = near_matches.pop()
    for (sample, scheme, locus), bases in novel_alleles.items():
        locus_variants = sorted(
            {
                variant
                for key, variant in novel_alleles.items()
                if key[1:] == (scheme, locus)
            }
        )
        calls[sample, scheme][locus - 1] = str(
            max(alleles_by_locus[scheme, locus])[0] + 1 + locus_variants.index(bases)
        )

    expected = []
    for (sample, scheme), allele_calls in calls.items():
        known_types, profile = types_by_scheme.get(scheme, []), ",".join(allele_calls)
        complete_profiles = {
            ",".join(sample_calls)
            for key, sample_calls in calls.items()
            if key[1] == scheme and all(map(str.isdigit, sample_calls))
        }
        new_types = enumerate(
            sorted(complete_profiles - {st_profile for _, st_profile in known_types}),
            max(known_types, default=[0])[0] + 1,
        )
        st = min(
            (
                st
                for st, st_profile in [*known_types, *new_types]
                if st_profile == profile
            ),
            default=None,
        )
        is_new = st is not None and (st, profile) not in known_types
        expected.append(
            (
                sample,
                scheme,
                profile,
                st,
                sum(key[0] == sample for key in novel_alleles),
                is_new,
            )
        )
    assert_same_rows(queries.extend_typing_schemes(spark, snapshot), expected)


def test_new_alleles_and_types_are_stored_once(spark, store):
    rng = random.Random(3)
    palindrome_half, *shared_alleles = (random_bases(rng, 30) for _ in range(7))
    palindrome = palindrome_half + brute_force.reverse_complement(palindrome_half)
    last_allele = shared_alleles.pop()
    alleles = [
        (f"given{locus}", "s", locus, 5, bases)
        for locus, bases in enumerate([palindrome, *shared_alleles, last_allele], 1)
    ]
    profiles = [("given", "s", "A b", 9, [5] * 7)]
    scheme_tables = {
        ALLELES_TABLE: frame(spark, alleles, ALLELES_SCHEMA),
        PROFILES_TABLE: frame(spark, profiles, PROFILES_SCHEMA),
    }
    store.commit(replace=scheme_tables)

    variant_a, variant_b = sorted(
        [substitute_bases(last_allele, [3]), substitute_bases(last_allele, [8, 20])]
    )
    extra_contigs = {
        "known": [palindrome, last_allele, variant_a],
        "forward": [palindrome, variant_b, variant_b],
        "reverse": [
            palindrome,
            brute_force.reverse_complement(variant_a),
            "N" + last_allele[1:],
        ],
        "ambiguous": [palindrome, variant_a, variant_b],
        "both_strands": [substitute_bases(palindrome, [0]), last_allele],
    }
    files = make_genome_files_df(
        spark,
        {
            sample: [*shared_alleles, *contigs]
            for sample, contigs in extra_contigs.items()
        },
    )
    expected = [
        ("known", "s", "5,5,5,5,5,5,5", 9, 0, False),
        ("forward", "s", "5,5,5,5,5,5,7", 11, 1, True),
        ("reverse", "s", "5,5,5,5,5,5,6", 10, 1, True),
        ("ambiguous", "s", "5,5,5,5,5,5,-", None, 0, False),
        ("both_strands", "s", "-,5,5,5,5,5,5", None, 0, False),
    ]
    assert_same_rows(nomenclature.extend_schemes(store, files), expected)
    assert (
        nomenclature.extend_schemes(store, files)
        .filter("new_st OR new_alleles > 0")
        .isEmpty()
    )

    new_rows = [
        ("s.locus7_6", "s", 7, 6, variant_a),
        ("s.locus7_7", "s", 7, 7, variant_b),
    ]
    assert_same_rows(store.read(ALLELES_TABLE), alleles + new_rows)
    new_rows = [
        ("s.ST10", "s", "A b", 10, [5] * 6 + [6]),
        ("s.ST11", "s", "A b", 11, [5] * 6 + [7]),
    ]
    assert_same_rows(store.read(PROFILES_TABLE), profiles + new_rows)


def test_group_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_sizes = {"large": 200, "small": 1, None: 3}
    expected = [
        (group, 7 * n, n + 1)
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    df = frame(spark, [row[:2] for row in reversed(expected)], "name string, value int")
    assert_same_rows(with_group_row_number(df, ["name"], "value"), expected)
