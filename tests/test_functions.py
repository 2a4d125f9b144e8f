"""Unit tests for the per-genome and per-block functions that run inside tasks. No Spark session is needed."""

import gzip
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from samplelake.functions.sites import Sites, count_substitutions
from samplelake.sources.fasta import parse_genome
from tests import brute_force
from tests.support import random_bases, substitute_bases

sequence_fragments = st.one_of(
    st.text("ACGT", min_size=15, max_size=40),
    st.sampled_from(["N", "-", "É", "A" * 25, "T" * 25]),
)
contig_lists = st.lists(
    st.lists(sequence_fragments, max_size=4).map("".join), max_size=3
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.text(">>\n\n\r \tACgtné", max_size=60), st.integers(0, 60))
def test_parse_genome_matches_reference_parser(text, split_at):
    data = f">{text}".encode()
    compressed = gzip.compress(data[:split_at]) + gzip.compress(data[split_at:])
    assert parse_genome(compressed) == (None, brute_force.parse_fasta(compressed))
    assert parse_genome(compressed[:-1]) == ("corrupt", [])


def differences(contigs_a: list[str], contigs_b: list[str]) -> int:
    sites = Sites(contigs_a), Sites(contigs_b)
    return count_substitutions(*(genome.calls(sites[0].keys) for genome in sites))


@hypothesis_settings
@given(contig_lists, contig_lists)
def test_substitution_count_is_symmetric_and_strand_independent(contigs_a, contigs_b):
    assert differences(
        [*contigs_a, ""], [*contigs_b, *contigs_a[:1], ""]
    ) == differences([*contigs_b, *contigs_a[:1], ""], [*contigs_a, ""])
    assert (
        differences(
            [*contigs_a, ""], ["", *map(brute_force.reverse_complement, contigs_a)]
        )
        == 0
    )


def test_deletion_is_not_counted_as_substitutions():
    bases = random_bases(random.Random(1), 600)
    mutated = substitute_bases(bases, [0, 100, 101])
    assert differences([bases], [mutated[:300] + mutated[350:]]) == 3


def test_sites_with_conflicting_contig_copies_are_ignored():
    bases = random_bases(random.Random(1), 600)
    assert (
        differences(
            [bases],
            [substitute_bases(bases, [100, 200]), substitute_bases(bases, [100])],
        )
        == 1
    )
