"""Test gene finding and the protein catalogue against a codon-by-codon reference implementation."""

import random
from itertools import product

from samplelake.functions.genes import find_genes
from samplelake.plans.genomes import proteins, queries
from samplelake.sources.delimited import resolve_latest_export
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_files,
    make_genome_files_df,
    make_snapshot_test,
)

# The standard genetic code, with the bases in the conventional order T, C, A, G.
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
CODON_TABLE = dict(
    zip(map("".join, product("TCAG", repeat=3)), AMINO_ACIDS, strict=True)
)


def find_expected_genes(bases: str, min_codons: int = 30) -> list[tuple]:
    longest_by_stop = {}
    for strand, sequence in (
        ("+", bases),
        ("-", brute_force.reverse_complement(bases)),
    ):
        for start in (
            pos for pos in range(len(sequence)) if sequence.startswith("ATG", pos)
        ):
            protein, pos = "", start
            while (residue := CODON_TABLE.get(sequence[pos : pos + 3])) not in (
                None,
                "*",
            ):
                protein, pos = protein + residue, pos + 3
            if residue == "*" and len(protein) >= min_codons:
                span = (
                    (start + 1, pos + 3)
                    if strand == "+"
                    else (len(sequence) - pos - 2, len(sequence) - start)
                )
                longest_by_stop.setdefault((strand, pos), (strand, *span, protein))
    return list(longest_by_stop.values())


def test_find_genes_matches_reference_on_random_contigs():
    rng = random.Random(1)
    for length in [*range(12), *[400] * 50]:
        bases = "".join(
            rng.choices(
                [*"ACGT", "ATG", "CAT", "N", "É"],
                [30, 30, 30, 30, 4, 4, 1, 1],
                k=length,
            )
        )
        assert sorted(find_genes(bases, 3)) == sorted(find_expected_genes(bases, 3))


@make_snapshot_test()
def test_protein_catalogue(spark, snapshot):
    samples_by_protein = {}
    for sample, contigs in brute_force.genomes(snapshot).items():
        for *_, protein in (
            gene for bases in contigs for gene in find_expected_genes(bases)
        ):
            samples_by_protein.setdefault(protein, []).append(sample)
    expected = [
        (protein, len(ids), len(set(ids)), min(ids))
        for protein, ids in samples_by_protein.items()
    ]
    assert_same_rows(queries.build_protein_catalogue(spark, snapshot), expected)


def test_build_catalogue_stores_genes_and_exports_deduplicated_proteins(
    spark, store, tmp_path
):
    gene = "ATGATGAAATAA"
    genomes = {
        "b": [gene, gene],
        "a": [
            "CC" + brute_force.reverse_complement(gene),
            "ATGNAAATGTGGTGA",
            "ATGAAAAAA",
        ],
    }
    catalogue = proteins.build_catalogue(
        store, make_genome_files_df(spark, genomes), tmp_path / "fasta", min_codons=2
    )
    assert_same_rows(catalogue, [("MMK", 3, 2, "a"), ("MW", 1, 1, "a")])
    assert_same_rows(
        store.read(proteins.GENES_TABLE).filter("sample_accession = 'a'"),
        [("a", 1, "contig0", "-", 3, 14, "MMK"), ("a", 2, "contig1", "+", 7, 15, "MW")],
    )
    files = read_files(resolve_latest_export(tmp_path / "fasta"))
    lines = (
        b"".join(body for name, body in files.items() if name.startswith("part-"))
        .decode()
        .splitlines()
    )
    assert sorted(lines[1::2]) == ["MMK", "MW"]
    assert len({header for header in lines[::2] if header.startswith(">")}) == 2
