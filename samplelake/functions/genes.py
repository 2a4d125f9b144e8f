"""Find and translate the open reading frames (ORFs) in a contig."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from samplelake.functions.kmers import is_known, words
from samplelake.functions.sequences import encode, reverse_complement

# The standard genetic code, indexed by codon in alphabetical order from AAA to TTT. "*" marks a stop codon.
GENETIC_CODE = np.frombuffer(
    b"KNKNTTTTRSRSIIMIQHQHPPPPRRRRLLLLEDEDAAAAGGGGVVVV*Y*YSSSS*CWCLFLF", np.uint8
)
UNKNOWN_CODON = ord("X")

# Also match ORFs without a stop codon, so the regex does not rescan from every internal M.
_ORF_PATTERN = re.compile(r"(M[^*X]*)(\*?)")


class Gene(NamedTuple):
    """A candidate gene. ``start`` and ``end`` are 1-based forward-strand coordinates that include the stop codon."""

    strand: str
    start: int
    end: int
    protein: str


def find_genes(sequence: str, min_codons: int) -> Iterator[Gene]:
    """Yield the longest ORF per stop codon in all six frames, requiring at least ``min_codons`` and no unknown bases."""
    for strand, strand_sequence in (
        ("+", sequence),
        ("-", reverse_complement(sequence)),
    ):
        codes = encode([strand_sequence])
        residues = np.where(
            is_known(codes, 3), GENETIC_CODE[words(codes, 3)], UNKNOWN_CODON
        )
        for frame in range(3):
            for match in _ORF_PATTERN.finditer(
                residues[frame::3].astype(np.uint8).tobytes().decode()
            ):
                protein, stop_codon = match.groups()
                if stop_codon and len(protein) >= min_codons:
                    start = frame + 3 * match.start()
                    end = frame + 3 * match.end()
                    if strand == "-":
                        start, end = len(sequence) - end, len(sequence) - start
                    yield Gene(strand, start + 1, end, protein)
