"""DNA sequence utilities: numeric encoding, reverse complement and GC content."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import reverse, translate

BASES = "ACGT"
COMPLEMENTS = "TGCA"

# A, C, G and T are encoded as 0 to 3. Every other symbol maps to this code.
UNKNOWN_BASE_CODE = 4

_COMPLEMENT_TABLE = str.maketrans(BASES, COMPLEMENTS)
_BASE_CODE_TABLE = bytes(
    BASES.index(chr(byte)) if chr(byte) in BASES else UNKNOWN_BASE_CODE
    for byte in range(256)
)


def reverse_complement(sequence: str) -> str:
    """Return the reverse complement. Symbols other than A, C, G and T are not complemented."""
    return sequence.translate(_COMPLEMENT_TABLE)[::-1]


def reverse_complement_column(sequence: Column) -> Column:
    """Return the reverse complement as a column expression."""
    return reverse(translate(sequence, BASES, COMPLEMENTS))


def encode(contigs: Iterable[str]) -> np.ndarray:
    """Encode contigs as a single array of base codes, with an unknown base separating adjacent contigs."""
    return np.frombuffer(
        "N".join(contigs).encode("ascii", "replace").translate(_BASE_CODE_TABLE),
        np.uint8,
    )


def count_gc_and_known_bases(contigs: Iterable[str]) -> tuple[int, int]:
    """Return the G/C count and the total count of known bases (A, C, G and T)."""
    a, c, g, t = np.bincount(encode(contigs), minlength=UNKNOWN_BASE_CODE)[
        :UNKNOWN_BASE_CODE
    ].tolist()
    return g + c, a + c + g + t


def gc_content(contigs: Iterable[str]) -> float | None:
    """Return GC content as a percentage of known bases, or ``None`` if there are no known bases."""
    gc_count, known_count = count_gc_and_known_bases(contigs)
    return 100 * gc_count / known_count if known_count else None
