"""Match sites across near-identical genomes by their flanking k-mers, regardless of contig order and strand.

Each site has three keys: the 20 upstream bases on each strand, and a split k-mer with 10 bases on each side.
This lets a site match even when it is next to another variant, an unknown base or the end of a contig.
"""

import numpy as np

from samplelake.functions.kmers import is_known, words
from samplelake.functions.sequences import UNKNOWN_BASE_CODE, encode

FLANK_LENGTH = 20

# An indel also changes the base after a flank, but unlike a substitution it shifts the downstream context.
CONTEXT_LENGTH = 12
MAX_CONTEXT_MISMATCH_RATIO = 0.25

CALL_DTYPE = np.dtype(
    [("base", np.uint8), ("position", np.uint32), ("beyond", np.uint8, CONTEXT_LENGTH)]
)


class Sites:
    """Index of a genome's sorted site ``keys`` and their ``bases``. Keys with conflicting bases are excluded."""

    def __init__(self, contigs: list[str]):
        forward = encode([("N" * FLANK_LENGTH).join(["", *contigs, ""])])
        self._codes = codes = np.concatenate(
            [forward, np.minimum(forward[::-1] ^ 3, UNKNOWN_BASE_CODE)]
        )
        half = FLANK_LENGTH // 2
        offsets = np.flatnonzero(is_known(codes, FLANK_LENGTH + 1))
        half_kmers = words(codes, half)
        split_kmers = (
            np.uint64(4**FLANK_LENGTH)
            | half_kmers[offsets] << np.uint64(2 * half)
            | half_kmers[offsets + half + 1]
        )
        # The second half of codes is the reverse complement of the first, so reversing gives each opposite-strand key.
        is_canonical = split_kmers < split_kmers[::-1]
        keys = np.concatenate(
            [words(codes, FLANK_LENGTH)[offsets], split_kmers[is_canonical]]
        )
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        offsets = np.concatenate(
            [offsets + FLANK_LENGTH, offsets[is_canonical] + half]
        )[sort_order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**63)))
        is_consistent = np.minimum.reduceat(
            codes[offsets], group_starts
        ) == np.maximum.reduceat(codes[offsets], group_starts)
        # Deduplicate repeated keys by keeping the first occurrence in the genome.
        packed_positions = np.minimum(offsets, len(codes) - 1 - offsets) << 32 | offsets
        self._positions, self._places = np.divmod(
            np.minimum.reduceat(packed_positions, group_starts)[is_consistent], 2**32
        )
        self.keys, self.bases = (
            keys[group_starts][is_consistent].view(np.int64),
            codes[self._places],
        )

    def calls(self, keys: np.ndarray) -> np.ndarray:
        """Return a ``CALL_DTYPE`` record for each key. Keys missing from the genome get ``UNKNOWN_BASE_CODE``."""
        calls = np.zeros(len(keys), CALL_DTYPE)
        calls["base"] = UNKNOWN_BASE_CODE
        indices = np.searchsorted(self.keys, keys)
        found = np.append(self.keys, -1)[indices] == keys
        indices = indices[found]
        calls["base"][found], calls["position"][found] = (
            self.bases[indices],
            self._positions[indices],
        )
        calls["beyond"][found] = self._codes[
            self._places[indices, None] + np.arange(1, CONTEXT_LENGTH + 1)
        ]
        return calls


def count_substitutions(left: np.ndarray, right: np.ndarray) -> int:
    """Count the sites whose bases differ between two genomes, given their calls for the same keys."""
    mismatches = np.flatnonzero(
        (left["base"] != right["base"])
        & (np.maximum(left["base"], right["base"]) < UNKNOWN_BASE_CODE)
    )
    left, right = left[mismatches], right[mismatches]
    known = np.maximum(left["beyond"], right["beyond"]) < UNKNOWN_BASE_CODE
    is_aligned = (known & (left["beyond"] != right["beyond"])).sum(
        axis=1
    ) <= MAX_CONTEXT_MISMATCH_RATIO * known.sum(axis=1)
    return min(
        len(set(calls["position"][is_aligned].tolist())) for calls in (left, right)
    )
