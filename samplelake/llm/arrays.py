"""Vectorized NumPy helpers for tokenizing, hashing and comparing batches of texts."""

from collections.abc import Iterable, Sequence

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Translation tables that map word bytes to 1 and separators to 0. Applied after ASCII lowercasing.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that the high bits depend on all input bits."""
    values = values.view(np.uint64)
    result = values >> np.uint64(32)
    result ^= values
    result *= GOLDEN_RATIO_64
    return result


def hashed(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine 64-bit columns into one 64-bit hash per row."""
    result = np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    for column in columns:
        result = mix64(column.view(np.uint64) + result)
    return mix64(result)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row index of each element of a ragged array with row lengths ``counts``."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, which must be sorted by start.

    Return the index of the first interval in each merged group, and the group's stop.
    """
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > np.maximum.accumulate(stops)[:-1]
    first_indices = np.flatnonzero(is_group_start)
    return first_indices, np.maximum.reduceat(stops, first_indices)


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` starts at byte offset ``origins[t]`` in ``data`` and
    contains the words from ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_table: bytes = NON_WHITESPACE_TABLE
    ):
        self.data = b" ".join([b"", *texts, b" " * 8]).lower()
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = word_boundaries[::2] + 1
        self.stops = word_boundaries[1::2] + 1
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        windows = sliding_uint64_view(self.data)
        lengths = self.stops - self.starts
        hashes = hashed(
            [windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths]
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        row_indices, chunk_indices = ragged_indices(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[row_indices]
        offsets = 8 * chunk_indices + 8
        tail_chunks = (
            windows[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, hashed([tail_chunks, offsets], seed=1))
        return hashes

    def shingles(self, width: int) -> np.ndarray:
        """Hash each shingle of ``width`` consecutive words. Shingles at the end of a text extend into the next text."""
        num_shingles = max(len(self.hashes) - width + 1, 0)
        return hashed(
            self.hashes[offset : offset + num_shingles] for offset in range(width)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1
