"""Byte-level BPE using dynamic programming over prefixes.

Every prefix of a BPE encoding is itself the encoding of its bytes, and a token sequence is a valid encoding
if and only if every adjacent pair is. Each byte prefix therefore has exactly one valid last token: the one
that ends there and is compatible with the last token of the preceding prefix. The DP table stores these
tokens. Appending bytes only extends the table, and an edit can reuse every entry before the first
changed byte.
"""

import base64
import math
import os
from array import array
from collections.abc import Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from samplelake.llm.corpus import make_batch_udf, utf8_bytes, with_struct_fields
from samplelake.sources.filesystem import join_path, resolve

# The default vocabulary file, and the pre-tokenization regex that splits text into separately encoded pieces.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A task clears its piece cache or token-pair cache when that cache's estimated size exceeds MEMORY_BYTES.
MEMORY_BYTES = 96 << 20
ENTRY_BYTES = 160


class Vocabulary(NamedTuple):
    """BPE vocabulary: each token's id (also its merge priority), and the merge pair of each multi-byte token."""

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]
    pattern: str


def load_vocabulary(
    location: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file of base64-encoded tokens and their ranks. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    filesystem, path = resolve(
        location or join_path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    with filesystem.open_input_stream(path) as stream:
        entries = [line.split() for line in stream.read().splitlines() if line]
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary by recovering the merges from the ranks.

    All 256 bytes must be tokens, and every other token must be a merge of two lower-ranked tokens.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, merge_index = min(
                (ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if min_rank > rank:
                raise ValueError(f"token {rank} is no merge of two earlier tokens")
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return Vocabulary(ranks, merges, pattern)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text``, without special tokens.

    Null or empty text produces no tokens. Runtime is linear in the text length, regardless of word length.
    All rows and columns are preserved, except that an existing ``token_ids`` column is overwritten.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def make_batch_fn():
        encoder = PrefixEncoder(Vocabulary(*broadcast_vocab.value))
        return lambda texts: pa.StructArray.from_arrays(
            [encoder.encode(texts.to_pylist())], ["token_ids"]
        )

    return with_struct_fields(
        documents,
        make_batch_udf(documents.sparkSession, make_batch_fn, "token_ids array<int>")(
            utf8_bytes()
        ),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null if the array is null or has a null or unknown id."""
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def make_batch_fn():
        token_lookup = _build_token_lookup(broadcast_ranks.value)
        return lambda ids: pa.StructArray.from_arrays(
            [_decode_ids(token_lookup, ids)], ["decoded"]
        )

    return with_struct_fields(
        encoded_df,
        make_batch_udf(encoded_df.sparkSession, make_batch_fn, "decoded binary")(
            col("token_ids")
        ),
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, so each task needs one Python worker instead of two."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def make_batch_fn():
        local_vocab = Vocabulary(*broadcast_vocab.value)
        encoder = PrefixEncoder(local_vocab)
        token_lookup = _build_token_lookup(local_vocab.ranks)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts.to_pylist())
            return pa.StructArray.from_arrays(
                [ids, _decode_ids(token_lookup, ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    round_trip_udf = make_batch_udf(
        documents.sparkSession, make_batch_fn, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(documents, round_trip_udf(utf8_bytes()))


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )


def _decode_ids(token_lookup: pa.Array, ids: pa.ListArray) -> pa.Array:
    in_range = pc.and_(
        pc.greater_equal(ids.values, 0), pc.less(ids.values, len(token_lookup))
    )
    token_bytes = pa.ListArray.from_arrays(
        ids.offsets, token_lookup.take(pc.if_else(in_range, ids.values, None))
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)


class PrefixEncoder:
    """Incremental BPE encoder that uses a DP table of the last token of each byte prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._halves = vocabulary.halves
        self._tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._split = regex.compile(vocabulary.pattern).findall
        self._pairs = {}
        self._pieces = {}
        self._piece_bytes = 0

    def extend(self, table: list[int], data: bytes) -> None:
        """Extend a prefix's DP table in place to cover all of ``data``. Entry ``i`` is the token ending at byte ``i``."""
        get_rank = self._ranks.get
        pair_cache = self._pairs
        for stop in range(len(table) + 1, len(data) + 1):
            start = stop
            while start := start - 1:
                if (token := get_rank(data[start:stop])) is not None:
                    pair_key = table[start - 1] << 32 | token
                    if (is_valid := pair_cache.get(pair_key)) is None:
                        is_valid = pair_cache[pair_key] = self._may_follow(
                            table[start - 1], token
                        )
                    if is_valid:
                        break
            else:
                token = self._ranks[data[:stop]]
            table.append(token)

    def edit(self, table: list[int], old: bytes, new: bytes) -> None:
        """Update the DP table in place from ``old`` to ``new``, reusing the entries for their common prefix."""
        common_prefix_length = 0
        for old_byte, new_byte in zip(old, new):
            if old_byte != new_byte:
                break
            common_prefix_length += 1
        del table[common_prefix_length:]
        self.extend(table, new)

    def ids(self, table: Sequence[int]) -> list[int]:
        """Return the token ids by backtracking from the end of the DP table."""
        ids, stop = [], len(table)
        while stop:
            ids.append(token := table[stop - 1])
            stop -= len(self._tokens[token])
        return ids[::-1]

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text. Uncached pieces are encoded in sorted order to reuse common prefixes."""
        self._forget_if_full()
        pieces_per_text = [self._split(text.decode(errors="replace")) for text in texts]
        table, previous_data = [], b""
        for piece in sorted(
            set(chain.from_iterable(pieces_per_text)).difference(self._pieces)
        ):
            data = piece.encode()
            self.edit(table, previous_data, data)
            self._pieces[piece], previous_data = (
                array("i", self.ids(table)).tobytes(),
                data,
            )
            self._piece_bytes += ENTRY_BYTES + 3 * len(data)
        id_buffers = [
            b"".join(map(self._pieces.__getitem__, pieces))
            for pieces in pieces_per_text
        ]
        offsets = pa.array(
            accumulate((len(buffer) // 4 for buffer in id_buffers), initial=0),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(id_buffers), np.int32)
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Check whether two tokens' concatenated bytes encode back to the same pair, with no merge across the boundary.

        Merges adjacent to the boundary are undone in reverse order. At each step, the two tokens at the
        boundary must not have a merge that takes priority over the one just undone.
        """
        rank_limit = math.inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= rank_limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _forget_if_full(self) -> None:
        if self._piece_bytes > MEMORY_BYTES:
            self._pieces, self._piece_bytes = {}, 0
        if len(self._pairs) * ENTRY_BYTES > MEMORY_BYTES:
            self._pairs = {}
