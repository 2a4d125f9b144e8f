"""Exact substring deduplication across a corpus, using suffix ranking by prefix doubling.

Two suffixes share their first 2h bytes if and only if they have the same pair of h-byte ranks: their own and
that of the suffix h bytes later. Spark sorts (rank pair, position) records at increasing offsets, and each
group of equal pairs takes its minimum position as its new rank. Unique suffixes are pruned after each round.
Doubling stops at the minimum match length, where each group holds exactly the occurrences of one substring.

A minimizer prefilter keeps most suffixes out of the sort. Equal substrings have the same minimizer (their
lowest-hashed k-gram, stored as ``anchor``), so a substring whose minimizer is selected nowhere else is unique.
The prefilter can produce false positives but no false negatives, and ranking compares bytes, never hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2, struct, unhex

from samplelake.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    change_mask,
    merge_intervals,
    mix64,
    sliding_uint64_view,
    ragged_indices,
)
from samplelake.llm.corpus import (
    document_key,
    merge_spans,
    spans_or_empty,
    with_running_total,
    stage,
    utf8_bytes,
    join_results,
    remove_spans,
)
from samplelake.llm.matching import (
    Matches,
    Records,
    match_records,
    pack_columns,
    unpack_columns,
)
from samplelake.operators.joins import join_null_safe

# Block sizes per Python call: bytes of text to prefilter, and suffixes to rank.
PREFILTER_BLOCK_BYTES = 8 << 20
RANK_BLOCK_BYTES = 1 << 20

# Long texts are hashed, and long passages ranked, in overlapping slices with this many start positions each.
SLICE_SIZE = 1 << 15

# Maximum prefix length that is compared directly to compute the initial ranks.
SEED_BYTES = 32

UNIQUE_RANK = -1

PASSAGES_SCHEMA = "anchor long, id long, twin long, start long, text binary"
RANKED_SCHEMA = "block long, passages binary, ranks binary"
REPEATS_SCHEMA = "id long, twin long, start long, stop long"


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``removed_spans``, the maximal runs of duplicated UTF-8 bytes, and ``kept_bytes``, the remaining bytes.

    A byte is removed if it is in a substring of length ``min_bytes`` that also starts earlier, in the same
    document or a previous one. Matches may overlap, never cross documents and are computed on the original input.
    A span boundary can fall inside a multi-byte character, so the result is binary.

    Every row is returned. Nothing is removed from null or short texts, and long texts are never truncated.
    Duplicate rows count as one document, null ids sort last, and texts that share an id are ordered by hash.
    Other columns are preserved unless an output column overwrites them.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = documents.select(
        document_key().alias("key"), utf8_bytes().alias("text")
    ).filter(F.length("text") >= min_bytes)
    digests = stage(
        texts.select(
            "key",
            unhex(sha2("text", 256)).alias("digest"),
            F.length("text").alias("stop"),
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("key.id").alias("first"), F.max("stop").alias("size")
    )
    exact_duplicates = join_null_safe(digests, originals, ["digest"]).filter(
        "key.id > first"
    )

    distinct_texts = texts.groupBy("text").agg(
        F.min("key.id").alias("id"), F.min("key.twin").alias("twin")
    )
    passages = _find_candidate_passages(
        distinct_texts, originals.agg(F.sum("size")).first()[0] or 0, min_bytes
    )
    repeated_spans = _find_repeated_spans(passages, min_bytes).selectExpr(
        "struct(id, twin) AS key", "start", "stop"
    )
    spans = merge_spans(
        repeated_spans.unionByName(
            exact_duplicates.selectExpr("key", "0 AS start", "stop").distinct()
        )
    )

    def build_result(matched: Column) -> Column:
        removed = spans_or_empty(matched["spans"])
        return struct(
            removed.alias("removed_spans"),
            remove_spans(utf8_bytes(), removed).alias("kept_bytes"),
        )

    return join_results(documents, document_key(), spans, build_result)


def doubling_lengths(min_bytes: int) -> list[int]:
    """Return the prefix length to rank in each round. Each is at most twice the previous length."""
    lengths = [(min_bytes + 1) // 2, min_bytes]
    while lengths[0] > SEED_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _find_candidate_passages(
    texts: DataFrame, total_bytes: int, min_bytes: int
) -> DataFrame:
    """Return candidate passages that cover every occurrence of every repeated substring."""
    num_blocks = total_bytes // PREFILTER_BLOCK_BYTES + 1
    rows = texts.withColumn("block", pmod("twin", lit(num_blocks)))
    build_records = partial(_build_minimizer_records, min_bytes)
    extract_passages = partial(_extract_passages, min_bytes)
    return match_records(
        rows, num_blocks, build_records, extract_passages, PASSAGES_SCHEMA
    )


def _compute_minimizers(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each position and the minimum hash in each window of ``min_bytes`` bytes.

    The k-gram length is the largest power of two up to two thirds of the window, and at least eight.
    """
    hashes = mix64(sliding_uint64_view(data).copy())
    kgram_bytes = 8
    while 3 * kgram_bytes <= min_bytes:
        hashes = (
            hashes[:-kgram_bytes] * (GOLDEN_RATIO_64 + np.uint64(kgram_bytes))
            + hashes[kgram_bytes:]
        )
        kgram_bytes *= 2
    minimizers = hashes
    kgrams_per_window = min_bytes - kgram_bytes + 1
    kgrams_covered = 1
    while step := min(kgrams_covered, kgrams_per_window - kgrams_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        kgrams_covered += step
    return hashes, minimizers


def _build_minimizer_records(min_bytes: int, rows: pa.Table) -> Records:
    """Build one record for each run of consecutive windows in a text that share a minimizer."""
    rows = rows.sort_by([("id", "ascending"), ("twin", "ascending")])
    texts = rows["text"].to_pylist()
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    slice_results = []
    for offset in range(0, len(data) - min_bytes + 1, SLICE_SIZE):
        lookback = min(offset, 1)
        hashes, window_mins = _compute_minimizers(
            data[offset - lookback : offset + SLICE_SIZE + min_bytes - 1], min_bytes
        )
        run_starts = change_mask(window_mins)[lookback:]
        run_starts[
            text_offsets[
                slice(
                    *np.searchsorted(text_offsets, [offset, offset + len(run_starts)])
                )
            ]
            - offset
        ] = True
        run_starts = np.flatnonzero(run_starts)
        # If the k-gram that just left the window equals the window's minimizer, it occurs twice within one run.
        repeat_positions = (
            np.flatnonzero(hashes[: len(window_mins) - 1] == window_mins[1:])
            + 1
            - lookback
        )
        slice_results.append(
            (
                run_starts + offset,
                window_mins[lookback:][run_starts],
                repeat_positions + offset,
            )
        )
    starts, minimizers, repeat_positions = map(np.concatenate, zip(*slice_results))
    has_repeat = np.zeros(len(starts), bool)
    has_repeat[np.searchsorted(starts, repeat_positions, "right") - 1] = True
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), text_offsets[text_idx + 1] - min_bytes + 1
    )
    minimizers, has_repeat, *runs = (
        column[starts < stops]
        for column in (minimizers, has_repeat, text_idx, starts, stops)
    )
    return Records(
        [minimizers], context=(rows, data, text_offsets, *runs), repeated=has_repeat
    )


def _extract_passages(min_bytes: int, records: Records, matches: Matches) -> list:
    rows, data, text_offsets, *runs = records.context
    minimizers, text_idx, starts, stops = (
        column[matches.repeated] for column in (*records.keys, *runs)
    )
    first_idx, ends = merge_intervals(
        starts + text_idx, stops + text_idx + min_bytes - 1
    )
    min_hashes, text_idx, starts = (
        np.minimum.reduceat(minimizers, first_idx).view(np.int64),
        text_idx[first_idx],
        starts[first_idx],
    )
    ends -= text_idx
    passage_idx, slice_idx = ragged_indices(
        (ends - starts - min_bytes) // SLICE_SIZE + 1
    )
    text_idx, starts = (
        text_idx[passage_idx],
        starts[passage_idx] + slice_idx * SLICE_SIZE,
    )
    ends = np.minimum(ends[passage_idx], starts + SLICE_SIZE + min_bytes - 1)
    slices = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return [
        min_hashes[passage_idx],
        rows["id"].take(text_idx),
        rows["twin"].take(text_idx),
        starts - text_offsets[text_idx],
        slices,
    ]


def _find_repeated_spans(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Rank passage suffixes by their first ``min_bytes`` bytes and return the spans of all but first occurrences."""
    num_blocks = (
        passages.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // RANK_BLOCK_BYTES + 1
    # Passages with the same lowest minimizer tend to be similar, so co-locating them reduces the data in each shuffle.
    blocks = with_running_total(
        passages, ["anchor", "id", "twin", "start"], F.length("text")
    )
    blocks = blocks.selectExpr(
        f"before div {RANK_BLOCK_BYTES} AS block", "id", "twin", "start", "text"
    )

    *lengths, _ = doubling_lengths(min_bytes)
    ranked = match_records(
        blocks,
        num_blocks,
        partial(_build_prefix_records, lengths[0]),
        _update_ranks,
        RANKED_SCHEMA,
    )
    for current_length, next_length in zip(lengths, lengths[1:]):
        build_pairs = partial(
            _build_rank_pair_records, next_length - current_length, next_length
        )
        ranked = match_records(
            ranked,
            num_blocks,
            build_pairs,
            _update_ranks,
            RANKED_SCHEMA,
            keys_in_runs=True,
        )
    build_pairs = partial(
        _build_final_rank_pair_records, min_bytes - lengths[-1], min_bytes
    )
    return match_records(
        ranked,
        num_blocks,
        build_pairs,
        partial(_extract_duplicate_spans, min_bytes),
        REPEATS_SCHEMA,
        keys_in_runs=True,
    )


def _has_remaining_bytes(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions in concatenated passages with at least ``length`` bytes left in their passage."""
    ends = np.cumsum(sizes)
    return np.repeat(ends - length, sizes) >= np.arange(ends[-1])


def _build_prefix_records(length: int, rows: pa.Table) -> Records:
    """Build a record for each suffix in a block, keyed by its first ``length`` raw bytes."""
    rows = rows.sort_by([(name, "ascending") for name in ("id", "twin", "start")])
    block = rows["block"][0].as_py()
    texts = rows["text"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    windows = sliding_uint64_view(b"".join([*texts, bytes(8)])).copy()
    active_idx = np.flatnonzero(_has_remaining_bytes(sizes, length))
    keys = [
        windows[offset:][active_idx] & LOW_BYTE_MASKS[min(8, length - offset)]
        for offset in range(0, length, 8)
    ]
    passages = [*(rows[name].to_numpy() for name in ("id", "twin", "start")), sizes]
    return Records(keys, [active_idx + (block << 32)], (block, passages, active_idx))


def _build_rank_pair_records(offset: int, length: int, rows: pa.Table) -> Records:
    """Build a record for each suffix that may still repeat, keyed by its rank and the rank ``offset`` bytes later."""
    [row] = rows.to_pylist()
    passages, [ranks] = unpack_columns(row["passages"]), unpack_columns(row["ranks"])
    is_repeated = ranks != UNIQUE_RANK
    active_idx = np.flatnonzero(
        is_repeated[:-offset]
        & is_repeated[offset:]
        & _has_remaining_bytes(passages[-1], length)[:-offset]
    )
    return Records(
        [ranks[active_idx], ranks[offset:][active_idx]],
        [active_idx + (row["block"] << 32)],
        (row["block"], passages, active_idx),
    )


def _update_ranks(records: Records, matches: Matches) -> list:
    block, passages, active_idx = records.context
    ranks = np.full(passages[-1].sum(), UNIQUE_RANK)
    ranks[active_idx] = np.where(matches.repeated, matches.least[0], UNIQUE_RANK)
    return [[block], [pack_columns(passages)], [pack_columns([ranks])]]


def _build_final_rank_pair_records(offset: int, length: int, rows: pa.Table) -> Records:
    """Build the final round's rank pairs, with each suffix's document key and start as the values to minimize."""
    records = _build_rank_pair_records(offset, length, rows)
    _, (ids, text_hashes, starts, sizes), active_idx = records.context
    passage_idx, local_offsets = (
        column[active_idx] for column in ragged_indices(sizes)
    )
    return Records(
        records.keys,
        [
            ids[passage_idx],
            text_hashes[passage_idx],
            starts[passage_idx] + local_offsets,
        ],
        active_idx + passage_idx,
    )


def _extract_duplicate_spans(
    min_bytes: int, records: Records, matches: Matches
) -> list:
    duplicate_idx = np.flatnonzero(
        np.any(
            [value != minimum for value, minimum in zip(records.values, matches.least)],
            axis=0,
        )
    )
    positions = records.context[duplicate_idx]
    first_idx, ends = merge_intervals(positions, positions + min_bytes)
    ids, text_hashes, starts = (
        column[duplicate_idx[first_idx]] for column in records.values
    )
    return [ids, text_hashes, starts, starts + ends - positions[first_idx]]
