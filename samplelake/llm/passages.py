"""Remove near-duplicate passages, using MinHash compact windows to generate candidates.

A token is a word shingle, and a subsequence is the tokens of ``min_words`` consecutive words. In the
Cartesian tree of a text's token hashes, a node is the min-hash of every subsequence that contains it and
lies within its subtree. One compact window per sufficiently wide node therefore represents all those
subsequences (Peng, Wang and Deng, 2023). Intersecting the windows of all hash functions gives runs of
subsequences that share a full signature.

Every window and signature is linked to its earliest occurrence in the corpus, which needs only one link per
occurrence no matter how many documents share a passage. An interval join keeps the links on which enough hash
functions agree, and the surrounding subsequences are verified by exact Jaccard similarity.

Two later occurrences of a signature may equal each other but differ from the earliest. Unmatched subsequences
with a previously seen signature are therefore also deduplicated against each other by digest.

The earliest occurrence may also be only a fragment or a dissimilar variant. Any subsequence that is still
unmatched although enough of its min-hashes occurred earlier is compared with the other occurrences until it is
removed or none remain. A matching source can lack only a few of the subsequence's tokens, so it must appear in
the postings of the rarest ones (prefix filtering). If only the edge of a subsequence remains, only the postings
of that edge can extend the removed span, so the others are skipped.

All texts are shuffled to compute their windows. Later steps use a hash prefilter to skip texts they do not need.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from samplelake.llm.arrays import (
    TokenizedTexts,
    change_mask,
    hashed,
    merge_intervals,
    ragged_indices,
)
from samplelake.llm.corpus import (
    SPANS_TYPE,
    make_batch_udf,
    document_key,
    map_batches,
    merge_spans,
    spans_or_empty,
    stage,
    utf8_bytes,
    make_scalar_udf,
    join_results,
    remove_spans,
)
from samplelake.llm.matching import (
    Matches,
    Records,
    first_occurrence_indices,
    match_records,
    releasing,
)
from samplelake.llm.sieve import HashPrefilter
from samplelake.operators.joins import join_null_safe, tiled_join
from samplelake.workspace import materialize_outputs, materialize_step, task_count

# Target bytes of text per Python call when computing windows.
BLOCK_BYTES = 4 << 20

# Each call processes whole texts in slices of about this many bytes, so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Number of subsequence start positions in each source excerpt fetched for verification.
EXCERPT_SIZE = 128

# Each pass over a token's postings raises the limit by this factor, so common passages resolve on the first few.
GROWTH_FACTOR = 16

# Approximate number of a token's postings that one Python call compares with a document.
POSTINGS_PER_CALL = 256

# Target tokens per shard for counts and lookups. Each row bundles all of a batch's entries for one shard.
SHARD_TOKENS = 1 << 19
BUNDLES_SCHEMA = "shard long, bundle binary"

# An odd multiplier permutes positions so that tied hashes split a subtree evenly; its inverse recovers them.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)
LOW_32_BITS_MASK = 2**32 - 1

CANDIDATES_SCHEMA = "id long, twin long, source_id long, source_twin long, excerpt long, shift long, first long, last long"
ALIGNMENT_COLUMNS = ("origin", "shift", "first", "last")
RUNS_TYPE = "array<struct<word: long, tokens: binary>>"
REMAINING_RUNS_TYPE = (
    "array<struct<word: long, tokens: binary, cut_from: long, cut_until: long>>"
)
UNRESOLVED_TYPE = "array<struct<digest: binary, word: long, start: long, stop: long>>"
PROBES_SCHEMA = "probes array<struct<token: long, place: long, uses: long>>"

# Until all spans are merged, each endpoint packs the word index in its high 32 bits and the byte offset in its low 32.
VERIFICATION_SCHEMA = f"spans {SPANS_TYPE}, unsettled {UNRESOLVED_TYPE}, standing {REMAINING_RUNS_TYPE}, held {RUNS_TYPE}"

# Sentinel ``excerpt`` values that mark a run of a document's own subsequences: the full signature occurred earlier
# (SUSPECT), enough min-hashes occurred earlier (LINKED), or enough min-hashes occur anywhere else (HELD).
SUSPECT, LINKED, HELD = -1, -2, -3
CANDIDATE_MARKERS = {"suspects": SUSPECT, "linked": LINKED, "held": HELD}


@dataclass(frozen=True)
class PassageDedupConfig:
    """Near-duplicate thresholds and the MinHash settings used to select candidate pairs for verification."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_shared_hashes: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_shared_hashes <= self.hashes < 63
        ):
            raise ValueError(
                "a shingle must fit into a passage, and the shared hashes into at most 62 hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def tokens(self) -> int:
        """The number of tokens in a subsequence."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    documents: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove near-duplicate passages from ``text`` and add ``removed_spans``, as UTF-8 byte offsets into the input.

    A subsequence is a duplicate if its shingles have a Jaccard similarity of at least ``rule.similarity`` with a
    subsequence in an earlier document, or with an earlier, non-overlapping one in the same document. A removed
    span runs from the first to the last shared word, includes trailing whitespace, and has at least
    ``rule.min_words`` words. The earliest occurrence is kept. Words are split on ASCII whitespace and compared
    with A-Z lowercased.

    Every removal is verified. An isolated subsequence exactly at the threshold is missed about one time in
    sixty, and longer or more similar duplicates far less often. Earlier documents with a fragment or variant of
    a passage do not mask its source. Duplicates are detected in the input only, not in text joined by a removal.

    Every row is returned. Null and short texts are unchanged, and long texts are never truncated. Duplicate
    rows count as one document, null ids sort last, and texts that share an id are ordered by hash. Other
    columns are preserved, except that an existing ``removed_spans`` is replaced.
    """
    row_count, id_count, size = documents.agg(
        count("*"), count_distinct("doc_id"), F.sum(length(utf8_bytes()))
    ).first()
    # If ids are unique, the windows do not need to carry the text hash as a tiebreaker.
    key = (
        document_key().withField("twin", lit(0).cast("long"))
        if row_count == id_count
        else document_key()
    )
    texts = documents.select(key.alias("key"), utf8_bytes().alias("text")).filter(
        length("text") >= rule.min_words
    )
    texts = texts if row_count == id_count else texts.distinct()

    def find_duplicate_spans() -> DataFrame:
        first_pass = partial(_match_earliest_sources, texts, size or 0, rule)
        spans, remaining_runs, held_runs = materialize_outputs(
            documents.sparkSession, first_pass
        )
        return _filter_long_spans(
            _match_other_sources(spans, remaining_runs, held_runs, texts, rule), rule
        )

    def build_result(match: Column) -> Column:
        return struct(spans_or_empty(match["spans"]).alias("removed_spans"))

    duplicate_spans = materialize_step(documents.sparkSession, find_duplicate_spans)
    maybe_affected, unaffected = HashPrefilter(
        duplicate_spans.select(xxhash64("key"))
    ).split(documents, xxhash64(key))
    unaffected = unaffected.withColumn("removed_spans", array().cast(SPANS_TYPE))
    annotated = join_results(maybe_affected, key, duplicate_spans, build_result).union(
        unaffected
    )
    deduplicated_text = remove_spans(utf8_bytes(), col("removed_spans")).cast("string")
    return annotated.withColumn(
        "text",
        when(F.size("removed_spans") > 0, deduplicated_text).otherwise(col("text")),
    )


def compact_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    width: int,
    offset: int = 0,
) -> np.ndarray:
    """Return the Cartesian tree nodes ``(left, centre, right)`` at least ``width`` wide for the given ranges of ``hashes``.

    ``centre`` is the position of the minimum hash in ``[left, right)``. All trees are built together, one level
    at a time. Ties are broken by position, counted from ``offset``.
    """
    priorities = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    positions = np.arange(offset, offset + len(priorities), dtype=np.uint32)
    np.multiply(positions, np.uint32(HASH_MULTIPLIER), out=priorities.view("<u4")[::2])
    ranges = np.column_stack([starts, stops])
    nodes = [np.empty((0, 4), np.int64)]
    while len(ranges := ranges.compress(ranges[:, 1] - ranges[:, 0] >= width, 0)):
        minima = np.minimum.reduceat(priorities[: ranges[-1, 1] + 1], ranges.ravel())[
            ::2
        ]
        child_ranges = ranges.repeat(2).reshape(-1, 4)
        child_ranges[:, 1] = minima.astype(np.uint32) * np.uint32(
            HASH_MULTIPLIER_INVERSE
        ) - np.uint32(offset)
        child_ranges[:, 2] = child_ranges[:, 1] + 1
        nodes.append(child_ranges)
        ranges = child_ranges.reshape(-1, 2)
    nodes = np.concatenate(nodes)
    return nodes.take(np.argsort(nodes[:, 1]), 0).T[[0, 1, 3]]


def _match_earliest_sources(
    texts: DataFrame, size: int, rule: PassageDedupConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the spans matched by earliest occurrence or digest, the remaining runs, and the distinct ``HELD`` runs."""
    results = _verify_candidates(
        partial(_generate_candidates, texts, size, rule), texts, rule
    )
    exact_duplicates = _find_exact_duplicates(
        results.select("key", inline("unsettled")), rule
    )
    spans = merge_spans(
        results.select("key", inline("spans")).unionByName(exact_duplicates)
    )
    held_runs = (
        results.select("key", inline("held"))
        .groupBy("tokens")
        .agg(F.min(struct("key", "word")).alias("first"))
    )
    return (
        spans,
        results.select("key", inline("standing")),
        held_runs.select("first.*", "tokens"),
    )


def _generate_candidates(
    texts: DataFrame, size: int, rule: PassageDedupConfig
) -> DataFrame:
    num_blocks = size // BLOCK_BYTES + 1
    rows = texts.select(
        pmod(xxhash64("key"), lit(num_blocks)).alias("block"), "key.*", "text"
    )
    return match_records(
        rows,
        num_blocks,
        partial(_build_window_records, rule),
        partial(_propose_candidates, rule),
        CANDIDATES_SCHEMA,
    )


def _build_window_records(rule: PassageDedupConfig, rows: pa.Table) -> Records:
    """Build one record per window and per signature, with its hash and the range of subsequences it covers."""
    rows = rows.sort_by([("id", "ascending"), ("twin", "ascending")])
    slice_starts = np.flatnonzero(
        change_mask(np.cumsum(pc.binary_length(rows["text"]).to_numpy()) // SLICE_BYTES)
    )
    slices, word_offset = [], 0
    for start, stop in pairwise([*slice_starts, len(rows)]):
        words = TokenizedTexts(rows["text"][start:stop].to_pylist())
        slices.append(_build_window_columns(rule, rows[start:stop], words, word_offset))
        word_offset += len(words.hashes)
    key, *values, hash_masks, first = map(np.concatenate, zip(*slices))
    return Records([key], values, (hash_masks, first))


def _build_window_columns(
    rule: PassageDedupConfig, rows: pa.Table, words: TokenizedTexts, word_offset: int
) -> list[np.ndarray]:
    """Build the record columns for a slice of a block whose ``words`` start at ``word_offset``."""
    tokens = words.shingles(rule.shingle_words)
    ranges = (words.bounds[:-1], words.bounds[1:] - rule.shingle_words + 1)
    windows = []
    for hash_idx in range(rule.hashes):
        hashes = tokens * (hashed([np.array([hash_idx])]) | np.uint64(1))
        left, centre, right = compact_windows(hashes, *ranges, rule.tokens, word_offset)
        first = np.maximum(left, centre - rule.tokens + 1)
        last = np.minimum(centre, right - rule.tokens)
        # Merge adjacent windows with the same min-hash, as produced by a phrase repeated back to back.
        group_offset = np.cumsum(change_mask(hashes[centre]))
        heads, stop = merge_intervals(first + group_offset, last + group_offset + 1)
        centre = centre[heads]
        first = first[heads]
        last = stop - group_offset[heads] - 1
        windows.append(
            [
                hashes[centre].view(np.int64),
                np.full(len(heads), 1 << hash_idx),
                centre,
                first,
                last,
            ]
        )
    key, hash_masks, centre, first, last = map(
        np.concatenate, zip(*windows, _compute_signatures(tokens, windows))
    )
    text_idx = np.arange(len(rows)).repeat(np.diff(words.bounds))[centre]
    doc_key = [rows["id"].to_numpy()[text_idx], rows["twin"].to_numpy()[text_idx]]
    return [
        key,
        *doc_key,
        centre - words.bounds[text_idx],
        centre - first,
        last - first,
        hash_masks,
        word_offset + first,
    ]


def _compute_signatures(
    tokens: np.ndarray, windows: list[list[np.ndarray]]
) -> list[np.ndarray]:
    """Intersect the windows of all hash functions into runs of subsequences that share every min-hash."""
    keys, _, centres, firsts, lasts = zip(*windows)
    first, last = (
        edges[change_mask(edges)]
        for edges in (np.sort(np.concatenate(side)) for side in (firsts, lasts))
    )
    run_by_start = np.empty(len(tokens), np.int64)
    run_by_start[first] = np.arange(len(first))
    covering_windows = [
        np.bincount(run_by_start[starts], minlength=len(first)).cumsum() - 1
        for starts in firsts
    ]
    signature = hashed(
        key[window_idx] for key, window_idx in zip(keys, covering_windows)
    ).view(np.int64)
    # Align runs on the first hash function's token, using its first occurrence if it repeats within the window.
    window_idx, offset = ragged_indices(centres[0] - firsts[0] + 1)
    positions = firsts[0][window_idx] + offset
    match_idx = np.flatnonzero(tokens[positions] == tokens[centres[0]][window_idx])
    centre = positions[match_idx[change_mask(window_idx[match_idx])]]
    return [
        signature,
        np.full(len(first), 2 ** len(windows) - 1),
        centre[covering_windows[0]],
        first,
        last,
    ]


def _propose_candidates(
    rule: PassageDedupConfig, records: Records, matches: Matches
) -> np.ndarray:
    """Return ranges of source subsequences to compare with a document's at an offset of ``shift`` words, plus marked runs."""
    target = np.stack(records.values)
    source = np.stack(matches.least)
    hash_masks, positions = records.context
    links = np.flatnonzero(
        np.any(target[:2] != source[:2], axis=0)
        | (target[2] - source[2] >= rule.min_words)
    )
    linked_runs = _mark_covered_runs(rule, records, links, LINKED)
    held_runs = _mark_covered_runs(
        rule, records, np.flatnonzero(matches.repeated), HELD
    )
    links = links[np.argsort(positions[links], kind="stable")]
    target = target.take(links, 1)
    source = source.take(links, 1)
    hash_masks = hash_masks[links]
    positions = positions[links]
    first = source[2] - source[3]
    last = first + source[4]
    match_counts = _count_matching_hashes(
        hash_masks,
        first_occurrence_indices(source[:2]),
        positions,
        positions + target[4],
        first,
        last,
    )
    selected = np.flatnonzero(match_counts >= rule.min_shared_hashes)

    # Widen each range to include overlapping subsequences, then merge ranges with the same alignment.
    alignment = np.stack([*target[:2], *source[:2], target[2] - source[2]]).take(
        selected, 1
    )
    first = np.maximum(first[selected] - rule.tokens, 0)
    last = last[selected] + rule.tokens
    group_offset = first_occurrence_indices(alignment) << 32
    order = np.argsort(group_offset + first)
    heads, stops = merge_intervals(
        (group_offset + first)[order], (group_offset + last + 1)[order]
    )
    heads = order[heads]
    first = first[heads]
    last = stops - group_offset[heads] - 1

    run_idx, offset = ragged_indices(last // EXCERPT_SIZE - first // EXCERPT_SIZE + 1)
    excerpt = (first[run_idx] // EXCERPT_SIZE + offset) * EXCERPT_SIZE
    *pair_keys, shift = alignment.take(heads[run_idx], 1)
    ranges = [
        *pair_keys,
        excerpt,
        shift,
        np.maximum(first[run_idx], excerpt),
        np.minimum(last[run_idx], excerpt + EXCERPT_SIZE - 1),
    ]
    signature_idx = np.flatnonzero(hash_masks == 2**rule.hashes - 1)
    return np.hstack(
        [
            ranges,
            _merge_suspect_runs(
                target.take(signature_idx, 1), positions[signature_idx]
            ),
            linked_runs,
            held_runs,
        ]
    )


def _mark_covered_runs(
    rule: PassageDedupConfig, records: Records, selected: np.ndarray, marker: int
) -> list[np.ndarray]:
    """Return the runs of subsequences covered by enough ``selected`` windows, as candidates tagged with ``marker``."""
    hash_masks, positions = records.context
    selected = selected[np.bitwise_count(hash_masks[selected]) == 1]
    selected = selected[np.argsort(positions[selected], kind="stable")]
    starts = positions[selected]
    stops = np.sort(positions[selected] + records.values[4][selected] + 1)
    # With k = min_shared_hashes, at least k windows are open from sorted start i + k - 1 until sorted stop i.
    selected = selected[rule.min_shared_hashes - 1 :]
    starts = starts[rule.min_shared_hashes - 1 :]
    covered = np.flatnonzero(starts < stops[: len(starts)])
    heads, stops = merge_intervals(starts[covered], stops[covered])
    heads = selected[covered[heads]]
    *doc_key, centre, centre_offset, _ = (column[heads] for column in records.values)
    first = centre - centre_offset
    markers = np.full(len(heads), marker)
    return [
        *doc_key,
        *doc_key,
        markers,
        np.zeros_like(markers),
        first,
        first + stops - positions[heads] - 1,
    ]


def _merge_suspect_runs(
    signatures: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Merge signature runs into candidates tagged ``SUSPECT``. The input must be sorted by ``positions``."""
    heads, stops = merge_intervals(positions, positions + signatures[4] + 1)
    *doc_key, centre, centre_offset, _ = signatures.take(heads, 1)
    first = centre - centre_offset
    markers = np.full(len(heads), SUSPECT)
    return [
        *doc_key,
        *doc_key,
        markers,
        np.zeros_like(markers),
        first,
        first + stops - positions[heads] - 1,
    ]


def _count_matching_hashes(
    hash_masks, source, first, last, source_first, source_last
) -> np.ndarray:
    """For each link, count the hash functions with a link that overlaps it in both texts.

    Links must be sorted by ``first``. Each function's windows are disjoint, so this interval join yields few pairs per link.
    """
    left, offset = ragged_indices(
        np.searchsorted(first, last, "right") - np.arange(len(first)) - 1
    )
    right = left + offset + 1
    overlaps = np.maximum(source_first[left], source_first[right]) <= np.minimum(
        source_last[left], source_last[right]
    )
    is_match = overlaps & (source[left] == source[right])
    combined_masks = hash_masks.copy()
    np.bitwise_or.at(combined_masks, left[is_match], hash_masks[right[is_match]])
    np.bitwise_or.at(combined_masks, right[is_match], hash_masks[left[is_match]])
    return np.bitwise_count(combined_masks)


def _verify_candidates(
    build_candidates: Callable[[], DataFrame],
    texts: DataFrame,
    rule: PassageDedupConfig,
    num_parts: int = 1,
) -> DataFrame:
    """Return ``key`` and the ``VERIFICATION_SCHEMA`` fields for each of up to ``num_parts`` groups of a document's candidates."""
    verify_udf = make_scalar_udf(
        texts.sparkSession, partial(_verify_document, rule), VERIFICATION_SCHEMA
    )

    def run_verification() -> DataFrame:
        candidates = build_candidates()
        referenced_texts = _filter_referenced_texts(texts, candidates, candidates)
        # Keeping excerpt extraction and verification in one query lets them reuse a single shuffle of the texts.
        grouped_candidates = _with_excerpts(
            candidates, referenced_texts, rule, num_parts
        ).hint("merge")
        results = referenced_texts.join(grouped_candidates, "key").withColumn(
            "verdict", verify_udf(struct("text", "sources", *CANDIDATE_MARKERS))
        )
        return results.select("key", "verdict.*")

    return materialize_step(texts.sparkSession, run_verification)


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, rule: PassageDedupConfig, num_parts: int
) -> DataFrame:
    """Collect each document's marked runs and, as ``sources``, its candidates joined with their source excerpts.

    Each excerpt is extracted only once and trimmed to the subsequences that its candidates compare.
    """
    marked_runs = (
        collect_list(when(col("excerpt") == marker, array("first", "last")))
        for marker in CANDIDATE_MARKERS.values()
    )
    excerpt_ranges = (
        candidates.filter("excerpt >= 0")
        .groupBy(expr("struct(source_id AS id, source_twin AS twin) AS key"), "excerpt")
        .agg(array("excerpt", F.min("first"), F.max("last")).alias("extent"))
        .groupBy("key")
        .agg(collect_list("extent").alias("excerpts"))
    )

    def extract_excerpts(
        ids: list, text_hashes: list, sources: list, excerpts: list
    ) -> Iterator[list]:
        words = TokenizedTexts(sources)
        text_idx, _ = ragged_indices(np.array([len(extents) for extents in excerpts]))
        excerpt, origin, last = np.concatenate(excerpts).T
        first = words.bounds[text_idx] + origin
        stop = np.minimum(
            words.bounds[text_idx] + last + rule.min_words, words.bounds[text_idx + 1]
        )
        valid_idx = np.flatnonzero(stop - first >= rule.min_words)
        excerpt_texts = [
            words.data[words.starts[first[i]] : words.stops[stop[i] - 1]]
            for i in valid_idx
        ]
        yield [
            np.array(ids)[text_idx[valid_idx]],
            np.array(text_hashes)[text_idx[valid_idx]],
            excerpt[valid_idx],
            origin[valid_idx],
            excerpt_texts,
        ]

    sources = texts.join(excerpt_ranges, "key").select("key.*", "text", "excerpts")
    excerpts = map_batches(
        sources,
        extract_excerpts,
        "source_id long, source_twin long, excerpt long, origin long, words binary",
    )
    return (
        candidates.join(
            excerpts.hint("merge"), ["source_id", "source_twin", "excerpt"], "left"
        )
        .withColumn("key", struct("id", "twin"))
        .repartition("key")
        .groupBy(
            "key", expr(f"pmod(hash(source_id, source_twin), {num_parts}) AS part")
        )
        .agg(
            collect_list(
                when(col("words").isNotNull(), struct(*ALIGNMENT_COLUMNS, "words"))
            ).alias("sources"),
            *(runs.alias(name) for name, runs in zip(CANDIDATE_MARKERS, marked_runs)),
        )
    )


def _find_exact_duplicates(
    unresolved: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return ``(key, start, stop)`` for each unresolved subsequence that equals an earlier, non-overlapping one."""
    first_occurrences = unresolved.groupBy("digest").agg(
        F.min(struct("key", "word")).alias("first"), count("*").alias("uses")
    )
    duplicates = join_null_safe(
        unresolved, first_occurrences.filter("uses > 1"), ["digest"]
    )
    return duplicates.filter(
        f"key != first.key OR word >= first.word + {rule.min_words}"
    ).select("key", "start", "stop")


def _match_other_sources(
    spans: DataFrame,
    remaining_runs: DataFrame,
    held_runs: DataFrame,
    texts: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Extend ``spans`` with matches between the remaining subsequences and any earlier occurrence."""
    num_shards = (
        held_runs.agg(F.sum(length("tokens"))).first()[0] or 0
    ) // 8 // SHARD_TOKENS + 1
    remaining_runs = _with_known_tokens(remaining_runs, held_runs, num_shards, rule)

    tried, limit = 0, GROWTH_FACTOR
    while True:
        probe_udf = make_batch_udf(
            spans.sparkSession,
            partial(_make_probe_selector, rule, tried),
            PROBES_SCHEMA,
        )
        remaining_runs = remaining_runs.join(spans, "key", "left")
        remaining_runs = remaining_runs.withColumn(
            "probes", probe_udf(struct("word", "tokens", "known", "spans"))["probes"]
        )
        remaining_runs = stage(remaining_runs.filter("size(probes) > 0").drop("spans"))
        probes = remaining_runs.select("key.*", inline("probes"))
        max_frequency = probes.agg(F.max("uses")).first()[0]
        if max_frequency is None:
            return spans
        bucket = pmod(xxhash64("source_id", "source_twin", "word"), col("uses"))
        probe_tokens = stage(probes.select("token", "uses").distinct())
        # The probe set only shrinks, so later passes never need a posting or text that this pass filters out.
        if not tried:
            postings = _lookup_postings(probe_tokens, held_runs, num_shards)
        pending_postings = stage(
            join_null_safe(postings, probe_tokens, ["token"]).filter(bucket >= tried)
        )
        postings = pending_postings.drop("uses")
        current_postings = pending_postings.filter(bucket < limit).drop("uses", "word")
        if not tried:
            texts = stage(_filter_referenced_texts(texts, probes, postings))
        results = _verify_candidates(
            partial(_align_probes, probes, current_postings, rule),
            texts,
            rule,
            max(limit // POSTINGS_PER_CALL, 1),
        )
        spans = stage(
            merge_spans(
                spans.union(results.select("key", "spans")).select(
                    "key", inline("spans")
                )
            )
        )
        if max_frequency <= limit:
            return spans
        tried, limit = limit, limit * GROWTH_FACTOR


def _filter_referenced_texts(
    texts: DataFrame, documents: DataFrame, sources: DataFrame
) -> DataFrame:
    """Filter ``texts`` to those referenced by ``documents`` or ``sources``, allowing a few false positives."""
    keys = documents.select("id", "twin").union(
        sources.select("source_id", "source_twin")
    )
    return HashPrefilter(keys.select(xxhash64("id", "twin"))).split(
        texts, xxhash64("key.id", "key.twin")
    )[0]


def _with_known_tokens(
    runs: DataFrame, held_runs: DataFrame, num_shards: int, rule: PassageDedupConfig
) -> DataFrame:
    """Add ``known``: flattened ``(position, frequency, min_distinct)`` triples for tokens that may have occurred earlier.

    ``frequency`` is the token's count in ``held_runs``, and ``min_distinct`` is the lowest distinct token count of any
    subsequence in the runs that contain it. A run is kept only if one of its subsequences has enough known tokens to
    match a source, including at least one outside the run's first removed span.
    """

    def count_tokens(
        ids: list, text_hashes: list, word_positions: list, packed_tokens: list
    ) -> Iterator[list]:
        tokens, run_idx, offset = _flatten_run_tokens(packed_tokens)
        is_full_window = offset <= np.bincount(run_idx)[run_idx] - rule.tokens
        distinct_counts = np.where(
            is_full_window, _sliding_distinct_count(tokens, rule.tokens), rule.tokens
        )
        min_distinct = np.minimum.reduceat(distinct_counts, np.flatnonzero(offset == 0))
        posting = (
            np.array(ids)[run_idx],
            np.array(text_hashes)[run_idx],
            np.array(word_positions)[run_idx] + offset,
        )
        token_stats = _aggregate_by_token(
            np.column_stack(
                [tokens, np.ones_like(run_idx), min_distinct[run_idx], *posting]
            )
        )
        yield _pack_bundles(token_stats, token_stats[:, 0] % num_shards).columns

    def build_requests(shard_runs: pa.Table) -> pa.Table:
        tokens = np.sort(_unpack_bundles(shard_runs["tokens"].to_pylist(), 1)[:, 0])
        tokens = tokens[change_mask(tokens)]
        request_shard = shard_runs["shard"][0].as_py()
        return pa.table(
            _pack_bundles(
                np.column_stack([tokens, np.full_like(tokens, request_shard)]),
                tokens % num_shards,
            )
        )

    def lookup_token_stats(counts: pa.Table, requests: pa.Table) -> pa.Table:
        token_stats = _aggregate_by_token(
            _unpack_bundles(counts["bundle"].to_pylist(), 6)
        )
        tokens, request_shards = _unpack_bundles(requests["bundle"].to_pylist(), 2).T
        # Every remaining run lies within a HELD run, so all of its tokens have been counted.
        return pa.table(
            _pack_bundles(
                token_stats.take(np.searchsorted(token_stats[:, 0], tokens), 0),
                request_shards,
            )
        )

    def attach_known_tokens(shard_runs: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, run_idx, offset = _flatten_run_tokens(shard_runs["tokens"].to_pylist())
        token_stats = _aggregate_by_token(
            _unpack_bundles(responses["bundle"].to_pylist(), 6)
        )
        _, frequency, min_distinct, min_id, min_text_hash, min_position = (
            token_stats.take(np.searchsorted(token_stats[:, 0], tokens), 0).T
        )
        ids, text_hashes, word_positions, cut_from, cut_until = (
            shard_runs[name].to_numpy()[run_idx]
            for name in ("id", "twin", "word", "cut_from", "cut_until")
        )
        positions = word_positions + offset
        is_known = (min_id < ids) | (min_id == ids) & (
            (min_text_hash < text_hashes) | (min_position < positions)
        )
        # A token that is known at any position in a run also counts at its first position.
        maybe_known = is_known | (min_id == ids) & (frequency > 1)
        outside_span = maybe_known & (
            (positions < cut_from) | (positions + rule.shingle_words > cut_until)
        )
        run_starts = np.flatnonzero(offset == 0)
        stops = np.flatnonzero(offset >= rule.tokens - 1) + 1
        known_counts = np.add.reduceat(is_known, run_starts, dtype=np.int64)
        min_overlap = (
            rule.similarity
            * np.minimum.reduceat(
                np.where(is_known, min_distinct, rule.tokens), run_starts
            )
            - 1e-9
        )
        prefix_sums = np.pad(
            np.cumsum([maybe_known, outside_span], axis=1), ((0, 0), (1, 0))
        )
        shared_counts, outside_counts = (
            prefix_sums[:, stops] - prefix_sums[:, stops - rule.tokens]
        )
        candidate_stops = stops[
            (
                shared_counts
                >= 2 * min_overlap[run_idx[stops - 1]] / (1 + rule.similarity)
            )
            & (outside_counts > 0)
        ]
        keep_mask = (
            np.bincount(run_idx[candidate_stops - 1], minlength=len(run_starts)) > 0
        ) & (known_counts >= min_overlap)
        known_entries = np.column_stack([positions, frequency, min_distinct])[
            is_known & keep_mask[run_idx]
        ]
        known_lists = pa.ListArray.from_arrays(
            np.append(0, 3 * np.cumsum(known_counts[keep_mask])), known_entries.ravel()
        )
        return (
            shard_runs.select(["id", "twin", "word", "tokens"])
            .filter(keep_mask)
            .append_column("known", known_lists)
        )

    runs = runs.select(
        pmod(xxhash64("key", "word"), lit(num_shards)).alias("shard"),
        "key.*",
        *runs.columns[1:],
    )
    runs, counts = _repartition_by_shard(runs, num_shards), map_batches(
        held_runs.select("key.*", "word", "tokens"), count_tokens, BUNDLES_SCHEMA
    )
    requests = (
        runs.alias("asking")
        .groupBy("shard")
        .applyInArrow(releasing(build_requests), BUNDLES_SCHEMA)
    )
    counts, requests = (
        _repartition_by_shard(side, num_shards).groupBy("shard")
        for side in (counts, requests)
    )
    responses = _repartition_by_shard(
        counts.cogroup(requests).applyInArrow(
            releasing(lookup_token_stats), BUNDLES_SCHEMA
        ),
        num_shards,
    ).groupBy("shard")
    schema = "id long, twin long, word long, tokens binary, known array<long>"
    runs = (
        runs.alias("waiting")
        .groupBy("shard")
        .cogroup(responses)
        .applyInArrow(releasing(attach_known_tokens), schema)
    )
    return runs.selectExpr("struct(id, twin) AS key", "word", "tokens", "known")


def _lookup_postings(
    tokens: DataFrame, held_runs: DataFrame, num_shards: int
) -> DataFrame:
    """Return the postings of the distinct ``tokens`` in ``held_runs``, streaming each shard's bundles against its tokens."""
    shard_tokens, might_contain = (
        np.zeros(1, np.int64),
        HashPrefilter(tokens.select("token")).for_arrays(),
    )

    def build_postings(
        ids: list, text_hashes: list, word_positions: list, packed_tokens: list
    ) -> Iterator[list]:
        tokens, run_idx, offset = _flatten_run_tokens(packed_tokens)
        mask = might_contain(tokens)
        tokens = tokens[mask]
        run_idx = run_idx[mask]
        offset = offset[mask]
        ids, text_hashes, word_positions = np.array(
            [ids, text_hashes, word_positions]
        ).take(run_idx, 1)
        yield _pack_bundles(
            np.column_stack(
                [tokens, ids, text_hashes, word_positions + offset, word_positions]
            ),
            tokens % num_shards,
        ).columns

    def filter_postings(token_lists: list, bundles: list) -> Iterator[np.ndarray]:
        nonlocal shard_tokens
        hits = []
        for tokens, bundle in zip(token_lists, bundles):
            shard_tokens, entries = (
                np.array(tokens) if tokens else shard_tokens
            ), _unpack_bundles([bundle or b""], 5)
            hits.append(
                entries[
                    shard_tokens[
                        np.searchsorted(shard_tokens, entries[:, 0], "right") - 1
                    ]
                    == entries[:, 0]
                ]
            )
        yield np.concatenate(hits).T

    token_lists = tokens.groupBy(pmod("token", lit(num_shards)).alias("shard"))
    token_lists = token_lists.agg(sort_array(collect_list("token")).alias("wanted"))
    rows = map_batches(
        held_runs.select("key.*", "word", "tokens"), build_postings, BUNDLES_SCHEMA
    )
    rows = _repartition_by_shard(
        rows.unionByName(token_lists, allowMissingColumns=True), num_shards
    )
    rows = rows.sortWithinPartitions("shard", isnull("wanted")).select(
        "wanted", "bundle"
    )
    return map_batches(
        rows,
        filter_postings,
        "token long, source_id long, source_twin long, source_place long, word long",
    )


def _repartition_by_shard(rows: DataFrame, num_shards: int) -> DataFrame:
    return rows.repartition(
        max(task_count(rows.sparkSession), num_shards // 2), "shard"
    )


def _flatten_run_tokens(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all tokens in ``runs``, with each token's run index and offset within that run."""
    return _unpack_bundles(runs, 1)[:, 0], *ragged_indices(
        np.array([len(run) // 8 for run in runs])
    )


def _pack_bundles(entries: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize ``entries`` into one ``BUNDLES_SCHEMA`` row per shard, given each entry's shard id."""
    order = np.sort(shard_ids << 32 | np.arange(len(shard_ids))) & LOW_32_BITS_MASK
    shard_starts = np.flatnonzero(change_mask(shard_ids[order]))
    bundles = [
        bundle.tobytes()
        for bundle in np.split(entries.take(order, 0), shard_starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[shard_starts]],
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def _unpack_bundles(bundles: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(bundles), np.int64).reshape(-1, width)


def _aggregate_by_token(entries: np.ndarray) -> np.ndarray:
    """Group ``(token, frequency, ...)`` entries in token order, summing frequency and taking each other column's minimum."""
    entries = entries.take(np.argsort(entries[:, 0]), 0)
    is_first = change_mask(entries[:, 0])
    aggregated = entries[is_first]
    duplicates = entries[~is_first]
    group_idx = np.cumsum(is_first)[~is_first] - 1
    for column in range(1, entries.shape[1]):
        (np.add if column == 1 else np.minimum).at(
            aggregated[:, column], group_idx, duplicates[:, column]
        )
    return aggregated


def _make_probe_selector(
    rule: PassageDedupConfig, tried: int
) -> Callable[[pa.StructArray], list]:
    """Return a batched ``_select_probes``. Known tokens stay in NumPy arrays because each run has hundreds of values."""

    def select_batch_probes(runs: pa.StructArray) -> list:
        fields = {
            name: runs.field(name).to_pylist() for name in ("word", "tokens", "spans")
        }
        fields["known"] = [known.values.to_numpy() for known in runs.field("known")]
        return [
            _select_probes(rule, tried, dict(zip(fields, run)))
            for run in zip(*fields.values())
        ]

    return select_batch_probes


def _select_probes(rule: PassageDedupConfig, tried: int, run: dict) -> tuple[list]:
    """Select a run's probe tokens by prefix filtering, skipping those with at most ``tried`` postings.

    Any source that could cause a further removal contains at least one token of the prefix.
    """
    tokens, token_idx = np.unique(
        np.frombuffer(run["tokens"], np.int64), return_inverse=True
    )
    positions, known_frequency, known_min_distinct = (
        np.array(run["known"], np.int64).reshape(-1, 3).T
    )
    frequency = np.zeros(len(tokens), np.int64)
    min_distinct = np.full(len(tokens), rule.tokens)
    (
        frequency[token_idx[positions - run["word"]]],
        min_distinct[token_idx[positions - run["word"]]],
    ) = (known_frequency, known_min_distinct)

    # A subsequence is resolved once a removed span covers it from its first known token to its last.
    known_positions = run["word"] + np.flatnonzero(frequency[token_idx])
    starts = run["word"] + np.arange(len(token_idx) - rule.tokens + 1)
    first, stop = np.searchsorted(known_positions, [starts, starts + rule.tokens])
    nonempty = np.flatnonzero(first < stop)
    span_starts, span_ends = np.array(
        [
            [span[endpoint] >> 32 for span in run["spans"] or []]
            for endpoint in ("start", "stop")
        ],
        np.int64,
    )
    unresolved = nonempty[
        known_positions[stop[nonempty] - 1] + rule.shingle_words
        > _preceding_span_ends(span_starts, span_ends, known_positions[first[nonempty]])
    ]
    if not len(unresolved):
        return ([],)

    frequency_order = np.argsort(frequency, kind="stable")
    ranks_by_position = sliding_window_view(
        np.argsort(frequency_order)[token_idx], rule.tokens
    )[unresolved]
    sorted_ranks = np.sort(ranks_by_position)
    dense_rank = np.cumsum(np.diff(sorted_ranks, prepend=-1) > 0, axis=1)
    windows = frequency_order[sorted_ranks]
    target_size = dense_rank[:, -1:]
    min_source_size = min_distinct[windows].min(axis=1, keepdims=True)
    min_overlap = np.ceil(
        rule.similarity
        * np.maximum(
            target_size, (target_size + min_source_size) / (1 + rule.similarity)
        )
        - 1e-9
    )
    # A source that only shares tokens inside one removed span cannot extend it, so it must also share one outside.
    max_outside_rank = np.where(
        _outside_middle_cut(rule, span_starts, span_ends, starts[unresolved]),
        ranks_by_position,
        -1,
    ).max(axis=1)
    in_prefix = (dense_rank <= target_size - min_overlap + 1) & (
        sorted_ranks <= max_outside_rank[:, None]
    )
    is_probe = np.bincount(windows[in_prefix], minlength=len(tokens)).astype(bool) & (
        frequency > tried
    )
    unresolved_positions = np.flatnonzero(
        np.bincount((unresolved[:, None] + np.arange(rule.tokens)).ravel())
    )
    positions = unresolved_positions[is_probe[token_idx[unresolved_positions]]]
    probe_idx = token_idx[positions]
    return (
        list(
            zip(
                tokens[probe_idx].tolist(),
                (run["word"] + positions).tolist(),
                frequency[probe_idx].tolist(),
            )
        ),
    )


def _outside_middle_cut(
    rule: PassageDedupConfig,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Flag each subsequence's tokens that extend outside the span covering its middle word, or all if there is none."""
    middles = starts[:, None] + rule.min_words // 2
    positions = starts[:, None] + np.arange(rule.tokens)
    span_idx = np.searchsorted(span_starts, middles, "right")
    span_start = np.append(0, span_starts)[span_idx]
    span_end = np.append(0, span_ends)[span_idx]
    return (
        (span_end <= middles)
        | (positions < span_start)
        | (positions + rule.shingle_words > span_end)
    )


def _align_probes(
    probes: DataFrame, holders: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Build candidates that align the subsequences around each probe with those around every earlier posting of its token."""
    earlier_within_id = (
        f"source_twin < twin OR source_twin = twin AND shift >= {rule.min_words}"
    )
    excerpts_expr = f"sequence(first div {EXCERPT_SIZE} * {EXCERPT_SIZE}, source_place, {EXCERPT_SIZE})"
    return stage(
        tiled_join(
            probes,
            holders,
            "token",
            ("id, twin, place", "source_id, source_twin, source_place"),
        )
        .selectExpr(
            "*",
            "place - source_place AS shift",
            f"greatest(source_place - {rule.tokens - 1}, 0) AS first",
        )
        .filter(f"source_id < id OR source_id = id AND ({earlier_within_id})")
        .withColumn("excerpt", explode(expr(excerpts_expr)))
        .groupBy("id", "twin", "source_id", "source_twin", "excerpt", "shift")
        .agg(
            greatest(F.min("first"), "excerpt").alias("first"),
            least(F.max("source_place"), col("excerpt") + EXCERPT_SIZE - 1).alias(
                "last"
            ),
        )
    )


def _filter_long_spans(spans: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Keep the merged spans with at least ``rule.min_words`` words and convert them to byte offsets."""
    long_spans = f"filter(spans, span -> shiftright(span.stop, 32) - shiftright(span.start, 32) >= {rule.min_words})"
    byte_offsets = f"struct(span.start & {LOW_32_BITS_MASK} AS start, span.stop & {LOW_32_BITS_MASK} AS stop)"
    return spans.selectExpr(
        "key", f"transform({long_spans}, span -> {byte_offsets}) AS spans"
    )


def _verify_document(
    rule: PassageDedupConfig, document: dict
) -> tuple[list, list, list, list]:
    """Return a document's verified spans, uncovered ``SUSPECT`` subsequences and ``LINKED`` runs, and ``HELD`` runs."""
    text = document["text"]
    sources = document["sources"]
    words = TokenizedTexts([text, *(source["words"] for source in sources)])
    tokens = words.shingles(rule.shingle_words)
    alignments = np.array(
        [[source[name] for source in sources] for name in ALIGNMENT_COLUMNS], np.int64
    )
    span_starts, span_ends = (
        _find_shared_word_runs(rule, words, tokens, alignments)
        if sources
        else np.empty((2, 0), np.int64)
    )
    boundaries = np.append(
        words.starts[: words.bounds[1]] - words.origins[0], len(text)
    )
    boundaries |= np.arange(len(boundaries)) << 32

    def find_uncovered_starts(runs: list) -> np.ndarray:
        if not runs:
            return np.empty(0, np.int64)
        first, last = np.array(runs, np.int64).reshape(-1, 2).T
        run_idx, offset = ragged_indices(last - first + 1)
        starts = np.sort(first[run_idx] + offset)
        return starts[
            starts + rule.min_words
            > _preceding_span_ends(span_starts, span_ends, starts)
        ]

    def with_tokens(runs) -> list[tuple]:
        return [
            (first, tokens[first : last + rule.tokens].tobytes())
            for first, last in runs
        ]

    unresolved = []
    for start in find_uncovered_starts(document["suspects"]).tolist():
        end = start + rule.min_words
        unresolved.append(
            (
                xxhash.xxh3_128_digest(words.hashes[start:end]),
                start,
                int(boundaries[start]),
                int(boundaries[end]),
            )
        )
    linked_starts = find_uncovered_starts(document["linked"])
    heads, stops = merge_intervals(linked_starts, linked_starts + 1)
    runs = with_tokens(zip(linked_starts[heads].tolist(), (stops - 1).tolist()))
    word_spans = [*zip(span_starts.tolist(), span_ends.tolist()), (0, 0)]
    remaining_runs = [
        run + word_spans[span_idx]
        for run, span_idx in zip(
            runs, np.searchsorted(span_ends, linked_starts[heads], "right")
        )
    ]
    return (
        list(zip(boundaries[span_starts].tolist(), boundaries[span_ends].tolist())),
        unresolved,
        remaining_runs,
        with_tokens(document["held"]),
    )


def _preceding_span_ends(
    span_starts: np.ndarray, span_ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the end of the last span that starts at or before each word position, or 0 if there is none."""
    return np.append(0, span_ends)[np.searchsorted(span_starts, positions, "right")]


def _find_shared_word_runs(
    rule: PassageDedupConfig,
    words: TokenizedTexts,
    tokens: np.ndarray,
    alignments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the word runs that the first text in ``words`` shares with the excerpts after it."""
    origin, shift, first, last = alignments
    word_counts = np.diff(words.bounds)
    first = np.maximum(first, -shift)
    last = np.minimum(
        last,
        np.minimum(origin + word_counts[1:], word_counts[0] - shift) - rule.min_words,
    )

    candidate_idx, offset = ragged_indices(
        np.where(last >= first, last - first + rule.tokens, 0)
    )
    target_positions = (first + shift)[candidate_idx] + offset
    source_positions = (words.bounds[1:-1] + first - origin)[candidate_idx] + offset
    starts = np.flatnonzero(offset <= (last - first)[candidate_idx])
    similar_idx = _filter_by_jaccard(
        rule, tokens[target_positions], tokens[source_positions], starts
    )
    verified_starts = target_positions[similar_idx]
    if not len(verified_starts):
        return verified_starts, verified_starts

    source_positions = source_positions[
        np.bincount(candidate_idx[similar_idx], minlength=len(first))[candidate_idx] > 0
    ]
    source_tokens = np.sort(tokens[source_positions])
    target_tokens = tokens[: word_counts[0] - rule.shingle_words + 1]
    duplicate_starts = _extend_to_equal_neighbors(
        verified_starts, target_tokens, rule.tokens
    )
    shared_positions = np.flatnonzero(
        source_tokens[np.searchsorted(source_tokens, target_tokens, "right") - 1]
        == target_tokens
    )
    span_starts = shared_positions[np.searchsorted(shared_positions, duplicate_starts)]
    heads, span_ends = merge_intervals(
        span_starts,
        shared_positions[
            np.searchsorted(shared_positions, duplicate_starts + rule.tokens) - 1
        ]
        + rule.shingle_words,
    )
    return span_starts[heads], span_ends


def _filter_by_jaccard(
    rule: PassageDedupConfig, target: np.ndarray, source: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the ``starts`` at which the subsequences of two aligned token arrays meet the Jaccard threshold."""
    if np.array_equal(target, source):
        return starts
    union = _sliding_distinct_count(
        np.column_stack([target, source]).ravel(), 2 * rule.tokens
    )[2 * starts]
    intersection = (
        sum(
            _sliding_distinct_count(side, rule.tokens)[starts]
            for side in (target, source)
        )
        - union
    )
    return starts[intersection >= rule.similarity * union - 1e-9]


def _extend_to_equal_neighbors(
    starts: np.ndarray, tokens: np.ndarray, width: int
) -> np.ndarray:
    """Extend ``starts`` to adjacent subsequences with the same token set, as when a phrase repeats more than in its source."""
    num_windows = len(tokens) - width + 1
    if change_mask(np.sort(tokens)).all():
        return np.flatnonzero(np.bincount(starts))
    set_sizes = _sliding_distinct_count(tokens, width)[:num_windows]
    union_sizes = _sliding_distinct_count(tokens, width + 1)[: num_windows - 1]
    run_idx = np.cumsum(
        np.append(
            False, (union_sizes != set_sizes[:-1]) | (union_sizes != set_sizes[1:])
        )
    )
    return np.flatnonzero(np.bincount(run_idx[starts], minlength=num_windows)[run_idx])


def _sliding_distinct_count(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in the sliding window of size ``width`` that starts at each position."""
    # Sorting with the position packed into the low bits is much faster than argsort, and correct unless values differ only there.
    index_bits = len(values).bit_length()
    packed = np.sort(
        values >> index_bits << index_bits | np.arange(len(values), dtype=values.dtype)
    )
    order = packed.view(np.int64) & (1 << index_bits) - 1
    if np.any((sorted_values := values[order])[1:] < sorted_values[:-1]):
        order = np.argsort(values, kind="stable")
    # A value is counted in the windows that contain it and start after its previous occurrence.
    first_window = np.maximum(order - width + 1, 0)
    duplicate_idx = np.flatnonzero(~change_mask(values[order]))
    first_window[duplicate_idx] = np.maximum(
        first_window[duplicate_idx], order[duplicate_idx - 1] + 1
    )
    return np.cumsum(np.bincount(first_window, minlength=len(values))) - np.arange(
        len(values)
    )
