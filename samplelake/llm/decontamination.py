"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. A document span that contains ``k`` of
its ``n`` shingles must contain at least one of any ``n - k + 1``, so only that many are joined, choosing the
rarest in the corpus. The offset of a joined shingle gives a candidate position for the window. Length and
position filters prune the candidates, and the remaining ones are verified against the actual words.

The search never shuffles full documents. A fixed-size bitmap prefilters their shingles during the scan; a
larger benchmark lets more false positives through to the join, but this never changes the result.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from samplelake.llm.arrays import ALPHANUMERIC_TABLE, TokenizedTexts, ragged_indices
from samplelake.llm.corpus import (
    make_batch_udf,
    document_key,
    map_batches,
    merge_spans,
    spans_or_empty,
    stage,
    utf8_bytes,
)
from samplelake.operators.joins import join_null_safe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The bitmap filter has 2**SCREEN_BITS bits (8 MiB), regardless of benchmark size.
SCREEN_BITS = 26

PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, position: long, lead: long, context: binary>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Window and shingle sizes in words, and the fraction of a window's shingles that must match by position."""

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment must be above 0 and at most 1"
            )


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_spans, item_ids)`` for every row of ``documents``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``config.window_words`` consecutive words of
    an item, or the whole item if it is shorter. ``hit_spans`` are the merged ranges of document words that match
    a window, and ``item_ids`` are the sorted ids of the matched items, as strings. Words are runs of digits,
    ASCII letters and non-ASCII characters, with A-Z lowercased.

    A null text has no words, and long texts are never truncated. Duplicate rows and rows that share an id each
    get the result for their own text. Item ids are deduplicated, and a null item id becomes the empty string.
    An empty benchmark produces no hits. Other columns are ignored.
    """
    scanned_df, hits_df = _find_overlaps(documents, benchmark, config)
    item_ids = coalesce("item_ids", array().cast("array<string>")).alias("item_ids")
    hit_spans = spans_or_empty(col("spans")).alias("hit_spans")
    return scanned_df.join(hits_df, "key", "left").select(
        "doc_id", "n_words", hit_spans, item_ids
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, for which ``benchmark_overlap`` finds no hits."""
    _, hits_df = _find_overlaps(documents, benchmark, config)
    keyed_df = documents.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_df.join(hits_df.select("key"), "key", "left_anti").select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, key, n_words)`` for every row, and ``(key, spans, item_ids)`` for documents with hits."""
    windows_df = stage(_build_windows(benchmark, config))
    shingles_df = stage(_build_shingles(windows_df.select("window").distinct(), config))
    widths = [row.width for row in shingles_df.select("width").distinct().collect()]
    prefixes_df = stage(
        _select_prefix_shingles(
            shingles_df,
            _count_shingle_frequencies(
                documents, _broadcast_shingle_bitmap(shingles_df), widths
            ),
            config,
        )
    )
    scanned_df = stage(
        _scan_documents(
            documents, _broadcast_shingle_bitmap(prefixes_df), widths, config
        )
    )

    probes_df = scanned_df.select("key", "n_words", inline("probes"))
    candidate_words = F.slice(
        _extract_words(col("context").cast("string")),
        col("lead") - col("offset") + 1,
        col("length"),
    )
    matching_positions_sql = "filter(sequence(1, length - width + 1), at -> slice(found, at, width) = slice(words, at, width))"
    matches_df = stage(
        probes_df.join(prefixes_df, "shingle")
        .filter("position >= offset AND position - offset + length <= n_words")
        .select("*", explode(array(candidate_words)).alias("found"))
        .filter(f"size({matching_positions_sql}) >= needed")
        .selectExpr(
            "key",
            "window",
            "position - offset AS start",
            "position - offset + length AS stop",
        )
        .distinct()
    )
    matched_items_df = join_null_safe(
        matches_df.select("key", "window").distinct(), windows_df, ["window"]
    )
    matched_items_df = matched_items_df.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return scanned_df.drop("probes"), stage(
        merge_spans(matches_df).join(matched_items_df, "key")
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _build_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    lowercase_text = translate(
        col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    items_df = benchmark.select(
        expr("coalesce(string(item_id), '') AS item_id"),
        _extract_words(lowercase_text).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    windows = transform(
        starts,
        lambda start: array_join(F.slice("words", start, config.window_words), " "),
    )
    return (
        items_df.filter("size(words) > 0")
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _build_shingles(windows_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each window's shingles with their offsets. A window shorter than a shingle becomes a single shingle."""

    def shingle_batch(texts: list[bytes]) -> Iterator[list]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        lengths = np.diff(words.bounds)
        widths = np.minimum(lengths, config.shingle_words)
        for width in np.unique(widths):
            window_indices, offsets = ragged_indices(
                np.where(widths == width, lengths - width + 1, 0)
            )
            shingles = words.shingles(width)[
                words.bounds[window_indices] + offsets
            ].view(np.int64)
            yield [
                pa.array(texts).take(window_indices),
                lengths[window_indices],
                widths[window_indices],
                offsets,
                shingles,
            ]

    schema = "window binary, length long, width long, offset long, shingle long"
    return map_batches(
        windows_df.select(utf8_bytes("window")), shingle_batch, schema
    ).withColumn("window", expr("string(window)"))


def _broadcast_shingle_bitmap(shingles_df: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap filter with the bit for each shingle hash set."""
    slots_df = shingles_df.select(
        shiftrightunsigned("shingle", 64 - SCREEN_BITS).alias("slot")
    )
    blocks = slots_df.groupBy(expr("slot div 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    )
    blocks = blocks.toArrow()
    bitmap = np.zeros(2**SCREEN_BITS // 64, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return shingles_df.sparkSession.sparkContext.broadcast(bitmap)


def _filter_shingles(
    words: TokenizedTexts, bitmap: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of ``width`` words that pass the bitmap filter, and their starting word indices."""
    shingles = words.shingles(width)
    slots = (shingles >> np.uint64(64 - SCREEN_BITS)).view(np.int64)
    starts = np.flatnonzero(bitmap[slots >> 6] >> (slots & 63) & 1)
    starts = starts[starts + width <= words.bounds[words.text_of(starts) + 1]]
    return shingles[starts].view(np.int64), starts


def _count_shingle_frequencies(
    documents: DataFrame, bitmap_broadcast: Broadcast, widths: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across all documents."""

    def count_batch(texts: list[bytes]) -> Iterator[tuple]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        for width in widths:
            yield np.unique(
                _filter_shingles(words, bitmap_broadcast.value, width)[0],
                return_counts=True,
            )

    counts_df = map_batches(
        documents.select(utf8_bytes()), count_batch, "shingle long, uses long"
    )
    return counts_df.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's prefix: its rarest shingles, at least one of which any match must contain.

    Prefix shingles that never occur in the corpus are dropped.
    """
    rarity_window = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "shingle", "offset"
    )
    return (
        join_null_safe(shingles_df, frequencies_df, ["shingle"], "left")
        .withColumn(
            "needed", ceil(expr("length - width + 1") * config.containment - 1e-9)
        )
        .withColumn("place", row_number().over(rarity_window))
        .filter("place <= length - width + 2 - needed AND uses IS NOT NULL")
        .select(
            "shingle",
            "offset",
            "width",
            "length",
            "needed",
            "window",
            split("window", " ").alias("words"),
        )
    )


def _scan_documents(
    documents: DataFrame,
    bitmap_broadcast: Broadcast,
    widths: list[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return each row's word count and the shingles that pass the bitmap filter, with their surrounding words."""

    def extract_probes(texts: pa.Array) -> list[tuple]:
        words = TokenizedTexts(texts.to_pylist(), ALPHANUMERIC_TABLE)
        rows = [(word_count, []) for word_count in np.diff(words.bounds).tolist()]
        for width in widths:
            shingles, starts = _filter_shingles(words, bitmap_broadcast.value, width)
            text_indices = words.text_of(starts)
            positions = starts - words.bounds[text_indices]
            leading_word_counts = np.minimum(positions, config.window_words - width)
            context_ends = words.stops[
                np.minimum(starts + config.window_words, words.bounds[text_indices + 1])
                - 1
            ]
            candidates = np.column_stack(
                [
                    text_indices,
                    words.starts[starts - leading_word_counts],
                    context_ends,
                    shingles,
                    positions,
                    leading_word_counts,
                ]
            )
            for (
                row_index,
                context_start,
                context_end,
                *probe_fields,
            ) in candidates.tolist():
                rows[row_index][1].append(
                    (*probe_fields, words.data[context_start:context_end])
                )
        return rows

    scan_udf = make_batch_udf(
        documents.sparkSession, lambda: extract_probes, PROBES_SCHEMA
    )
    scanned_df = documents.select(
        "doc_id", document_key().alias("key"), scan_udf(utf8_bytes()).alias("scan")
    )
    return scanned_df.select("doc_id", "key", "scan.*")
