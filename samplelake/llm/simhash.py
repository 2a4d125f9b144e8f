"""Group near-duplicate documents by SimHash, using an inverted index over the fingerprint bytes.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` bytes, so at least ``8 - d`` byte positions
match. Bucketing on a single byte would put 1/256 of the corpus in each bucket, so buckets are keyed on four
byte positions instead, with enough combinations that one always excludes any ``d`` differing positions. Within
a bucket, pairs with at least ``8 - d`` matching bytes are candidates, verified by exact Hamming distance.

Oversized buckets are re-indexed in the same way on the bits that are not yet part of the bucket key. After
three levels only eight bits remain, so bucket size is bounded and no matching pair is missed.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
)

from samplelake.functions.values import quoted
from samplelake.llm.corpus import (
    MAX_DOC_ID,
    document_key,
    map_batches,
    stage,
    utf8_bytes,
    make_scalar_udf,
    with_struct_fields,
)
from samplelake.operators.frames import union_all
from samplelake.operators.graph import connected_components
from samplelake.operators.joins import join_null_safe

# Buckets with more fingerprints than this are re-indexed instead of compared pairwise.
CROWDED = 512
LEVELS = 3

# Number of shingles per batch when counting a text's hash bits.
SLICE_SIZE = 1 << 16

# Single-bit masks for each position of a signed long.
BIT_MASKS = [*(1 << bit for bit in range(63)), -1 << 63]


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash with the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` words is
    treated as a single shingle. Null and blank texts have a fingerprint of zero.
    """
    simhash_udf = make_scalar_udf(
        documents.sparkSession,
        partial(_compute_simhash, shingle_words),
        "fingerprint long",
    )
    return with_struct_fields(documents, simhash_udf(utf8_bytes()))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and blank texts are
    grouped like any other text, and long texts are never truncated. Other columns are ignored.
    """
    rows, canonical_keys = _assign_components(documents, shingle_words, max_distance)
    component_id = nullif(col("first.id"), lit(MAX_DOC_ID)).alias("component_id")
    return join_null_safe(rows, canonical_keys, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns.

    Ties are broken by a hash of the text, then by the values of the other columns.
    """
    _, canonical_keys = _assign_components(documents, shingle_words, max_distance)
    tiebreaker = struct(
        *(quoted(name) for name in documents.columns if name.lower() != "text")
    ).cast("string")
    rows = documents.select(
        document_key().alias("key"), tiebreaker.alias("rank"), struct("*").alias("row")
    )
    # Top-level key columns, unlike a struct, let the join reuse the aggregation's shuffle, so texts are shuffled once.
    rows = (
        rows.select("key.*", "rank", "row")
        .groupBy("id", "twin")
        .agg(min_by("row", "rank").alias("row"))
    )
    return rows.join(
        canonical_keys.select("first.*").distinct(), ["id", "twin"], "left_semi"
    ).select("row.*")


def near_duplicate_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges ``(a, b)`` that form a path between any distinct fingerprints within ``max_distance`` bits.

    Each bucket emits one star graph per connected component rather than every matching pair.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    masks, lists = _refine_masks(0, max_distance), []
    entries = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    for level in range(1, LEVELS + 1):
        postings = entries.withColumn("value", expr("fingerprint & mask"))
        bucket_sizes = postings.groupBy("mask", "value").count().filter("count > 1")
        postings = stage(join_null_safe(postings, bucket_sizes, ["mask", "value"]))
        oversized = col("count") > CROWDED if level < LEVELS else lit(False)
        lists.append(
            postings.filter(~oversized)
            .groupBy("mask", "value")
            .agg(collect_set("fingerprint").alias("list"))
        )
        if postings.filter(oversized).isEmpty():
            break
        parents, masks = zip(
            *(
                (mask, child)
                for mask in set(masks)
                for child in _refine_masks(mask, max_distance)
            )
        )
        mask_lookup = fingerprints.sparkSession.createDataFrame(
            pa.table({"mask": parents, "finer": masks})
        )
        entries = postings.filter(oversized).join(broadcast(mask_lookup), "mask")
        entries = entries.selectExpr("fingerprint", "finer AS mask").distinct()
    distinct_buckets = union_all(lists).select(sort_array("list")).distinct()
    return map_batches(
        distinct_buckets, partial(_find_bucket_edges, max_distance), "a long, b long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and a mapping from each fingerprint to its component's smallest document key."""
    rows = with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    rows = stage(rows.select("doc_id", document_key().alias("key"), "fingerprint"))
    fingerprints = stage(rows.groupBy("fingerprint").agg(F.min("key").alias("key")))
    components = connected_components(near_duplicate_edges(fingerprints, max_distance))
    labelled = fingerprints.join(components, col("fingerprint") == col("node"), "left")
    labelled = stage(
        labelled.selectExpr(
            "fingerprint", "key", "coalesce(component, fingerprint) AS label"
        )
    )
    canonical_keys = labelled.groupBy("label").agg(F.min("key").alias("first"))
    return rows, join_null_safe(labelled, canonical_keys, ["label"]).select(
        "fingerprint", "first"
    )


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SLICE_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : start + offset + SLICE_SIZE]
                    for offset in range(width)
                )
            ),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint32)
        )
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
            "little",
            signed=True,
        ),
    )


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Split the bits outside ``mask`` into eight digits and extend ``mask`` with each chosen set of four.

    For any ``max_distance`` differing digits, at least one returned mask excludes them all.
    """
    free_bits = [bit for bit in BIT_MASKS if not mask & bit]
    width = len(free_bits) // 8
    digit_masks = [
        sum(free_bits[start : start + width])
        for start in range(0, len(free_bits), width)
    ]
    return [
        mask + sum(digit_masks[digit] for digit in digit_set)
        for digit_set in _choose_digit_sets(max_distance)
    ]


@cache
def _choose_digit_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Choose four-digit sets by greedy set cover, so that any ``max_distance`` digits are disjoint from one set."""
    uncovered, digit_sets = [
        set(differing) for differing in combinations(range(8), max_distance)
    ], []
    while uncovered:
        digit_sets.append(
            max(
                combinations(range(8), 4),
                key=lambda digits: sum(map(set(digits).isdisjoint, uncovered)),
            )
        )
        uncovered = [
            differing
            for differing in uncovered
            if not differing.isdisjoint(digit_sets[-1])
        ]
    return digit_sets


def _find_bucket_edges(
    max_distance: int, lists: list[list[int]]
) -> Iterator[np.ndarray]:
    edges = []
    for bucket in map(np.array, lists):
        pairwise_xor = (bucket[:, None] ^ bucket).view(np.uint64)
        adjacency = (pairwise_xor[:, :, None].view(np.uint8) == 0).sum(
            axis=2
        ) >= 8 - max_distance
        adjacency[adjacency] = np.bitwise_count(pairwise_xor[adjacency]) <= max_distance
        roots = np.arange(len(bucket))
        previous_roots = None
        while not np.array_equal(roots, previous_roots):
            min_roots = np.where(adjacency, roots, len(bucket)).min(axis=1)
            roots, previous_roots = min_roots[min_roots], roots
        edges.append(np.stack([bucket[roots], bucket])[:, bucket[roots] != bucket])
    yield np.hstack(edges)
