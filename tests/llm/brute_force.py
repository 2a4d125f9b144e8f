"""Brute-force reference implementations of the text operators."""

import hashlib
import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def sorted_unique_documents(documents: list[tuple]) -> list[tuple]:
    def sort_key(document: tuple) -> tuple:
        doc_id, text = document
        return (
            doc_id is None,
            doc_id or 0,
            xxhash.xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
        )

    return sorted(set(documents), key=sort_key)


def repeated_bytes(documents: list[tuple], length: int = 100) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted_unique_documents(documents):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = True
            seen.add(window)
        deduplicated = np.frombuffer(data, np.uint8)[~removed].tobytes()
        span_count = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(removed.sum()),
            span_count,
            sha256(deduplicated),
        )
    return Counter(results[document] for document in documents)


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints: set[int], max_distance: int = 3) -> list[set[int]]:
    unvisited = np.array(sorted(fingerprints), np.uint64)
    groups = []
    while len(unvisited):
        members, unvisited = [unvisited[0]], unvisited[1:]
        for member in members:
            is_neighbor = np.bitwise_count(unvisited ^ member) <= max_distance
            members.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
        groups.append(set(map(int, members)))
    return groups


def simhash_groups(documents: list[tuple]) -> Counter:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in documents]
    group = {
        value: min(members)
        for members in components({value for _, value in fingerprints})
        for value in members
    }
    min_doc_ids = {}
    for doc_id, value in sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    ):
        min_doc_ids[group[value]] = doc_id
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(group[value]))
        for doc_id, value in fingerprints
    )


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    freq = Counter(trigrams)
    repeats = len(
        {
            start + offset
            for start, gram in enumerate(trigrams)
            if freq[gram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (*counts, repeats, len(words) < 50 or 100 * repeats > 50 * len(words))


def window_shingles(text: str | None) -> list[frozenset]:
    """Return the set of hashed 5-word shingles in each 50-word sliding window."""
    words = (text or "").encode().lower().split()
    shingles = [
        hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
    ]
    return [frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)]


def near_duplicate_words(documents: list[tuple]) -> dict[int, set[int]]:
    """Map each document ID to the word positions in near-duplicate 50-word windows, comparing all pairs.

    A window is a near duplicate if its Jaccard similarity to an earlier, non-overlapping window is at least 0.8.
    """
    seen, covered = [], {}
    for doc_id, text in sorted_unique_documents(documents):
        windows, covered[doc_id] = window_shingles(text), set()
        for start, window in enumerate(windows):
            candidates = (
                other
                for other in seen + windows[: max(start - 49, 0)]
                if not window.isdisjoint(other)
            )
            if any(
                len(window & other) >= 0.8 * len(window | other) for other in candidates
            ):
                covered[doc_id].update(range(start, start + 50))
        seen += windows
    return covered


def exact_duplicate_words(documents: list[tuple]) -> dict[int, set[int]]:
    """Map each document ID to the word positions in 50-word windows that also occur in an earlier document."""
    seen, covered = set(), {}
    for doc_id, text in sorted_unique_documents(documents):
        words = (text or "").encode().lower().split()
        window_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        starts = [
            start
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen
        ]
        covered[doc_id] = set().union(*(range(start, start + 50) for start in starts))
        seen.update(window_hashes)
    return covered
