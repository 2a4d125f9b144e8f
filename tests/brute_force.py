"""Brute-force reference implementations of the sequence and graph jobs, sharing no code with the library."""

import gzip
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np

from tests.support import read_table_rows


def reverse_complement(bases: str) -> str:
    return "".join(
        {"A": "T", "C": "G", "G": "C", "T": "A"}.get(base, base)
        for base in reversed(bases)
    )


def parse_fasta(body: bytes) -> str | list[tuple[str, str]]:
    """Parse a gzipped FASTA file into ``(name, sequence)`` contigs, or return an error code."""
    if not body:
        return "empty"
    if body[:2] != b"\x1f\x8b":
        return "not_gzip"
    try:
        text = gzip.decompress(body).decode()
    except (OSError, EOFError, zlib.error):
        return "corrupt"
    if body.endswith(b"\0") and parse_fasta(body[:-1]) != "corrupt":
        return "corrupt"
    if not text.startswith(">"):
        return "not_fasta"
    contigs = []
    for line in text.split("\n"):
        if line.startswith(">"):
            contigs.append((re.split(r"\s", line[1:], flags=re.ASCII)[0], []))
        else:
            contigs[-1][1].append(re.sub(r"\s", "", line, flags=re.ASCII).upper())
    return [(name, "".join(lines)) for name, lines in contigs]


@cache
def bodies(snapshot: str) -> dict[str, bytes]:
    files = read_table_rows(snapshot, "remote_files", "file_name", "body")
    return {name[:-6]: body for name, body in files if name.endswith(".fa.gz")}


@cache
def genomes(snapshot: str) -> dict[str, list[str]]:
    parsed = {sample: parse_fasta(body) for sample, body in bodies(snapshot).items()}
    return {
        sample: [bases for _, bases in contigs]
        for sample, contigs in parsed.items()
        if isinstance(contigs, list)
    }


def gc_content(contigs: list[str]) -> float | None:
    counts = Counter("".join(contigs))
    acgt_count = sum(counts[base] for base in "ACGT")
    return 100 * (counts["G"] + counts["C"]) / acgt_count if acgt_count else None


def kmers(contigs: list[str]) -> set[str]:
    canonical = set()
    for segment in re.findall("[ACGT]{21,}", " ".join(contigs)):
        revcomp, length = reverse_complement(segment), len(segment)
        canonical.update(
            min(segment[i : i + 21], revcomp[length - i - 21 : length - i])
            for i in range(length - 20)
        )
    return canonical


def pairwise_similarities(
    collection: dict[str, list[str]],
) -> dict[tuple[str, str], float]:
    """Return the k-mer Jaccard similarity of every genome pair, keyed by both ``(a, b)`` and ``(b, a)``."""
    kmer_sets = {sample: kmers(contigs) for sample, contigs in collection.items()}
    result = {}
    for a, b in combinations(kmer_sets, 2):
        shared = len(kmer_sets[a] & kmer_sets[b])
        result[a, b] = result[b, a] = shared and shared / (
            len(kmer_sets[a]) + len(kmer_sets[b]) - shared
        )
    return result


@cache
def snapshot_similarities(snapshot: str) -> dict[tuple[str, str], float]:
    return pairwise_similarities(genomes(snapshot))


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def spanning_forest(edges: list[tuple]) -> list[tuple]:
    """Return the minimum spanning forest of the ``(weight, a, b)`` edges, using Kruskal's algorithm."""
    groups = {node: {node} for _, *endpoints in edges for node in endpoints}
    forest = []
    for weight, a, b in sorted(edges):
        if b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
            forest.append((weight, a, b))
    return forest


def clusters(collection: dict, similarity: dict, threshold: float = 0.8) -> list[tuple]:
    groups = components(
        collection, [pair for pair, value in similarity.items() if value >= threshold]
    )
    return [(sample, min(group), len(group)) for sample, group in groups.items()]


def representatives(
    collection: dict, similarity: dict, threshold: float = 0.9
) -> list[tuple]:
    kmer_counts = {
        sample: len(kmers(contigs)) for sample, contigs in collection.items()
    }
    selected, result = [], []
    for sample in sorted(kmer_counts, key=lambda name: (-kmer_counts[name], name)):
        representative = next(
            (other for other in selected if similarity[other, sample] >= threshold),
            sample,
        )
        if representative == sample:
            selected.append(sample)
        result.append((sample, kmer_counts[sample], representative))
    return result


@cache
def allele_hits(snapshot: str) -> list[tuple]:
    return find_allele_hits(genomes(snapshot), snapshot)


def find_allele_hits(collection: dict[str, list[str]], snapshot: str) -> list[tuple]:
    """Return the sample, contig, start, allele name, strand, scheme, locus and allele of every exact match."""
    panel = {}
    for name, scheme, locus, allele, bases in read_table_rows(
        snapshot, "scheme_alleles"
    ):
        for pattern, strand in {
            reverse_complement(bases.upper()): "-",
            bases.upper(): "+",
        }.items():
            panel.setdefault(pattern, []).append((name, strand, scheme, locus, allele))
    lengths = {len(pattern) for pattern in panel} - {0}
    return [
        (sample, contig_number, start + 1, *allele)
        for sample, contigs in collection.items()
        for contig_number, bases in enumerate(contigs, 1)
        for length in lengths
        for start in range(len(bases) - length + 1)
        for allele in panel.get(bases[start : start + length], ())
    ]


def sequence_types(
    snapshot: str, collection: dict[str, list[str]] | None = None
) -> dict[str, tuple]:
    """Return the scheme, allele calls and sequence type of each genome in ``collection`` (default: the snapshot)."""
    profiles = read_table_rows(snapshot, "scheme_profiles", "scheme", "st", "alleles")
    types = {
        (scheme, ",".join(map(str, alleles))): str(st)
        for scheme, st, alleles in sorted(profiles, reverse=True)
    }
    hits_by_sample = {
        sample: {}
        for sample in (genomes(snapshot) if collection is None else collection)
    }
    hits = (
        allele_hits(snapshot)
        if collection is None
        else find_allele_hits(collection, snapshot)
    )
    for sample, *_, scheme, locus, allele in hits:
        hits_by_sample[sample].setdefault(scheme, {}).setdefault(locus, set()).add(
            allele
        )
    result = dict.fromkeys(hits_by_sample, (None, None, None))
    for sample, schemes in hits_by_sample.items():
        if schemes:
            best = min(schemes, key=lambda scheme: (-len(schemes[scheme]), scheme))
            calls = ",".join(
                "/".join(map(str, sorted(schemes[best].get(locus, "-"))))
                for locus in range(1, 8)
            )
            result[sample] = (best, calls, types.get((best, calls)))
    return result


def novel_alleles(snapshot: str) -> list[tuple]:
    """Find novel alleles from the Hamming distance of every allele to every window, using one-hot matrix products."""
    symbols = np.array([ord(symbol) for symbol in "ACGTN"])

    def one_hot(sequences: list[str]) -> np.ndarray:
        codes = np.frombuffer("".join(sequences).encode("utf-32-le"), np.uint32)
        return (
            (codes[:, None] == symbols).reshape(len(sequences), -1).astype(np.float32)
        )

    by_length = {}
    for _, scheme, locus, allele, bases in read_table_rows(snapshot, "scheme_alleles"):
        for pattern in {bases.upper(), reverse_complement(bases.upper())} - {""}:
            by_length.setdefault(len(pattern), []).append(
                (scheme, locus, allele, pattern)
            )
    candidates = {}
    for length, patterns in by_length.items():
        matrix = one_hot([pattern for *_, pattern in patterns])
        for sample, contigs in genomes(snapshot).items():
            if windows := [
                bases[i : i + length]
                for bases in contigs
                for i in range(len(bases) - length + 1)
            ]:
                distances = length - (matrix @ one_hot(windows).T).max(axis=1).astype(
                    int
                )
                for index in np.flatnonzero(distances <= 2):
                    scheme, locus, allele, _ = patterns[index]
                    candidates.setdefault((sample, scheme, locus), []).append(
                        (int(distances[index]), allele)
                    )
    return [
        (*key, min(matches)[1], min(matches)[0])
        for key, matches in candidates.items()
        if min(matches)[0] > 0
    ]


def profile_edges(snapshot: str) -> tuple[list[tuple], list[tuple]]:
    """Return the distinct complete ``(scheme, calls)`` profiles, and ``(distance, a, b)`` for each same-scheme pair."""
    distinct_rows = set(
        read_table_rows(snapshot, "run_results", "scheme", "mlst_alleles")
    )
    profiles = sorted(
        row
        for row in distinct_rows
        if None not in row and re.fullmatch("[0-9]+(,[0-9]+){6}", row[1])
    )
    return profiles, [
        (sum(x != y for x, y in zip(a[1].split(","), b[1].split(","))), a, b)
        for a, b in combinations(profiles, 2)
        if a[0] == b[0]
    ]
