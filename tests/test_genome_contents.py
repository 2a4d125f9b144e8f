"""Tests for genome file parsing and metrics, checked against a line-by-line reference parser."""

import hashlib
from collections import Counter
from itertools import accumulate
from samplelake.streaming.queries import stream_genome_arrivals
from tests import brute_force
from tests.support import assert_same_rows, make_snapshot_test


def expected_status(content: bytes) -> tuple[str, bool]:
    contigs = brute_force.parse_fasta(content)
    if isinstance(contigs, str):
        return contigs, False
    if any(bases == "" for _, bases in contigs):
        return "empty_contig", True
    if max(Counter(name for name, _ in contigs).values()) > 1:
        return "repeated_name", True
    if any(set(bases) - set("ACGTRYSWKMBDHVN") for _, bases in contigs):
        return "bad_symbol", True
    return "ok", True


@make_snapshot_test()
def test_stream_computes_metrics_for_incoming_files(spark, snapshot):
    genomes = brute_force.genomes(snapshot)
    expected = [
        (
            sample,
            hashlib.md5(content).hexdigest(),
            sample in genomes,
            brute_force.gc_content(genomes.get(sample, [])),
        )
        for sample, content in brute_force.bodies(snapshot).items()
        if content
    ]
    assert_same_rows(stream_genome_arrivals(spark, snapshot), expected)
