"""Tests for byte-level BPE, using tiktoken as a reference and exact round trips."""

from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from samplelake.llm import bpe, queries
from tests.llm.brute_force import sha256
from tests.llm.texts import (
    row_multiset,
    make_documents_df,
    preserves_extra_columns,
    edge_case_documents,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.PrefixEncoder(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return reference.encode_ordinary


def test_snapshot_matches_tiktoken(spark, tiny, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text or "")
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256((text or "").encode()),
        )

    expected = Counter(
        build_expected_row(*row)
        for row in read_table_rows(tiny, "documents", "doc_id", "text")
    )
    assert row_multiset(queries.token_round_trip(spark, tiny)) == expected


@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aae'st -=.0\n\t\x1c\x85é", max_size=90)
)
@settings(deadline=None, max_examples=400)
def test_arbitrary_text_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode([text.encode()]).to_pylist() == [expected_ids(text)]


@given(
    old=st.text("abenrst", max_size=30),
    keep=st.integers(0, 30),
    tail=st.text("abenrst", max_size=9),
)
@settings(deadline=None)
def test_incremental_appends_and_edits_match_full_encoding(
    encoder, expected_ids, old, keep, tail
):
    table = []
    encoder.extend(table, old.encode())
    original_table = list(table)
    encoder.extend(table, (old + tail).encode())
    assert table[: len(old)] == original_table and encoder.ids(table) == expected_ids(
        old + tail
    )
    encoder.edit(table, (old + tail).encode(), (old[:keep] + tail).encode())
    assert encoder.ids(table) == expected_ids(old[:keep] + tail)


def test_edge_cases_round_trip_under_low_memory_limit(
    spark, vocabulary, expected_ids, monkeypatch, settings
):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 1000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        *edge_case_documents(),
        (30, "<|endoftext|>"),
        (31, "=" * 5000 + " " * 300 + "ab" * 5000),
    ]
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert len(result) == len(rows) and preserves_extra_columns(result)
    assert all(row.token_ids == expected_ids(row.text or "") for row in result)
    assert all(row.decoded == (row.text or "").encode() for row in result)


def test_fused_round_trip_matches_encode_then_decode(spark, vocabulary):
    documents = make_documents_df(spark, edge_case_documents())
    expected = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()
    assert bpe.round_trip(documents, vocabulary).collect() == expected


def test_unknown_ids_decode_to_null(spark, vocabulary):
    encoded = spark.createDataFrame(
        [([64],), (None,), ([64, None],), ([-1],), ([10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(encoded, vocabulary).collect()] == [
        b"a",
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="token 256"):
        bpe.build_vocabulary(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
        )
