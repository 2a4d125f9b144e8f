"""Tests for benchmark overlap, checked against reference SQL that compares every window at every position."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq

from samplelake.llm import decontamination, queries, sql
from tests.llm.texts import (
    row_multiset,
    replace_words,
    make_documents_df,
    edge_case_documents,
    generate_text,
)


def expected_contamination(snapshot) -> Counter:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, pq.read_table(f"{snapshot}/{table}.parquet"))
    return Counter(connection.sql(sql.BENCHMARK_CONTAMINATION).fetchall())


def items(spark, rows: list[tuple]):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_snapshot_matches_reference_sql(spark, small):
    expected = expected_contamination(small)
    assert row_multiset(queries.benchmark_contamination(spark, small)) == expected
    assert any(row[-1] for row in expected)


def test_edge_cases_match_reference_sql_despite_prefilter_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "SCREEN_BITS", 9)
    words = generate_text(1, 70).split()
    benchmark = [
        (2, " ".join(words[:25])),
        (10, "-".join(words[20:30])),
        (2, "two, words!"),
        (None, "ONE"),
        (4, None),
    ]
    benchmark += [
        (5, "?!"),
        (6, "la " * 12),
        (6, "la " * 12),
        (7, " ".join(words[-9:]) + " unseen"),
        (8, "words one"),
    ]
    make_documents_df(spark, edge_case_documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items(spark, benchmark).write.parquet(str(tmp_path / "benchmark.parquet"))
    actual = row_multiset(queries.benchmark_contamination(spark, str(tmp_path)))
    assert actual == expected_contamination(tmp_path)
    assert {row[0]: row[2:4] for row in actual if row[-1]} == {
        5: (30, 2),
        -3: (30, 2),
        2**40: (30, 2),
        10: (1, 1),
        11: (2, 1),
        15: (200, 1),
    }


def test_lower_containment_threshold_matches_window_with_one_changed_word(spark):
    item = generate_text(1, 10)
    documents = make_documents_df(
        spark,
        [
            (1, f"x y {replace_words(item, 4)} z"),
            (2, replace_words(item, 2, 7)),
            (3, item.split(" ", 1)[1]),
        ],
    )
    config = decontamination.OverlapConfig(containment=0.6)
    actual = decontamination.benchmark_overlap(
        documents, items(spark, [(9, item)]), config
    ).collect()
    assert {row.doc_id: row.hit_spans for row in actual} == {1: [(2, 12)], 2: [], 3: []}


def test_empty_benchmark_keeps_all_rows(spark):
    documents = make_documents_df(spark, edge_case_documents())
    assert row_multiset(
        decontamination.drop_contaminated(documents, items(spark, []))
    ) == row_multiset(documents)


def test_empty_input(spark):
    assert (
        decontamination.benchmark_overlap(
            make_documents_df(spark, []), items(spark, [(1, "an item")])
        ).collect()
        == []
    )
