"""Tests for line-level quality filtering. The menus, notices and spam are synthetic test data."""

from collections import Counter

import numpy as np
import pytest

from samplelake.llm import queries
from samplelake.llm.quality import QualityThresholds, clean_lines, first_failed_rule
from tests.llm.brute_force import base_counts
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    edge_case_documents,
    generate_text,
    read_table_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts_match(result: list, input_rows: list[tuple]) -> bool:
    expected = Counter((doc_id, *base_counts(text)) for doc_id, text in input_rows)
    return (
        Counter(tuple(row[name] for name in BASE_COLUMNS) for row in result) == expected
    )


def test_snapshot_counts_match_brute_force_and_verdicts_match_labels(spark, small):
    result = queries.quality_verdicts(spark, small).collect()
    assert base_counts_match(
        result, read_table_rows(small, "documents", "doc_id", "text")
    )
    assert not any(row.kept for row in result if row.base_failed)
    quality_labels = dict(read_table_rows(small, "labels", "doc_id", "quality"))
    evaluated_rows = [
        row for row in result if row.doc_id in quality_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == quality_labels[row.doc_id] for row in evaluated_rows])
        >= 0.95
    )


def test_edge_case_rows(spark):
    result = clean_lines(make_documents_df(spark, edge_case_documents())).collect()
    assert base_counts_match(result, edge_case_documents()) and preserves_extra_columns(
        result
    )
    assert {(row.clean_text, row.kept) for row in result if not row.text} == {
        ("", False)
    }


@pytest.mark.parametrize(
    "line, rule",
    [
        ('She asked, "is 3 > 2?"', None),
        ("A long and finished sentence comes first. Then a tail", None),
        ("Bring these things:", None),
        ("What a day!", None),
        ("Home | News | Sport | Contact.", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("best cheap deals online", "punctuation"),
        ("Win$$$ money### now***.", "punctuation"),
        ("BUY!! IT!! NOW!!", "punctuation"),
    ],
)
def test_line_rules(line, rule):
    assert (
        first_failed_rule(line.encode(), line.encode().split(), QualityThresholds())
        == rule
    )


def test_removes_bad_lines_then_rejects_documents_that_lose_too_much_text(spark):
    body = generate_text(1, 60)
    menu = " | ".join(generate_text(2, 60).split())
    rows = [
        (1, f"Home | News | Sport\n{body}\n\nAll rights reserved.\nGood.\nGood."),
        (2, f"{menu}\n{body}"),
    ]
    low_loss_row, high_loss_row = (
        clean_lines(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert (low_loss_row.clean_text, low_loss_row.removed_lines, low_loss_row.kept) == (
        f"{body}\n\nGood.",
        (1, 2, 0),
        True,
    )
    assert (
        high_loss_row.clean_text,
        high_loss_row.base_failed,
        high_loss_row.kept,
    ) == (body, False, False)


def test_empty_input(spark):
    assert clean_lines(make_documents_df(spark, [])).collect() == []
