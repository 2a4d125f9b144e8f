"""Tests for language identification, using held-out accuracy and a naive n-gram hypervector reference."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from samplelake.llm import queries
from samplelake.llm.language import (
    NgramProfiler,
    identify_languages,
    train_language_model,
)
from tests.llm.texts import (
    row_multiset,
    make_documents_df,
    preserves_extra_columns,
    edge_case_documents,
    generate_text,
    read_table_rows,
)


def test_classifies_held_out_documents_without_label_leakage(spark, small, tmp_path):
    labels = dict(read_table_rows(small, "documents", "doc_id", "lang"))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    actual = row_multiset(queries.document_languages(spark, small))
    assert {doc_id for doc_id, is_held_out, _, _ in actual if is_held_out} == held_out
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, is_held_out, language, _ in actual
                if is_held_out
            ]
        )
        >= 0.9
    )
    assert all(0 <= score <= 1 for *_, score in actual)

    relabelled = pa.array(
        [
            "xx" if doc_id in held_out else language
            for doc_id, language in labels.items()
        ]
    )
    table = (
        pq.read_table(f"{small}/documents.parquet")
        .drop_columns("lang")
        .append_column("lang", relabelled)
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    assert row_multiset(queries.document_languages(spark, str(tmp_path))) == actual


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    profiler = NgramProfiler(256)

    def rotate(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            1 - 2 * np.unpackbits(profiler._letter(ord(letter))).astype(int), 8 * shift
        )

    expected = sum(
        rotate(a, 2) * rotate(b, 1) * rotate(c, 0)
        for a, b, c in (" éb", "éb ", "b c", " c ")
    )
    assert np.array_equal(profiler.profiles(["Éb, 12 c".encode()])[0], 16 * expected)


def test_edge_cases(spark):
    examples = [
        ("xx", generate_text(99, 500)),
        ("ja", "日本語のテキストです"),
        (None, "One Two"),
        ("yy", None),
        ("zz", "123"),
    ]
    model = train_language_model(
        spark.createDataFrame(examples, "lang string, text string")
    )
    assert model.languages == ["ja", "xx"]
    rows = [*edge_case_documents(), (30, "12 ?! ́"), (31, "1 " * 100_000 + "日本語")]
    result = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(result) == len(rows) and preserves_extra_columns(result, "score")
    predictions = {row.doc_id: row.lang_pred for row in result}
    assert [predictions[doc_id] for doc_id in (7, 8, 9, 30, 17, 31, 5, 2**40)] == [
        "und"
    ] * 4 + ["ja"] * 2 + ["xx"] * 2


def test_empty_input(spark):
    model = train_language_model(spark.createDataFrame([], "lang string, text string"))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert identify_languages(
        make_documents_df(spark, [(1, "text")], ()), model
    ).collect() == [(1, "text", "und", 0.0)]
