"""Tests for the corpus pipeline. The abusive sentence is synthetic test data."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from samplelake.llm.corpus import stage
from tests.llm.texts import (
    make_documents_df,
    preserves_extra_columns,
    edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Create a snapshot with one benchmark item and no documents or labels."""
    snapshot_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(spark, []),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(50, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(snapshot_dir / f"{name}.parquet"))
    return str(snapshot_dir)


def test_each_stage_affects_only_its_target_documents(spark, snapshot):
    injected_rows = [
        (30, "You stupid idiot, I will kill you."),
        (31, f"{generate_text(51, 40)} {generate_text(50, 20)}"),
        (32, generate_text(1, 70)),
    ]
    documents_df = make_documents_df(
        spark, edge_case_documents() + injected_rows
    ).withColumn("n_chars", length("text").cast("long"))
    input_dtypes, previous_ids, dropped_by_stage = (
        documents_df.dtypes,
        [row.doc_id for row in documents_df.collect()],
        {},
    )
    for name, transform in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stage(transform(spark, documents_df, snapshot))
        rows = documents_df.collect()
        for row in rows:
            previous_ids.remove(row.doc_id)
        dropped_by_stage[name], previous_ids = sorted(
            doc_id or 0 for doc_id in previous_ids
        ), [row.doc_id for row in rows]
    assert dropped_by_stage == {
        "toxicity": [30],
        "simhash_near_dedup": [0, 0, 8, 9, 12, 13],
        "substring_dedup": [32],
        "benchmark_decontamination": [31],
        "bpe_encoding": [],
    }
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[
        5
    ].text == f"{generate_text(2, 30)} {generate_text(3, 30)}" and rows_by_id[
        5
    ].n_chars == len(
        rows_by_id[5].text
    )
    assert (rows_by_id[7].text, rows_by_id[7].n_chars, rows_by_id[7].token_ids) == (
        None,
        None,
        [],
    )
    assert preserves_extra_columns(rows) and all(
        row.decoded and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_empty_input(spark, snapshot):
    result_df = corpus_pipeline.run(spark, snapshot)
    assert result_df.collect() == [] and "token_ids" in result_df.columns
