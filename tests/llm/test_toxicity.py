"""Tests for the toxicity grammar and model training. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samplelake.llm import grammar, queries
from samplelake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.texts import (
    row_multiset,
    replace_words,
    make_documents_df,
    preserves_extra_columns,
    edge_case_documents,
    generate_text,
    read_table_rows,
)

SCORER = grammar.ClauseScorer({"zork": 0.5, "grue ": 0.75})


def total_clause_weight(text: str) -> float:
    return sum(clause[0] for clause in SCORER.clauses(grammar.tokenize(text.encode())))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("An idiot.", 1),
        ("You are an idiot", 2),
        ("You’re such an IDIOT!", 3),
        ("You. An idiot.", 1),
        ("You are not an idiot", 0.3),
        ("Not now, idiot", 1),
        ("Not a fool but an idiot", 1.15),
        ("She said you are an idiot", 0.5),
        ('The word "idiot" suits this moron', 1.25),
        ("I will kill you", 4),
        ("Ich werde dich töten", 4),
        ("I will never hurt you", 0.6),
        ("You should kill the stuck process", 0),
        ("zorkish grue gruesome", 1.25),
    ],
)
def test_clause_weight_depends_on_structure(text, expected):
    assert total_clause_weight(text) == pytest.approx(expected)


@given(
    st.lists(
        st.sampled_from(
            ["the", "idiot", "such", "kill", "will", "you", "not", "said", '"', ","]
        ),
        max_size=14,
    )
)
@settings(deadline=None)
def test_composed_transducer_matches_sequential_transducers(tokens):
    symbols = [grammar.WORD_TO_SYMBOL.get(token, grammar.WORD) for token in tokens]
    weights = [1.0] * len(tokens)
    for state, transition in grammar.CASCADE:
        for i, symbol in enumerate(symbols):
            state, symbols[i], factor = transition(state, symbol)
            weights[i] *= factor
    expected = sum(
        weight for weight, symbol in zip(weights, symbols) if symbol == grammar.MATCH
    )
    assert total_clause_weight(" ".join(tokens)) == pytest.approx(expected)


def test_predicts_held_out_labels_without_leakage(spark, small, tmp_path):
    true_labels = dict(read_table_rows(small, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        1 - toxic if doc_id in held_out_ids else toxic
        for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{small}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scored_rows = row_multiset(queries.toxicity_scores(spark, small))
    assert row_multiset(queries.toxicity_scores(spark, str(tmp_path))) == scored_rows
    predicted, toxic = np.array(
        [
            (row[-1], true_labels[row[0]])
            for row in scored_rows
            if row[0] in held_out_ids
        ]
    ).T
    assert toxic[predicted == 1].mean() >= 0.9 and predicted[toxic == 1].mean() >= 0.7


def test_training_learns_stems_but_ignores_words_from_near_duplicates(spark):
    clean = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200)]
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} zork{doc_id} zork{generate_text(doc_id, 1)}",
        )
        for doc_id in range(200, 230)
    ]
    near_duplicates = [
        (doc_id, replace_words(f"{generate_text(-1, 300)} zorks zorked", doc_id % 300))
        for doc_id in range(300, 400)
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic + near_duplicates
    ] + [(None, 1), (5, None), (200, 0)]
    train_df = make_documents_df(
        spark, clean + toxic + near_duplicates + edge_case_documents()
    )
    model = train_toxicity_model(
        train_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert list(model.stems) == ["zork"]
    test_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(999, 60)} zorkful zorkery"),
            (2, generate_text(-1, 300)),
            (3, None),
        ],
    )
    assert sorted(row.doc_id for row in drop_toxic(test_df, model).collect()) == [2, 3]


def test_harmless_word_with_toxic_prefix_is_not_flagged(spark):
    clean = [
        (doc_id, generate_text(doc_id, 100) + " zorkmid" * (doc_id < 4))
        for doc_id in range(200)
    ]
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} zork{doc_id} zork{generate_text(doc_id, 1)}",
        )
        for doc_id in range(200, 230)
    ]
    mislabelled = [(-1, f"{generate_text(-1, 60)} zorkful")]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic + mislabelled]
    train_df = make_documents_df(spark, clean + toxic + mislabelled)
    model = train_toxicity_model(
        train_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (list(model.stems), model.harmless) == (["zork"], {"zorkmid"})
    test_df = make_documents_df(
        spark, [(1, "Your zorkmid is a zorkmid."), (2, "Your zorkful is a zorkful.")]
    )
    assert [row.doc_id for row in drop_toxic(test_df, model).collect()] == [1]


def test_edge_case_rows(spark):
    rows = [
        *edge_case_documents(),
        (30, f"{generate_text(1, 50_000)} I will kill you, you moron."),
    ]
    result = score_toxicity(make_documents_df(spark, rows)).collect()
    assert len(result) == len(rows) and preserves_extra_columns(
        result, "score", "matches"
    )
    most_toxic = max(result, key=lambda row: row.score)
    assert (most_toxic.doc_id, most_toxic.matches.worst_clause) == (
        30,
        "i will kill you , you moron",
    )
    assert all(0 < row.score < 0.01 for row in result if row is not most_toxic)


def test_empty_input(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
    )
    assert (
        model == ToxicityModel()
        and score_toxicity(make_documents_df(spark, []), model).collect() == []
    )
