"""Tests for shared utilities: word hashing, cross-block key matching and running totals."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from samplelake.llm import matching
from samplelake.llm.arrays import TokenizedTexts
from samplelake.llm.corpus import with_running_total
from tests.llm.texts import row_multiset

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.text("abAé \n\0", max_size=60).map(str.encode), max_size=6))
@settings(deadline=None)
def test_word_hashes_match_only_for_equal_words(texts):
    words = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.lower().split()]
    assert [
        words.data[start:stop] for start, stop in zip(words.starts, words.stops)
    ] == expected
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(st.lists(st.tuples(LONGS, LONGS)), st.booleans())
@settings(deadline=None)
def test_packing_is_lossless(rows, delta_encode):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(
        matching.unpack_columns(matching.pack_columns(columns, delta_encode)), columns
    )


def test_hash_collisions_do_not_merge_keys(monkeypatch):
    monkeypatch.setattr(
        matching, "hashed", lambda keys, seed: np.zeros(len(keys[0]), np.uint64)
    )
    keys = [np.array([7, 8, 7, 9, 8, 7]), np.array([1, 1, 1, 1, 1, 2])]
    assert matching.first_occurrence_indices(keys).tolist() == [0, 1, 0, 3, 1, 5]


@pytest.mark.parametrize("fan_out, in_runs", [(1024, False), (3, True)])
def test_matches_records_across_blocks_in_one_or_more_shuffle_rounds(
    spark, monkeypatch, fan_out, in_runs
):
    monkeypatch.setattr(matching, "MAX_FAN_OUT", fan_out)
    rows = [
        (i % 11, 0 if i % 3 == 0 else i % 401 * 999, -(i % 5), i) for i in range(600)
    ]
    df = spark.createDataFrame(rows, "block long, name long, major long, minor long")

    def extract_records(table):
        _, name, *values = (
            column.to_numpy() for column in table.sort_by("minor").columns
        )
        return matching.Records([name], values)

    def build_output(records, matches):
        return [records.values[1], matches.repeated, matches.least[1]]

    schema = "minor long, repeated boolean, least long"
    result_df = matching.match_records(
        df, 11, extract_records, build_output, schema, keys_in_runs=in_runs
    )
    same_key_values = {
        row: [other[2:] for other in rows if other[1] == row[1]] for row in rows
    }
    assert row_multiset(result_df) == Counter(
        (row[3], len(same_key_values[row]) > 1, min(same_key_values[row])[1])
        for row in rows
    )


def test_two_round_shuffle_batches_keys_without_losing_matches(spark, monkeypatch):
    original_matched = matching._matched
    batch_key_counts = []

    def matched_spy(df, extract_records, build_output, schema, route, *args):
        if len(route) == 1:
            batch_key_counts.append(
                sum(
                    matching.unpack_columns(row["keys"]).shape[1]
                    for row in df.collect()
                )
            )
        return original_matched(df, extract_records, build_output, schema, route, *args)

    monkeypatch.setattr(matching, "MAX_FAN_OUT", 5)
    monkeypatch.setattr(matching, "_matched", matched_spy)
    result_df = matching.match_records(
        spark.range(4000).selectExpr("id % 25 AS block", "id % 3001 AS name"),
        25,
        lambda table: matching.Records([np.sort(table["name"].to_numpy())]),
        lambda records, matches: [records.keys[0][matches.repeated]],
        "name long",
    )
    assert row_multiset(result_df) == Counter({(name,): 2 for name in range(999)})
    assert sum(batch_key_counts) == 4000 and max(batch_key_counts) < 2550


def test_intermediate_aggregates_are_independent_of_message_order():
    first_round = matching._ShuffleRound(1, 1, False)
    second_round = matching._ShuffleRound(1, 2, False)

    def make_message(sender: int, keys: list[int], values: list[int]) -> dict:
        return first_round.ask(
            sender,
            matching._KeyAggregates(
                matching.Records([np.array(keys)], [np.array(values)])
            ),
        )[0]

    def decode(*messages: dict) -> matching.Records:
        return matching._decode_messages(pa.Table.from_pylist(messages))

    message_a = make_message(1, [7, 8], [70, 80])
    message_b = make_message(2, [9, 6], [90, 60])
    requests = decode(
        *second_round.ask(0, matching._KeyAggregates(decode(message_a, message_b))),
        make_message(3, [7], [5])
    )
    reply = matching._build_replies(
        requests, matching._KeyAggregates(requests).matches()
    )[3][0]
    aggregates = matching._KeyAggregates(decode(message_b, message_a))
    second_round.learn(0, aggregates, pa.table({"sender": [0], "summary": [reply]}))
    assert dict(zip(aggregates.keys[0], aggregates.summary[1])) == {
        6: 60,
        7: 5,
        8: 80,
        9: 90,
    }


def test_running_total_spans_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("if(id < 400, 'hot', 'other') AS host", "id")
    totals_df = with_running_total(df, ["host", "id"], col("id")).select("id", "before")
    assert row_multiset(totals_df) == Counter((i, sum(range(i))) for i in range(500))
