"""Tests that the hash prefilter rejects most non-matching rows and has no false negatives."""

import pytest
from pyspark.sql.functions import col, xxhash64

from samplelake.llm import sieve


@pytest.mark.parametrize(
    "wanted, slots, most",
    [(0, 1000, 0), (300, 1000, 600), (300, 4, 4500), (3000, 1, 5000)],
)
def test_prefilter_has_no_false_negatives_at_any_load_factor(
    spark, monkeypatch, wanted, slots, most
):
    monkeypatch.setattr(sieve, "MAX_SLOTS", slots)
    df = spark.range(5000).withColumn("hash", xxhash64("id"))
    prefilter = sieve.HashPrefilter(df.filter(col("id") < wanted).select("hash"))
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()]
        for split_df in prefilter.split(df, col("hash"))
    )
    assert set(range(wanted)) <= set(candidate_ids) and len(candidate_ids) <= most
    assert sorted(candidate_ids + rejected_ids) == list(range(5000))
    assert prefilter.slots.count() <= slots

    ids, hashes = (column.to_numpy() for column in df.toArrow().columns)
    assert sorted(ids[prefilter.for_arrays()(hashes)]) == sorted(candidate_ids)
