"""Tests that distinct-count and quantile sketches stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from samplelake.plans.metadata import estimates, queries, sql
from tests.support import make_snapshot_test, collect_rows, run_sql


def index_rows_by_key(table) -> dict:
    return {row[:2]: row[2:] for row in collect_rows(table)}


@make_snapshot_test()
def test_approx_sample_counts_are_within_tolerance(spark, snapshot):
    approx = index_rows_by_key(queries.approx_species_samples(spark, snapshot))
    exact = index_rows_by_key(run_sql(snapshot, sql.EXACT_SPECIES_SAMPLES))
    assert approx == {
        key: pytest.approx(sample_count, rel=0.05, abs=2)
        for key, sample_count in exact.items()
    }


def test_new_release_merges_into_stored_sketches(spark, store):
    for dataset, start_id in [("r1", 0), ("r2", 100_000), ("r2", 100_000)]:
        samples = spark.range(start_id, start_id + 200_000).selectExpr(
            "string(id) AS sample_accession"
        )
        assembly = samples.selectExpr("*", f"'{dataset}' AS dataset")
        sylph = samples.selectExpr("*", "'a' AS species")
        estimates.update_sample_sketches(store, assembly, sylph)
    expected = {"r1": 200_000, "r2": 200_000, None: 300_000}
    assert dict(
        collect_rows(estimates.estimate_distinct_samples(store).drop("species"))
    ) == pytest.approx(expected, rel=0.05)


@make_snapshot_test()
def test_approx_quantiles_are_observed_values_within_rank_error(spark, snapshot):
    approx = index_rows_by_key(queries.approx_assembly_quantiles(spark, snapshot))
    exact = index_rows_by_key(run_sql(snapshot, sql.SORTED_METRICS))
    assert approx.keys() == exact.keys()
    for key, (count, *quantiles) in approx.items():
        [values] = exact[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            below = bisect_left(values, value)
            at_or_below = bisect_right(values, value)
            assert (
                below < at_or_below
                and below <= (probability + 0.01) * count
                and at_or_below >= (probability - 0.01) * count
            )
