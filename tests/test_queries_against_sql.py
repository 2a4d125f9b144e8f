"""Test that queries expressible in SQL return the same columns, types and rows as DuckDB."""

import pytest
from samplelake.streaming import queries as streams
from samplelake.streaming import sql as streams_sql
from tests.support import assert_matches_sql


def test_reads_table_from_directory_of_part_files(spark, odd, tmp_path):
    for name in ("requests", "remote_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(5).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_matches_sql(
        streams.stream_register_genomes(spark, str(tmp_path)),
        odd,
        streams_sql.REQUESTED_GENOMES,
    )
