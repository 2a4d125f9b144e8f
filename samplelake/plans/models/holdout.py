"""Split samples into training and holdout sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from samplelake.names import SAMPLE


def with_holdout(samples: DataFrame) -> DataFrame:
    """Add ``held_out``, true for accessions ending in 0 or 1. This 20% split is stable as the data grows."""
    return samples.withColumn("held_out", expr(f"right({SAMPLE}, 1) IN ('0', '1')"))


def filter_training_rows(samples: DataFrame) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return samples.filter("label IS NOT NULL AND NOT held_out")
