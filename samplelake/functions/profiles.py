"""Column expressions for MLST allele profiles, such as ``12,3,4,1,1,7,30``, and delivered results."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

NUM_LOCI = 7


def has_complete_profile() -> Column:
    """Check whether a row has a non-null scheme and an integer allele number at every locus."""
    return col("scheme").isNotNull() & col("mlst_alleles").rlike(
        rf"\A[0-9]+(,[0-9]+){{{NUM_LOCI - 1}}}\z"
    )


def delivery_order() -> Column:
    """Return the chronological sort key for delivered results: ``finished_at`` (nulls first), then ``result_id``."""
    return struct("finished_at", "result_id")
