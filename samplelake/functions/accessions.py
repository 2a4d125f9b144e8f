"""Column expressions for sample accessions and the file names, paths and URLs derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, left, length, lit

from samplelake.names import GENOME_SUFFIX, SAMPLE


def is_valid_accession(col_name: str = SAMPLE) -> Column:
    """Check whether an id starts with ``sam``, ignoring case. Whitespace is not trimmed, and null is invalid."""
    return coalesce(col(col_name).rlike("(?i)^sam"), lit(False))


def genome_file_name(prefix: str = "") -> Column:
    """Return a sample's genome file name with ``prefix`` prepended. The accession keeps its case and is not escaped."""
    return concat(lit(prefix), SAMPLE, lit(GENOME_SUFFIX))


def genome_path(folder: str) -> Column:
    """Return the path of a sample's genome file in ``folder``."""
    return genome_file_name(folder.rstrip("/") + "/")


def accession_from_file_name(file_name_col: str, suffix: str = GENOME_SUFFIX) -> Column:
    """Extract the sample accession from a file name that ends in ``suffix``."""
    return left(file_name_col, length(file_name_col) - len(suffix))
