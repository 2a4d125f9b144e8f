"""Column expressions for species names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    split,
    substring_index,
    trim,
)


def extract_genus(species: str) -> Column:
    """Return the first word of a species name, preserving case, or null if there is none."""
    return nullif(substring_index(ltrim(species), " ", 1), lit(""))


def folded(species: Column) -> Column:
    """Normalize a species name: lowercase it, collapse runs of spaces and underscores to one space, and trim."""
    return trim(regexp_replace(lower(species), "[ _]+", " "))


def split_words(col_name: str) -> Column:
    """Split a name into lowercase words."""
    return array_remove(split(lower(col_name), " "), "")
