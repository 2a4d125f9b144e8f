"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    date_from_unix_date,
    expr,
    floor,
    lit,
    nanvl,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROSECONDS_PER_HOUR = 3_600_000_000

DIGEST_COLUMNS = ("digest_high", "digest_low")


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(name: str) -> Column:
    """Replace NaN with null. Spark treats NaN as greater than any other number, which distorts comparisons."""
    return nanvl(name, lit(None))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(" \t\n\r\f\v"))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def row_digest(columns: list[str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as the two ``DIGEST_COLUMNS``, to avoid shuffling wide rows.

    Spark's hash functions skip nulls, so ``(1, null)`` and ``(null, 1)`` would collide. To prevent this,
    each value is preceded by a null indicator.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return [
        expr(f"xxhash64('{digest_col}', {hash_args}) AS {digest_col}")
        for digest_col in DIGEST_COLUMNS
    ]
