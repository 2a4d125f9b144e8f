"""Synthetic text generators and a small corpus of edge-case documents."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñá ßö".split()

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "rank",
    "block",
    "id",
    "start",
    "spans",
    "score",
    "matches",
    "fingerprint",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words in twelve-word sentences. Different seeds share no word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 12 == 11 or i == num_words - 1)
        for i, word in enumerate(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicate texts, rows and IDs, repeated words and one very long text."""
    shared_passage = generate_text(1, 70)
    return [
        (5, f"{generate_text(2, 30)} {shared_passage} {generate_text(3, 30)}"),
        (-3, f"{generate_text(4, 11)}\n{shared_passage}"),
        (7, None),
        (8, ""),
        (9, " \t\n\r\v\f"),
        (10, "One"),
        (11, "Two WORDS"),
        (12, generate_text(5, 80)),
        (12, generate_text(5, 80)),
        (12, generate_text(6, 80)),
        (13, generate_text(5, 80)),
        (None, generate_text(6, 80)),
        (None, generate_text(7, 60)),
        (None, None),
        (14, "a" * 101),
        (15, "la " * 200),
        (16, f"{generate_text(8, 60)}\n{generate_text(9, 5)}\n{generate_text(8, 60)}"),
        (17, "日本語のテキスト😀\x00  İ " * 9),
        (2**40, f"{generate_text(10, 70_000)} {shared_passage}"),
    ]


def make_documents_df(
    spark, rows: list[tuple], extra_columns: tuple[str, ...] = CONFLICTING_COLUMNS
):
    """Build a DataFrame from ``(doc_id, text)`` rows, filling each extra column with its own name."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(columns | {name: pa.repeat(name, len(rows)) for name in extra_columns})
    )


def read_table_rows(snapshot: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a snapshot table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{snapshot}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def row_multiset(df) -> Counter:
    """Collect a DataFrame's rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def preserves_extra_columns(rows: list, *ignored_columns: str) -> bool:
    """Return whether the extra columns from ``make_documents_df`` are unchanged, apart from ``ignored_columns``."""
    return all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in ignored_columns
    )
