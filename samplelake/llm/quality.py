"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text."""

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from samplelake.llm.corpus import utf8_bytes, make_scalar_udf, with_struct_fields

SYMBOLS = b"#*$%&|<>"

# Sentence terminators in Latin, Chinese, Arabic and Indic scripts, and the closing punctuation that may follow them.
SENTENCE_ENDS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"'”’»)]"

# Separators used in navigation menus and breadcrumbs.
SEPARATORS = frozenset(
    mark.encode() for mark in ("|", "||", ">", ">>", "/", "::", "»", "›", "·", "•")
)

# Phrases typical of legal notices, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "skip to content",
    "subscribe to our",
    "follow us on",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

REPORT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    clean_text string, removed_lines struct<navigation: long, boilerplate: long, punctuation: long>,
    lost_share double, kept boolean
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Document-level thresholds, followed by line-level thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_separator_share: float = 0.2
    max_notice_words: int = 30
    max_symbol_share: float = 0.15
    max_exclaimed_share: float = 0.5
    max_unfinished_share: float = 0.5


def clean_lines(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the ``REPORT_SCHEMA`` columns: metrics for the original ``text``, the cleaned text, and a ``kept`` flag.

    Words are split on ASCII whitespace and lines on line feeds. ``word_chars`` counts the code points in words,
    ``n_symbols`` the characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one,
    and ``n_repeat_words`` the words in any trigram that occurs more than once. ``base_failed`` is true if a
    document has too few words or too many repeated words.

    Blank lines are kept. Any other line is removed by the first rule that it fails:

    - boilerplate: it duplicates an earlier line, or is short and contains a boilerplate phrase;
    - navigation: too many of its words are separators, as in a menu;
    - punctuation: it has too many symbols or exclamation marks, or is mostly an unterminated sentence.

    ``kept`` is false if ``base_failed`` is true or ``lost_share``, the fraction of ``word_chars`` removed, is too high.
    A null text is treated as empty and is not kept. Every row is evaluated independently and returned with its
    other columns, except those that the report columns overwrite.
    """
    return with_struct_fields(
        documents,
        make_scalar_udf(
            documents.sparkSession, partial(_build_report, limits), REPORT_SCHEMA
        )(utf8_bytes()),
    )


def first_failed_rule(
    line: bytes, words: list[bytes], limits: QualityThresholds
) -> str | None:
    """Return the first rule that the line fails, or ``None``. Duplicate lines are not checked here."""
    text = line.decode(errors="replace").strip().rstrip(CLOSING_PUNCTUATION)
    if len(words) <= limits.max_notice_words and any(
        map(text.lower().__contains__, BOILERPLATE_PHRASES)
    ):
        return "boilerplate"
    separator_count = (
        0 if SEPARATORS.isdisjoint(words) else sum(word in SEPARATORS for word in words)
    )
    if separator_count > max(1, limits.max_separator_share * len(words)):
        return "navigation"
    unterminated_chars = (
        0 if text.endswith(":") else len(text) - 1 - max(map(text.rfind, SENTENCE_ENDS))
    )
    too_many_symbols = _symbols(line) > limits.max_symbol_share * len(text)
    too_many_exclamations = text.count("!") > max(
        1, limits.max_exclaimed_share * len(words)
    )
    return (
        "punctuation"
        if too_many_symbols
        or too_many_exclamations
        or unterminated_chars > limits.max_unfinished_share * len(text)
        else None
    )


def _build_report(limits: QualityThresholds, text: bytes) -> tuple:
    words = []
    kept_lines = []
    seen_lines = set()
    removed_counts = dict.fromkeys(LINE_RULES, 0)
    word_chars = removed_chars = n_dup_lines = 0
    for line in text.split(b"\n"):
        line_words = line.split()
        line_chars = len(b"".join(line_words).decode(errors="replace"))
        words += line_words
        word_chars += line_chars
        failed_rule = None
        if line_words:
            n_dup_lines += line in seen_lines
            failed_rule = (
                "boilerplate"
                if line in seen_lines
                else first_failed_rule(line, line_words, limits)
            )
            seen_lines.add(line)
        if failed_rule:
            removed_counts[failed_rule] += 1
            removed_chars += line_chars
        else:
            kept_lines.append(line)

    n_repeat_words = _count_repeated_words(words)
    base_failed = len(
        words
    ) < limits.min_words or 100 * n_repeat_words > limits.max_repeat_percent * len(
        words
    )
    lost_share = removed_chars / max(word_chars, 1)
    base_metrics = (
        len(words),
        word_chars,
        _symbols(text),
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )
    clean_text = b"\n".join(kept_lines).decode(errors="replace")
    return (
        *base_metrics,
        clean_text,
        removed_counts,
        lost_share,
        not base_failed and lost_share <= limits.max_lost_share,
    )


def _symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    if len(set(trigrams)) == len(trigrams):
        return 0
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
