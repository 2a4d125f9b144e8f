"""Render conversations as training text with round-trip validation, using only Spark SQL expressions.

The grammar is::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

where neither role nor text contains ``<|``, the prefix of every control token, and a role has no line feed.
The parser decodes ``&lt;|``, ``&#10;`` and ``&amp;`` as ``<|``, a line feed and ``&``. A turn is written verbatim
if it round-trips through the parser. Otherwise its text is escaped and, if that is not enough, its role too.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from samplelake.operators.numbering import with_group_row_number
from samplelake.workspace import materialize

CONTROL_PREFIX = "<|"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# (literal, escape sequence) pairs, in the order they are applied.
TEXT_ESCAPES = (("&", "&amp;"), (CONTROL_PREFIX, "&lt;|"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", "&#10;"))


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Render rows ``(conv_id, turn, role, text)`` as ``(conv_id, part, n_parts, formatted, loss_spans)``.

    ``loss_spans`` is the loss mask: the ``start`` and ``stop`` offsets, in code points of ``formatted``, of each
    ``trained_role`` text. The output is parsed back, and the job fails if it differs from the input turns.

    To bound row size, conversations are split into parts of at most ``turns_per_part`` turns, even when many
    rows share a turn number. Parts are numbered from 0, and a typical conversation has only one.

    A null text or role is treated as empty. Rows with a null turn sort last, in separate parts. Ties are broken
    by role and then text, and duplicate rows are kept as repeated turns. Rows with a null id form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    key = struct("conv_id", floor(turn_number / turns_per_part).alias("stretch")).alias(
        "key"
    )
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    keyed_df = turns_df.select(
        key,
        struct(
            turn_number.alias("number"), _turn_struct(role, text).alias("turn")
        ).alias("numbered"),
    )

    rendered_df = _split_into_parts(keyed_df, turns_per_part).withColumn(
        "formatted", array_join(transform("turns", _render_lossless_turn), "")
    )
    parsed_df = rendered_df.withColumn("parsed", _parse_with_lengths(col("formatted")))
    round_trip_error = raise_error(
        format_string(
            "conversation %s does not parse back into its turns", "key.conv_id"
        )
    )
    return parsed_df.select(
        "key.conv_id",
        "part",
        "n_parts",
        when(col("parsed.turn") == col("turns"), col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        _compute_loss_spans(col("parsed"), trained_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into unescaped ``(role, text)`` turns. Malformed turns are null."""
    return _parse_with_lengths(formatted)["turn"]


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _split_into_parts(keyed_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into ``(key, part, n_parts, turns)`` rows.

    Each bucket of ``turns_per_part`` turn numbers is one part, unless duplicate turn numbers make it oversized.
    """
    conversation_window = Window.partitionBy("key.conv_id")
    part_offset = F.sum("pieces").over(
        conversation_window.orderBy("key.stretch")
    ) - col("pieces")
    buckets_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / turns_per_part).alias("pieces")
    )
    buckets_df = buckets_df.withColumns(
        {"part": part_offset, "n_parts": F.sum("pieces").over(conversation_window)}
    )
    buckets_df = materialize(buckets_df.filter("n_parts > 1"))
    oversized_df = buckets_df.filter("pieces > 1")

    sorted_turns = sort_array(collect_list("numbered"))["turn"].alias("turns")
    unsplit_df = (
        keyed_df.join(oversized_df, "key", "left_anti")
        .groupBy("key")
        .agg(sorted_turns)
        .join(buckets_df, "key", "left")
    )

    # ``copy`` only breaks ties between identical turns. It is materialized so that task retries see the same values.
    turn_with_tiebreaker = col("numbered").withField(
        "copy", monotonically_increasing_id()
    )
    ranked_df = with_group_row_number(
        materialize(
            keyed_df.join(oversized_df, "key").withColumn(
                "numbered", turn_with_tiebreaker
            )
        ),
        ["key"],
        "numbered",
    )
    split_df = ranked_df.groupBy(
        "key", expr(f"part + (number - 1) div {turns_per_part} AS part"), "n_parts"
    ).agg(sorted_turns)
    return split_df.unionByName(
        unsplit_df.drop("pieces").fillna({"part": 0, "n_parts": 1})
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape(content: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for literal, escaped in escapes:
        content = replace(content, lit(literal), lit(escaped))
    return content


def _unescape(content: Column) -> Column:
    for literal, escaped in reversed(ROLE_ESCAPES):
        content = replace(content, lit(escaped), lit(literal))
    return content


def _render_lossless_turn(turn: Column) -> Column:
    """Render a turn with the least escaping needed to round-trip through the parser."""

    def render(role: Column, text: Column) -> Column:
        return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))

    escaped_text = _escape(turn["text"], TEXT_ESCAPES)
    candidates = (
        render(turn["role"], turn["text"]),
        render(turn["role"], escaped_text),
    )
    valid_candidates = (
        when(parse_turns(candidate) == array(turn), candidate)
        for candidate in candidates
    )
    return coalesce(
        *valid_candidates, render(_escape(turn["role"], ROLE_ESCAPES), escaped_text)
    )


def _parse_with_lengths(formatted: Column) -> Column:
    """Parse each turn, along with the lengths of its role and text before unescaping."""

    def parse_segment(segment: Column) -> Column:
        content = substring_index(segment, CONTROL_PREFIX, 1)
        role = substring_index(content, "\n", 1)
        text = substr(content, length(role) + 2)
        lengths = (length(role).alias("role_chars"), length(text).alias("text_chars"))
        is_well_formed = content.contains("\n") & (
            segment == concat(content, lit(TURN_END))
        )
        return when(
            is_well_formed,
            struct(
                _turn_struct(_unescape(role), _unescape(text)).alias("turn"), *lengths
            ),
        )

    segments = F.filter(
        split(formatted, re.escape(TURN_START)), lambda _, index: index > 0
    )
    return when(
        (formatted == "") | formatted.startswith(TURN_START),
        transform(segments, parse_segment),
    )


def _compute_loss_spans(parsed: Column, trained_role: str) -> Column:
    def accumulate_spans(acc: Column, parsed_turn: Column) -> Column:
        start = acc["offset"] + len(TURN_START) + parsed_turn["role_chars"] + 1
        stop = start + parsed_turn["text_chars"]
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(
            parsed_turn["turn"]["role"] == trained_role, appended_spans
        ).otherwise(acc["spans"])
        return struct((stop + len(TURN_END)).alias("offset"), spans.alias("spans"))

    initial_value = struct(lit(0), array()).cast(
        "struct<offset: int, spans: array<struct<start: int, stop: int>>>"
    )
    return aggregate(parsed, initial_value, accumulate_spans)["spans"]
