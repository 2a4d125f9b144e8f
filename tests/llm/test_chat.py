"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import random

from pyspark.sql.functions import col, lit

from samplelake.llm.chat import format_conversations, extract_masked_text, parse_turns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_and_collect(spark, rows: list[tuple], **options) -> list:
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: lit(1) for name in ("key", "part", "formatted")}
    )
    parts = format_conversations(turns, **options).withColumn(
        "turns", parse_turns(col("formatted"))
    )
    parts = parts.withColumn(
        "loss", extract_masked_text(col("formatted"), col("loss_spans"))
    ).collect()
    return sorted(parts, key=lambda part: (part.conv_id or 0, part.part))


def test_plain_turns_are_not_escaped_and_loss_mask_covers_assistant_text(spark):
    [part] = render_and_collect(
        spark, [(1, 1, "assistant", "😀 R&D <b>"), (1, 0, "user", "Hi\n")]
    )
    assert (
        part.formatted
        == "<|im_start|>user\nHi\n<|im_end|>\n<|im_start|>assistant\n😀 R&D <b><|im_end|>\n"
    )
    assert [part.formatted[start:stop] for start, stop in part.loss_spans] == [
        "😀 R&D <b>"
    ]


def test_injected_special_tokens_and_escapes_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "assistant",
        "\n",
        "<",
        "|",
        "&",
        "&amp;",
        "&lt;",
        "&#10;",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (n // 4, n % 4, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(1200)
    ]
    for part in render_and_collect(spark, rows):
        turns = [row[2:] for row in rows[4 * part.conv_id : 4 * part.conv_id + 4]]
        assert part.turns == turns
        assert part.formatted.count("<|") == 8
        assert part.loss == "".join(text for role, text in turns if role == "assistant")


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é<|" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    parts = render_and_collect(
        spark, [*rows, (1, 1, None, None), (None, 0, "assistant", long_text)]
    )
    assert [(part.conv_id, part.n_parts, part.turns) for part in parts] == [
        (None, 1, [("assistant", long_text)]),
        (1, 2, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]),
        (1, 2, [("user", "last")]),
    ]


def test_long_conversation_splits_losslessly_into_bounded_parts(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(50)
    ]
    [unsplit], parts = render_and_collect(spark, rows), render_and_collect(
        spark, rows, turns_per_part=8
    )
    assert (
        len(parts) == 7
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )


def test_duplicate_turn_numbers_split_into_bounded_parts(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tied_rows = [(1, 3, "user", f"text {n:02}") for n in range(30)]
    rows = [
        (1, 0, "user", "first"),
        *tied_rows,
        (1, 9, "user", "later"),
        *[(1, None, "assistant", "same")] * 41,
    ]
    other_conversation, *parts = render_and_collect(
        spark, [*rows[::-1], (0, 0, "user", "alone")], turns_per_part=8
    )
    assert (other_conversation.part, other_conversation.n_parts) == (0, 1)
    assert [(part.part, part.n_parts) for part in parts] == [
        (index, 11) for index in range(11)
    ]
    assert max(len(part.turns) for part in parts) == 8
    assert [turn for part in parts for turn in part.turns] == [row[2:] for row in rows]


def test_parser_rejects_malformed_input(spark):
    texts = [
        "stray<|im_start|>user\nx<|im_end|>\n",
        "<|im_start|>user\nunclosed",
        "<|im_start|>no body<|im_end|>\n",
    ]
    parsed = spark.createDataFrame([(text,) for text in texts], "text string").select(
        parse_turns(col("text"))
    )
    assert [row[0] for row in parsed.collect()] == [None, [None], [None]]


def test_empty_input_and_no_python_udfs_in_plan(spark, capsys):
    formatted = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    formatted.explain()
    plan = capsys.readouterr().out
    assert formatted.collect() == [] and "Python" not in plan and "Arrow" not in plan
