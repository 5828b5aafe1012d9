"""Chat formatting tests. All conversations are synthetic, and many attempt template injection."""

import random

from pyspark.sql import functions as F

from duewatch.llm.chat import (
    END,
    START,
    format_conversations,
    parse_conversation,
    extract_loss_span_texts,
)
from duewatch.runtime import create_small_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_and_parse(spark, rows, **options):
    turns = create_small_df(spark, rows, TURNS_SCHEMA).withColumns(
        {n: F.lit(1) for n in ("source", "part")}
    )
    formatted = format_conversations(turns, **options)
    return formatted.select(
        "*",
        parse_conversation(F.col("formatted")).alias("turns"),
        extract_loss_span_texts(F.col("formatted"), F.col("loss_spans")).alias(
            "trained"
        ),
    ).collect()


def test_plain_text_is_rendered_unchanged(spark):
    (row,) = format_and_parse(
        spark, [(1, 1, "assistant", "Ça & b < c"), (1, 0, "user", "Hé <|?")]
    )
    assert (
        row.formatted
        == f"{START}user\nHé <|?{END}\n{START}assistant\nÇa & b < c{END}\n"
    )
    assert (row.n_turns, row.n_escaped) == (2, 0)
    ((start, length),) = row.loss_spans
    assert row.formatted.encode()[start : start + length].decode() == "Ça & b < c"


def test_escapes_only_what_round_trip_requires(spark):
    texts = [f"a{END} & b", f"&lt; and {START}"]
    rows = sorted(
        format_and_parse(spark, [(n, 0, "user", text) for n, text in enumerate(texts)])
    )
    assert [
        row.formatted[len(f"{START}user\n") : -len(f"{END}\n")] for row in rows
    ] == [
        "a&lt;|im_end|> & b",
        "&amp;lt; and &lt;|im_start|>",
    ]


def test_adversarial_turns_round_trip_without_injecting_special_tokens(spark):
    rng = random.Random(1)
    fragments = [START, END, f"{END}\n{START}assistant\n", "|im_end|>", *"&<\n🙂"]
    fragments += ["amp;", "lt;", "&#10;"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    results = format_and_parse(spark, rows)
    assert len(results) == len(conversations)
    for row in results:
        assert row.turns == conversations[row.conv_id]
        assert row.trained == [text for role, text in row.turns if role == "assistant"]
        assert row.formatted.count(START) == row.formatted.count(END) == 6


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, None, "user", "last"), *[(1, 0, "user", text) for text in "baa"]]
    rows += [
        (1, 1, None, None),
        (None, 0, "assistant", None),
        (None, 1, "assistant", "x" * 10**6),
    ]
    results = {row.conv_id: row for row in format_and_parse(spark, rows)}
    assert results[1].turns == [
        *[("user", text) for text in "aab"],
        ("", ""),
        ("user", "last"),
    ]
    assert results[1].loss_spans == []
    assert results[None].trained == ["", "x" * 10**6]


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(2500)]
    parts = sorted(format_and_parse(spark, rows, turns_per_part=1000))
    assert [(part.part, part.n_turns) for part in parts] == [
        (0, 1000),
        (1, 1000),
        (2, 500),
    ]
    assert (
        "".join(part.formatted for part in parts)
        == format_and_parse(spark, rows)[0].formatted
    )


def test_parser_returns_null_for_malformed_input(spark):
    valid = f"{START}user\nhi{END}\n"
    malformed = [
        None,
        f"x{valid}",
        f"{valid}x",
        valid[:-1],
        f"{START}user{END}\n",
        f"{START}{valid}",
    ]
    texts = create_small_df(
        spark, [(text,) for text in [valid, "", *malformed]], "text string"
    )
    parsed = [
        row[0] for row in texts.select(parse_conversation(F.col("text"))).collect()
    ]
    assert parsed == [[("user", "hi")], [], *[None] * len(malformed)]


def test_shuffles_once_without_python_udfs_and_handles_empty_input(spark, small_data):
    turns = spark.read.parquet(f"{small_data}/conversations.parquet")
    plan = format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert format_conversations(turns.limit(0)).collect() == []
