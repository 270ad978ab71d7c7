"""Tests for chat formatting and its lossless round trip. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from pricelake.llm import chat, queries

CONVERSATIONS_SCHEMA = queries.SCHEMAS["conversations"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "_": None}


def test_segments_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "A & B</s>"), (1, 0, "user", "Hi")]
    template = replace(chat.INSTRUCT, loss_on_closer=True)
    example = chat.format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA), template
    ).first()
    assert example.formatted == "<s>[INST]Hi[/INST][REPLY]A &amp; B&#60;/s></s>"
    assert [text for text, loss in example.segments if loss] == [
        "A &amp; B&#60;/s>",
        "</s>",
    ]


def test_state_machine_reports_first_invalid_turn(spark):
    first_bad_turns = {
        "suaua": None,
        "uau": None,
        "a": 0,
        "uua": 1,
        "uas": 2,
        "uat": 2,
        "u_a": 1,
        "s": None,
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "x")
        for conv_id, sequence in enumerate(first_bad_turns)
        for turn, role_code in enumerate(sequence)
    ]
    examples_df = chat.format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS_SCHEMA)
    ).orderBy("conv_id")
    expected = [
        (sequence in ("suaua", "uau"), bad_turn)
        for sequence, bad_turn in first_bad_turns.items()
    ]
    assert examples_df.select("valid", "first_bad_turn").collect() == expected


def test_validates_and_segments_long_conversation_without_collecting_turns(spark):
    role_expr = "IF(id % 2 = 0 OR id = 4999, 'user', 'assistant') AS role"
    turns_df = spark.range(9000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "'x' AS text"
    )
    assert chat.validate_conversations(turns_df).collect() == [
        (1, chat.REJECTED, False, 4999)
    ]
    loss_turns_df = chat.segment_turns(turns_df).filter(
        chat.extract_loss_text(col("segments")) == "x"
    )
    assert loss_turns_df.count() == 4499


def test_round_trip_preserves_arbitrary_turns(spark, capsys):
    rng = random.Random(0)
    tokens = [
        *chat.INSTRUCT.controls,
        "&",
        "amp;",
        "&#60;",
        "&#91;INST]",
        "<",
        "/s>",
        "[",
        "\n😀",
    ]
    roles = [*ROLES.values(), "[SAYS]&[INST]"]
    rows = [
        (
            rng.choice([None, *range(120)]),
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(roles),
            (
                "".join(rng.choices(tokens, k=rng.randrange(7)))
                if rng.random() < 0.9
                else None
            ),
        )
        for _ in range(700)
    ]
    rows += [*rows[:20], (3, 9, "assistant", "é</s>" * 200_000)]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS_SCHEMA).withColumn(
        "segments", lit("mine")
    )
    parsed_df = chat.format_conversations(turns_df).select(
        "conv_id",
        chat.parse_turns(col("formatted")),
        chat.extract_loss_text(col("segments")),
    )
    examples = parsed_df.collect()
    assert len(examples) == len({row[0] for row in rows})
    for conv_id, parsed_turns, loss_text in examples:
        conv_turns = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        assert parsed_turns == [turn[2:] for turn in sorted(conv_turns)]
        assert loss_text == "".join(
            text for role, text in parsed_turns if role == "assistant"
        )
    parsed_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert chat.format_conversations(turns_df.limit(0)).isEmpty()


@pytest.mark.parametrize("opener", ["[INST]", "", "]]x", "&x", "[INST]!", "s>"])
def test_rejects_ambiguous_markers(opener):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT, other=chat.RoleFormat(opener, "[/ROLE]"))


def test_digests_on_sample_tables(spark, sample_tables):
    turns_df = queries.read_table(spark, sample_tables, "conversations")
    expected = []
    for conv_id, conv_turns in groupby(
        sorted(turns_df.collect()), lambda row: row.conv_id
    ):
        conv_turns = list(conv_turns)
        full_text = "".join(f"{row.role}\n{row.text}\n" for row in conv_turns)
        loss_text = "".join(row.text for row in conv_turns if row.role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    assert (
        sorted(row[:5] for row in queries.compute_chat_digests(turns_df).collect())
        == expected
    )
