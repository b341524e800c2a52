"""Tests for chat formatting. All conversation turns are synthetic."""

import dataclasses
import random

import pytest
from pyspark.sql import functions as F

from cabinmart.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    format_blocks,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.compare import collect_by_key

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns_df(spark, role_sequences):
    rows = [
        (conv_id, turn, ROLES[role], "hi")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    return spark.createDataFrame(rows, TURN_SCHEMA)


def parse_formatted_chats(formatted):
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_loss_text(F.col("segments")),
        }
    )
    return {
        row.conv_id: ([tuple(turn) for turn in row.turns], row.loss)
        for row in parsed.collect()
    }


def test_loss_mask_includes_only_assistant_text(spark):
    formatted = format_conversations(make_turns_df(spark, ["sua"]))
    (row,) = formatted.collect()

    assert row.formatted == "<<SYS>>hi<</SYS>>[INST]hi[/INST]<s>hi</s>"
    assert [segment.loss for segment in row.segments] == [False] * 7 + [True, False]


@pytest.mark.parametrize("block_turns", [2, 256])
def test_state_machine_validates_role_order_across_blocks(spark, block_turns):
    expected_states = {
        "suaua": "answered",
        "uau": "asked",
        "uata": "answered",
        "au": "rejected",
        "uaaua": "rejected",
        "uasua": "rejected",
        "uxa": "rejected",
        "ua" * 300: "answered",
        "ua" * 128 + "a" + "ua" * 9: "rejected",
    }
    formatted = format_conversations(
        make_turns_df(spark, expected_states), block_turns=block_turns
    )

    assert collect_by_key(
        formatted,
        "conv_id",
        "final_state",
        "in_order",
        "is_complete",
        F.size("segments"),
    ) == {
        conv_id: (state, state != "rejected", state == "answered", 3 * len(roles))
        for conv_id, (roles, state) in enumerate(expected_states.items())
    }


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "é😀",
        "$1",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice([*ROLES.values(), generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(9)
        ]
        for conv_id in range(60)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]

    assert parse_formatted_chats(
        format_conversations(
            spark.createDataFrame(rows[::-1], TURN_SCHEMA), block_turns=4
        )
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, None, None, "?"),
        (None, -5, "assistant", long_text),
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"segments": F.lit(1), "place": F.lit(2)}
    )

    assert parse_formatted_chats(format_conversations(turns)) == {
        1: (
            [
                ("", "?"),
                ("user", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
            ],
            "aab",
        ),
        None: ([("assistant", long_text)], long_text),
    }
    assert format_conversations(turns.where("conv_id = 2")).collect() == []


def test_formats_long_conversation_in_blocks_without_python_udfs(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(5000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role")
    )
    blocks = format_blocks(turns.withColumn("text", F.lit("hi")))

    actual = {
        (row.n_blocks, row.is_complete, len(row.segments) <= 3 * 256)
        for row in blocks.collect()
    }
    assert actual == {(20, True, True)}
    assert "Python" not in blocks._jdf.queryExecution().executedPlan().toString()


def test_template_can_include_closing_marker_in_loss(spark):
    roles = {
        **INSTRUCTION_TEMPLATE.roles,
        "assistant": RoleFormat("<|bot|>", "<|end|>", True, True),
    }
    formatted = format_conversations(
        make_turns_df(spark, ["ua"]),
        dataclasses.replace(INSTRUCTION_TEMPLATE, roles=roles),
    )

    assert (
        formatted.select(extract_loss_text(F.col("segments"))).first()[0] == "hi<|end|>"
    )


@pytest.mark.parametrize("marker", ["#", "###", "<\\n>", "INST"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="marker"):
        dataclasses.replace(INSTRUCTION_TEMPLATE, name_end=marker)
