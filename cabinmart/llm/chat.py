"""Format conversations for fine-tuning using only built-in Spark functions.

A template defines each role's markers, which roles contribute to the loss, and a finite-state machine of valid
turn orders. To support conversations of any length, turns are processed in blocks. Each block is reduced to a map
from start state to end state, and only these maps are grouped by conversation and applied in block order.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REJECTED_STATE = "rejected"
_ESCAPE = "\\"


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether the text and closing marker are included in the loss mask."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role formats and the state machine that validates turn order.

    `transitions` maps a state and role to the next state; undefined transitions go to the terminal 'rejected' state.
    Roles missing from `roles` use the `other` format, with the role name and `name_end` prepended to the text.
    """

    roles: Mapping[str, RoleFormat]
    other: RoleFormat
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: Sequence[str]

    def __post_init__(self):
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or _ESCAPE in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"The marker {marker!r} is too short, holds a backslash or overlaps {other!r}"
                )
        if len({fmt.opening for fmt in self.formats}) < len(self.formats):
            raise ValueError("Each role needs its own opening marker")

    @property
    def formats(self) -> list[RoleFormat]:
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        return sorted(
            {
                self.name_end,
                *(
                    marker
                    for fmt in self.formats
                    for marker in (fmt.opening, fmt.closing)
                ),
            }
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    other=RoleFormat("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="new",
    accepting=("answered",),
)


def format_blocks(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    block_turns: int = 256,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows into one row per `block` of `block_turns` turn numbers.

    `segments` holds the `text` and `loss` flag of each marker and escaped text. `n_blocks`, `final_state`,
    `in_order` (all transitions are valid) and `is_complete` (the final state is accepting) describe the whole
    conversation. Conversations with an invalid turn order are flagged but still formatted.

    Rows are sorted by turn (nulls first), role and text; duplicate rows are kept as separate turns. A null role or
    text is treated as an empty string, and rows with a null id form one conversation. Other columns are ignored.
    """
    keyed_turns = turns.select(
        F.struct("conv_id", F.floor(F.col("turn") / block_turns).alias("block")).alias(
            "place"
        ),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    blocks = keyed_turns.groupBy("place").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    final_states = _run_state_machine(keyed_turns, template)
    return blocks.join(final_states, "place").select(
        "place.*",
        F.flatten(
            F.transform("turns", lambda turn: _build_segments(turn, template))
        ).alias("segments"),
        "n_blocks",
        "final_state",
        (F.col("final_state") != _REJECTED_STATE).alias("in_order"),
        F.col("final_state").isin(list(template.accepting)).alias("is_complete"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    block_turns: int = 256,
) -> DataFrame:
    """Like `format_blocks`, but return one row per conversation with its full `formatted` text.

    Only multi-block conversations need another shuffle. Use `format_blocks` if they are too large for a single row.
    """
    blocks = format_blocks(turns, template, block_turns)
    group_cols = ["conv_id", "final_state", "in_order", "is_complete"]
    merged_segments = F.flatten(_collect_sorted("block", "segments")["segments"]).alias(
        "segments"
    )
    multi_block = (
        blocks.where(F.col("n_blocks") > 1).groupBy(group_cols).agg(merged_segments)
    )
    conversations = (
        blocks.where(F.col("n_blocks") == 1)
        .select(*group_cols, "segments")
        .unionByName(multi_block)
    )
    return conversations.withColumn("formatted", F.array_join("segments.text", ""))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        def strip_opening(fmt: RoleFormat) -> Column:
            return F.substr(turn, F.lit(len(fmt.opening) + 1))

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        name, text = (
            F.split_part(
                strip_opening(template.other), F.lit(template.name_end), F.lit(i)
            )
            for i in (1, 2)
        )
        parsed = build_turn(unescape(name), text)
        for role, fmt in template.roles.items():
            parsed = F.when(
                turn.startswith(fmt.opening),
                build_turn(F.lit(role), strip_opening(fmt)),
            ).otherwise(parsed)
        return parsed

    closing_pattern = "|".join(re.escape(fmt.closing) for fmt in template.formats)
    return F.transform(
        F.array_remove(F.split(formatted, closing_pattern), ""), parse_turn
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the segments that contribute to the loss."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double existing backslashes, then escape every marker by inserting a backslash after its first character."""
    text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
    for marker in template.markers:
        text = F.replace(text, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.when(
        text.contains(_ESCAPE), F.regexp_replace(text, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _literal_map(entries: Mapping[str, object]) -> Column:
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def _run_state_machine(keyed_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each block key (`place`) with its conversation's `n_blocks` and `final_state`, without reading `text`."""
    transitions = _literal_map(
        {
            state: _literal_map(targets)
            for state, targets in template.transitions.items()
        }
    )

    def get_next_state(state: Column, role: Column) -> Column:
        return F.coalesce(transitions[state][role], F.lit(_REJECTED_STATE))

    block_roles = keyed_turns.groupBy("place").agg(
        _collect_sorted("turn", "role")["role"].alias("roles")
    )
    end_states = F.transform_values(
        transitions, lambda state, _: F.aggregate("roles", state, get_next_state)
    )
    summaries = block_roles.select(
        "place.*", "place", F.map_entries(end_states).alias("leads_to")
    )
    conversations = summaries.groupBy("conv_id").agg(
        _collect_sorted("block", "place", "leads_to").alias("blocks")
    )
    final_state = F.aggregate(
        "blocks.leads_to",
        F.lit(template.start),
        lambda state, block: F.coalesce(
            F.map_from_entries(block)[state], F.lit(_REJECTED_STATE)
        ),
    )
    result = conversations.select(
        "blocks.place",
        F.size("blocks").alias("n_blocks"),
        final_state.alias("final_state"),
    )
    return result.withColumn("place", F.explode("place"))


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    def format_turn(fmt: RoleFormat, opening: Column) -> Column:
        parts = [(opening, False), (escape(turn["text"], template), fmt.learn_text)]
        parts.append((F.lit(fmt.closing), fmt.learn_closing))
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in parts
            )
        )

    fallback_opening = F.concat(
        F.lit(template.other.opening),
        escape(turn["role"], template),
        F.lit(template.name_end),
    )
    segments = format_turn(template.other, fallback_opening)
    for role, fmt in template.roles.items():
        segments = F.when(
            turn["role"] == role, format_turn(fmt, F.lit(fmt.opening))
        ).otherwise(segments)
    return segments
