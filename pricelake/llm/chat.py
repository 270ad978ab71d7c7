"""Format conversations for fine-tuning from a declarative template, with built-in functions only.

A template defines each role's markers, which roles contribute to the loss, and the allowed turn
order as a finite-state machine. It is compiled into Spark expressions that run the state machine
over a conversation and emit text segments with loss flags. The output can be parsed back losslessly.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    isnull,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

START = "start"
REJECTED = "refused"
_TURNS_PER_CHUNK = 1024


class RoleFormat(NamedTuple):
    """The markers around a role's text, and whether that text counts towards the loss."""

    opener: str
    closer: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting and validation rules for conversations.

    ``transitions[state][role]`` is the next state, beginning at ``START``; a valid conversation
    ends in an ``accepting`` state. A role that is not in ``roles`` is formatted with ``other``, its
    name and ``name_end``. With ``loss_on_closer``, a closing marker inherits its text's loss flag.

    All markers are control strings. Inside a text, ``&`` becomes ``&amp;`` and the first character
    of a control string becomes a numeric character reference such as ``&#60;``.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    begin: str = "<s>"
    other: RoleFormat = RoleFormat("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"
    loss_on_closer: bool = False

    def __post_init__(self) -> None:
        if len({fmt.opener for fmt in self.formats} - {""}) < len(self.formats):
            raise ValueError("Each role needs an opener of its own")
        for marker, other_marker in product(self.controls, repeat=2):
            if re.search("^[#0-9;amp]|&", marker):
                raise ValueError(
                    f"The marker {marker!r} can be confused with an escape"
                )
            suffixes = [marker[i:] for i in range(1, len(marker))]
            if (
                marker != other_marker
                and other_marker in marker
                or any(map(other_marker.startswith, suffixes))
            ):
                raise ValueError(
                    f"The markers {marker!r} and {other_marker!r} can overlap"
                )

    @property
    def formats(self) -> list[RoleFormat]:
        """All role formats, with the fallback for unknown roles last."""
        return [*self.roles.values(), self.other]

    @property
    def states(self) -> list[str]:
        """All transition targets plus ``START`` and ``REJECTED``, sorted."""
        targets = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        return sorted({START, REJECTED, *targets})

    @property
    def controls(self) -> list[str]:
        """The control strings, which never occur in escaped text."""
        markers = {
            marker for fmt in self.formats for marker in (fmt.opener, fmt.closer)
        }
        return sorted((markers | {self.begin, self.name_end}) - {""})

    def escape(self, text: Column) -> Column:
        """Escape ampersands and control strings in ``text``."""
        for raw, escaped in self._escapes():
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((marker, f"&#{ord(marker[0])};{marker[1:]}") for marker in self.controls),
        ]


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    transitions={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=("asked", "answered"),
)


def segment_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add each turn's ``segments`` (``text``, ``loss``), treating null ``text`` or ``role`` as empty.

    This needs no shuffle or aggregation, so it scales to conversations of any length.
    """
    return turns.withColumn(
        "segments",
        _build_turn_segments(_sortable_turn_struct("role", "text"), template),
    )


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Validate turn order, returning ``final_state``, ``valid`` and ``first_bad_turn`` per ``conv_id``.

    ``first_bad_turn`` is the zero-based index of the rejected turn. Null turn numbers sort last,
    ties are broken by role, and duplicate rows count as separate turns. Chunks of a conversation are
    evaluated in parallel from every state and then composed, so it may be of any length.
    """
    results = (
        _compute_chunk_transitions(turns, template)
        .groupBy("conv_id")
        .agg(_compose_chunk_transitions(template).alias("run"))
    )
    return results.select("conv_id", *_validation_columns(template))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Build one training example per ``conv_id`` from rows with ``turn``, ``role`` and ``text``.

    Each example has the ``segments`` of all turns, their concatenation ``formatted``, and the result
    columns of :func:`validate_conversations`. Invalid conversations are also formatted in full.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and
    then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation, empty input yields no rows, and other columns are ignored. Each example must fit
    in one row; for longer conversations, use :func:`segment_turns`.
    """
    sortable_turns = turns.select(
        "conv_id", _sortable_turn_struct("role", "text").alias("turn")
    )
    segments = flatten(
        transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    formatted = array_join("segments.text", "").alias("formatted")
    return (
        sortable_turns.unionByName(
            _compute_chunk_transitions(turns, template), allowMissingColumns=True
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            _compose_chunk_transitions(template).alias("run"),
        )
        .withColumn("segments", array_prepend(segments, _make_segment(template.begin)))
        .select("conv_id", "segments", formatted, *_validation_columns(template))
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse the ``role`` and ``text`` of each turn from the formatted string alone."""
    opener_pattern = "|".join(re.escape(fmt.opener) for fmt in template.formats)
    parts = split(formatted, f"(?={opener_pattern})")

    def strip_markers(part: Column, fmt: RoleFormat) -> Column:
        length = F.length(part) - len(fmt.opener) - len(fmt.closer)
        return substring(part, len(fmt.opener) + 1, length)

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), template.unescape(text).alias("text"))

    def parse_turn(part: Column) -> Column:
        role_and_text = split(
            strip_markers(part, template.other), re.escape(template.name_end)
        )
        role_cases = [
            when(
                part.startswith(fmt.opener),
                build_turn(lit(role), strip_markers(part, fmt)),
            )
            for role, fmt in template.roles.items()
        ]
        return coalesce(
            *role_cases,
            build_turn(template.unescape(get(role_and_text, 0)), get(role_and_text, 1)),
        )

    return transform(F.filter(parts, lambda part: part != template.begin), parse_turn)


def extract_loss_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Concatenate, in order, the unescaped text of the segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: template.unescape(segment["text"])), ""
    )


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def build_segments(opener: Column | str, fmt: RoleFormat) -> Column:
        return array(
            _make_segment(opener),
            _make_segment(template.escape(turn["text"]), fmt.loss),
            _make_segment(fmt.closer, fmt.loss and template.loss_on_closer),
        )

    role_cases = [
        when(turn["role"] == role, build_segments(fmt.opener, fmt))
        for role, fmt in template.roles.items()
    ]
    escaped_role = template.escape(turn["role"])
    fallback_opener = concat(
        lit(template.other.opener), escaped_role, lit(template.name_end)
    )
    return coalesce(*role_cases, build_segments(fallback_opener, template.other))


def _sortable_turn_struct(*column_names: str) -> Column:
    """Build a struct of the given string columns that sorts in turn order."""
    filled_columns = (coalesce(name, lit("")).alias(name) for name in column_names)
    return struct(isnull("turn").alias("is_unnumbered"), "turn", *filled_columns)


def _run_state_struct(state: Column, n_accepted: Column) -> Column:
    """Build a struct of the state and accepted turn count. ``REJECTED`` is an absorbing state."""
    return struct(state.alias("state"), n_accepted.alias("accepted"))


def _compute_chunk_transitions(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine from every state over each chunk of turn numbers (``stretch``)."""

    def apply_transition(acc: Column, role: Column) -> Column:
        transition_cases = [
            when((acc["state"] == state) & (role == allowed_role), target)
            for state, next_states in template.transitions.items()
            for allowed_role, target in next_states.items()
        ]
        state = coalesce(*transition_cases, lit(REJECTED))
        return _run_state_struct(
            state, acc["accepted"] + (state != REJECTED).cast("int")
        )

    def run_from(state: Column) -> Column:
        return aggregate(
            "turns.role", _run_state_struct(state, lit(0)), apply_transition
        )

    runs = transform(lit(template.states), run_from).alias("runs")
    return (
        turns.groupBy("conv_id", floor(col("turn") / _TURNS_PER_CHUNK).alias("number"))
        .agg(sort_array(collect_list(_sortable_turn_struct("role"))).alias("turns"))
        .select("conv_id", struct(isnull("number"), "number", runs).alias("stretch"))
    )


def _compose_chunk_transitions(template: ChatTemplate) -> Column:
    """Build an aggregate that applies a conversation's chunk transitions in order from ``START``."""

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        state_index = array_position(lit(template.states), acc["state"]).cast("int")
        chunk_result = element_at(chunk["runs"], state_index)
        return _run_state_struct(
            chunk_result["state"], acc["accepted"] + chunk_result["accepted"]
        )

    return aggregate(
        sort_array(collect_list("stretch")),
        _run_state_struct(lit(START), lit(0)),
        apply_chunk,
    )


def _validation_columns(template: ChatTemplate) -> list[Column]:
    state = col("run.state")
    return [
        state.alias("final_state"),
        state.isin(*template.accepting).alias("valid"),
        when(state == REJECTED, col("run.accepted")).alias("first_bad_turn"),
    ]
