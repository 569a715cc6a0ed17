"""Format conversations for fine-tuning, with a loss mask, using built-in Spark functions.

A template defines each role's markers and a finite-state machine whose state is the previous turn's
role. Conversations are split into *parts* covering a bounded range of turn numbers, so even very
long ones are distributed across the cluster. Only the state carries over between parts.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    get,
    lag,
    last,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from txnlens.functions.columns import prevent_inlining

START = "<start>"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """Turn markers, loss mask settings and allowed previous states for a chat role."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and role transition rules for a chat format.

    ``other`` holds the markers for undeclared roles: before the role name, before the text, and
    after the text.
    """

    roles: Mapping[str, Role]
    begin: str = "<s>"
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape_char: str = "\\"

    def __post_init__(self):
        if len(set(self.openings)) < len(self.openings):
            raise ValueError("each role needs an opening marker of its own")
        for marker in self.markers:
            if (
                len(marker) < 2
                or len(self.escape_char) != 1
                or self.escape_char in marker
            ):
                raise ValueError(
                    f"{marker!r} can't be escaped with {self.escape_char!r}"
                )
            for other in self.markers:
                suffixes = (marker[i:] for i in range(other == marker, len(marker)))
                if any(
                    other.startswith(suffix) or suffix.startswith(other)
                    for suffix in suffixes
                ):
                    raise ValueError(
                        f"the markers {marker!r} and {other!r} can overlap"
                    )

    @property
    def openings(self) -> list[str]:
        return [*(role.opening for role in self.roles.values()), self.other[0]]

    @property
    def markers(self) -> list[str]:
        closings = (role.closing for role in self.roles.values())
        return sorted({self.begin, *self.openings, *closings, *self.other})

    def escape(self, text: Column) -> Column:
        """Double the escape character and insert it after the first character of every marker."""
        char = self.escape_char
        text = replace(text, lit(char), lit(2 * char))
        for marker in self.markers:
            text = replace(text, lit(marker), lit(marker[0] + char + marker[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        unescaped = regexp_replace(text, f"(?s){re.escape(self.escape_char)}(.)", "$1")
        return when(text.contains(self.escape_char), unescaped).otherwise(text)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        allowed = lit(False)
        for name, spec in self.roles.items():
            allowed |= (role == name) & state.isin(*spec.follows)
        return allowed

    def accepts(self, state: Column) -> Column:
        return state.isin(*(name for name, role in self.roles.items() if role.may_end))

    def _of_role(self, role: Column, field: str, fallback: Column) -> Column:
        for name, spec in self.roles.items():
            fallback = when(role == name, getattr(spec, field)).otherwise(fallback)
        return fallback

    def segments(self, turn: Column) -> Column:
        """Return a turn's opening marker, escaped text and closing marker, with loss flags."""
        role, no_loss = turn["role"], lit(False)
        before_name, before_text, after_text = map(lit, self.other)
        fallback_opening = concat(before_name, self.escape(role), before_text)
        return array(
            _segment(self._of_role(role, "opening", fallback_opening), no_loss),
            _segment(
                self.escape(turn["text"]), self._of_role(role, "loss_on_text", no_loss)
            ),
            _segment(
                self._of_role(role, "closing", after_text),
                self._of_role(role, "loss_on_closing", no_loss),
            ),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""

        def build_turn(
            role: Column, raw_turn: Column, opening: str, closing: str
        ) -> Column:
            text_length = length(raw_turn) - len(opening) - len(closing)
            text = self.unescape(substring(raw_turn, len(opening) + 1, text_length))
            return struct(role.alias("role"), text.alias("text"))

        def parse_turn(raw_turn: Column) -> Column:
            before_name, before_text, after_text = self.other
            name = substr(
                substring_index(raw_turn, before_text, 1), lit(len(before_name) + 1)
            )
            body = substring_index(raw_turn, before_text, -1)
            parsed = build_turn(self.unescape(name), body, "", after_text)
            for name, role in self.roles.items():
                candidate = build_turn(lit(name), raw_turn, role.opening, role.closing)
                parsed = when(raw_turn.startswith(role.opening), candidate).otherwise(
                    parsed
                )
            return parsed

        raw_turns = split(formatted, _build_lookahead_pattern(self.openings))
        return transform(
            F.filter(raw_turns, lambda text: text != self.begin), parse_turn
        )

    def loss_text(self, segments: Column) -> Column:
        """Concatenate and unescape the segments that contribute to the loss."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return self.unescape(array_join(loss_segments["text"], ""))


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": Role("[SYS]", "[/SYS]", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role(
            "[ANS]", "</s>", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    }
)


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _build_lookahead_pattern(markers: Iterable[str]) -> str:
    return f"(?={'|'.join(map(re.escape, markers))})"


def format_parts(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part`` (zero-based), ``n_parts``, ``segments`` (``text`` and ``loss``)
    and their concatenation ``formatted``. Each part also carries its conversation's validation
    results: ``n_misplaced`` counts invalid role transitions, and ``valid`` is true if there are
    none and the last role may end a conversation. Invalid conversations are still formatted.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last. Turns with the same number are all kept, ordered by role and text.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    keyed_turns = turns.select(
        struct("conv_id", (turn - pmod(turn, lit(TURNS_PER_PART))).alias("low")).alias(
            "key"
        ),
        turn.alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    parts = keyed_turns.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    begin = array(_segment(lit(template.begin), lit(False)))
    segments = concat(
        when(col("part") == 0, begin).otherwise(array()),
        flatten(transform("turns", template.segments)),
    )
    return (
        parts.join(_validate_transitions(keyed_turns, template), "key")
        .withColumn("segments", prevent_inlining(segments))
        .withColumn("formatted", array_join("segments.text", ""))
        .select(
            "key.conv_id",
            "part",
            "n_parts",
            "segments",
            "formatted",
            "n_misplaced",
            "valid",
        )
    )


def _validate_transitions(keyed_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role transitions within and between parts, without reading the text column."""
    roles = sort_array(collect_list(struct("turn", "role")))["role"]
    misplaced = F.filter(
        "roles", lambda role, i: (i > 0) & ~template.allows(get("roles", i - 1), role)
    )
    parts = (
        keyed_turns.groupBy("key")
        .agg(roles.alias("roles"))
        .select(
            "key",
            size(misplaced).alias("within"),
            element_at("roles", 1).alias("first_role"),
            element_at("roles", -1).alias("exit_state"),
        )
    )
    ordered_window = Window.partitionBy("key.conv_id").orderBy("key.low")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parts = parts.withColumn(
        "entry_state", lag("exit_state", 1, START).over(ordered_window)
    )
    is_valid_entry = template.allows(col("entry_state"), col("first_role"))
    n_misplaced = F.sum(col("within") + (~is_valid_entry).cast("int")).over(full_window)
    return parts.select(
        "key",
        (row_number().over(ordered_window) - 1).alias("part"),
        count("*").over(full_window).alias("n_parts"),
        n_misplaced.alias("n_misplaced"),
        (
            (n_misplaced == 0) & template.accepts(last("exit_state").over(full_window))
        ).alias("valid"),
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation.

    Each conversation must fit in a single row. Only multi-part conversations are shuffled.
    """
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    merged = (
        parts.filter("n_parts > 1")
        .groupBy("conv_id", "n_misplaced", "valid")
        .agg(flatten(sorted_parts["segments"]).alias("segments"))
        .withColumn("formatted", array_join("segments.text", ""))
    )
    return parts.filter("n_parts = 1").drop("part", "n_parts").unionByName(merged)
