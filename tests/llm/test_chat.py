"""Test that formatted conversations round-trip exactly. All turns here are synthetic."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, create_df, get_executed_plan, collect_rows
from txnlens.llm import chat, queries
from txnlens.llm.chat import INSTRUCT_TEMPLATE, START, ChatTemplate, Role

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "narrator",
    "-": None,
}


def create_turns_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, queries.SCHEMAS["conversations"], rows).repartition(3)
    )


def assert_round_trip(spark, rows):
    digests = queries.chat_round_trip(create_turns_df(spark, rows))
    assert_same_rows(
        [row[:5] for row in digests.collect()], brute_force.conversation_digests(rows)
    )
    assert not any(
        engine in get_executed_plan(digests)
        for engine in ("Python", "Pandas", "InArrow")
    )


def test_formats_segments_with_loss_flags(spark):
    rows = [(1, 1, "assistant", "</s>\\"), (1, 0, "user", "Hi [/INST]")]
    row = chat.format_parts(create_turns_df(spark, rows)).first()
    assert row.formatted == r"<s>[INST]Hi [\/INST][/INST][ANS]<\/s>\\</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["<\\/s>\\\\"]
    assert row.formatted == "".join(segment.text for segment in row.segments)


def test_text_and_roles_cannot_inject_markers(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        " ",
        "$1",
        "😀",
        "\0",
    ]

    def generate_fuzz():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = [*ROLES.values(), "assistant", "assistant"]
    rows = [
        (n // 5, n, rng.choice([*roles, generate_fuzz()]), generate_fuzz())
        for n in range(3000)
    ]
    assert_round_trip(spark, rows)


def test_round_trips_nulls_ties_duplicates_and_long_inputs(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, -5, None, ""),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, 0, "user", "a"),
        (None, 0, "user", "who?"),
        (None, None, None, None),
        (3, 2**63 - 1, "assistant", "long " * 500_000),
        (3, -(2**63), "user", "first"),
        *((4, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(5000)),
    ]
    assert_round_trip(spark, rows)
    assert_round_trip(spark, [])


def test_round_trips_sample_data(spark, sample):
    columns = ("conv_id", "turn", "role", "text")
    assert_round_trip(spark, brute_force.table(sample, "conversations", *columns))


@pytest.mark.parametrize("gap", [1, chat.TURNS_PER_PART // 2, chat.TURNS_PER_PART])
def test_state_machine_validates_turn_order_within_and_across_parts(spark, gap):
    expected = {
        "ua": (0, True),
        "suaua": (0, True),
        "uatta": (0, True),
        "uau": (0, False),
        "a": (1, False),
        "uua": (1, False),
        "uasua": (1, False),
        "uxa": (2, False),
        "-": (1, False),
    }
    orders = list(expected)
    rows = [
        (n, gap * i, ROLES[r], "")
        for n, o in enumerate(orders)
        for i, r in enumerate(o)
    ]
    result_df = chat.assemble_conversations(
        chat.format_parts(create_turns_df(spark, rows))
    )
    assert {
        orders[r.conv_id]: (r.n_misplaced, r.valid) for r in result_df.collect()
    } == expected


def test_round_trips_custom_template(spark):
    roles = {
        "user": Role("<|user|>", "<|end|>", (START, "assistant")),
        "assistant": Role(
            "<|bot|>", "<|end|>", ("user",), True, True, loss_on_closing=True
        ),
    }
    template = ChatTemplate(roles, "<|begin|>", escape_char="§")
    rows = [(1, 0, "user", "§<|bot|>"), (1, 1, "assistant", "No")]
    parts = chat.format_parts(create_turns_df(spark, rows), template)
    parsed = parts.select(
        template.read_turns(parts.formatted), template.loss_text(parts.segments)
    )
    assert collect_rows(parsed) == [
        ([("user", "§<|bot|>"), ("assistant", "No")], "No<|end|>")
    ]


@pytest.mark.parametrize("opening", ["#", "##", "[E]x", "x[", "[\\]"])
def test_rejects_markers_that_allow_injection(opening):
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role(opening, "[E]", (START,))})
