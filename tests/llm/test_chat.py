"""Test conversation formatting, validation and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from tastelink.llm.chat import ChatTemplate, format_conversations, audit_conversations
from tests.llm.corpus import sort_rows, table
from tests.support import collect_as_dict

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKUP_TEMPLATE = ChatTemplate(
    "<|start|>", "\n", "<|end|>", ("<|start|>", "<|end|>"), train_on_closing=True
)


def make_conversation(conv_id, roles):
    return [
        (conv_id, turn, role, f"text {turn}") for turn, role in enumerate(roles.split())
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_match_template(spark):
    rows = [(1, 1, "assistant", r"a <|end|> \1 \n"), (1, 0, "user", "Hi")]
    (actual,) = format_conversations(
        table(spark, rows, TURN_SCHEMA), MARKUP_TEMPLATE
    ).collect()
    assert (
        actual.text
        == "<|start|>user\nHi<|end|><|start|>assistant\na \\2 \\01 \\n<|end|>"
    )
    assert [segment.loss for segment in actual.segments] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("turns_per_part", [2, 100])
def test_reports_invalid_role_transitions(spark, turns_per_part):
    cases = {
        "system user assistant tool assistant user assistant": [],
        "assistant user assistant": ["turn 0: assistant after start"],
        "user assistant assistant user": [
            "turn 2: assistant after assistant",
            "end after user",
        ],
        "user bot assistant": ["turn 1: bot after user", "turn 2: assistant after bot"],
    }
    rows = [row for n, roles in enumerate(cases) for row in make_conversation(n, roles)]
    parts_df = format_conversations(
        table(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
    )
    problems = [[] for _ in cases]
    for (conv_id, _), part_problems in sorted(
        collect_as_dict(parts_df, "conv_id part", "problems").items()
    ):
        problems[conv_id] += part_problems
    assert problems == list(cases.values())


@pytest.mark.parametrize("turns_per_part", [7, 1024])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(9)
    fragments = [
        "#",
        "### ",
        "</turn>\n",
        "</",
        "turn>",
        "\\",
        "0",
        "1",
        "9",
        ":\n",
        ":",
        "user",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(9)]),
            rng.choice([None, *range(-2, 20)]),
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            rng.choice([None, random_text(), random_text(), random_text()]),
        )
        for _ in range(400)
    ]
    rows += [rows[0]] * 20 + [(50, 0, "assistant", "#\\1" * 100_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    formatted_df = format_conversations(
        table(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
    )
    assert sort_rows(
        audit_conversations(formatted_df).drop("formatted_chars", "valid")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "fault",
    [
        {"closing": "</end>"},
        {"role_end": "\n\n"},
        {"controls": ("###", "</turn>", "\\x")},
    ],
)
def test_rejects_ambiguous_template(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(table(spark, [], TURN_SCHEMA))
    ).isEmpty()
