"""Test the chat formatting state machine, loss mask and round trip. All turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from bestiary.llm.chat_format import (
    INSTRUCT_TEMPLATE,
    START,
    Role,
    Template,
    format_conversations,
    format_turns,
    parse_turns,
)
from bestiary.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_key, make_random_text
from tests.support import get_physical_plan


def formatted(spark, rows, template=INSTRUCT_TEMPLATE):
    """Return formatted conversations by id, asserting that they match per-turn formatting."""
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    turns_df = turns_df.withColumn("state", lit("mine"))
    conv_df = format_conversations(turns_df, template)
    assert (
        "Python" not in get_physical_plan(conv_df)
        and get_physical_plan(conv_df).count("Exchange") == 1
    )
    results = collect_by_key(
        conv_df.withColumn("turns", parse_turns(conv_df.formatted, template)), "conv_id"
    )

    formatted_turns = format_turns(turns_df, template).orderBy("position").collect()
    for conv_id, result in results.items():
        conv_turns = [turn for turn in formatted_turns if turn.conv_id == conv_id]
        assert [turn.position for turn in conv_turns] == list(range(len(conv_turns)))
        assert [
            segment for turn in conv_turns for segment in turn.segments
        ] == result.segments
        assert (
            next((t.position for t in conv_turns if not t.is_allowed), None)
            == result.first_fault
        )
    return results


def test_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "a</s>"),
        (1, 0, "system", "s"),
        (1, 1, "user", "[INST]\\"),
    ]
    result = formatted(spark, rows)[1]
    assert result.formatted == r"<<SYS>>s<</SYS>>[INST][\INST]\\[/INST]<s>a<\/s></s>"
    assert [segment.text for segment in result.segments if segment.loss] == [r"a<\/s>"]


def test_state_machine_reports_first_invalid_turn(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    cases = {
        "ua": (True, None),
        "suaua": (True, None),
        "uau": (False, None),
        "a": (False, 0),
        "uua": (False, 1),
        "uasua": (False, 2),
        "uta": (False, 1),
        "ua-": (False, 2),
        "s" + "ua" * 1500: (True, None),
        "ua" * 512 + "a": (False, 1024),
    }
    rows = [
        (n, turn, roles[r], "x")
        for n, case in enumerate(cases)
        for turn, r in enumerate(case)
    ]
    results = formatted(spark, rows)
    assert [(results[n].is_valid, results[n].first_fault) for n in range(10)] == [
        *cases.values()
    ]


def test_arbitrary_texts_and_roles_round_trip(spark):
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "<",
        "[",
        "</",
        "s>",
        "\n",
        "$1",
        "x",
    ]
    adversarial_texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 7))
        for seed in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *adversarial_texts, make_random_text(0, 30_000)]
    roles = ["system", "user", "assistant", None, "[TEXT]\\", "odd["]
    rows = [(n % 5, n, roles[n % 6], text) for n, text in enumerate(texts)]
    for conv_id, result in formatted(spark, rows).items():
        expected = [
            (role or "", text or "") for n, _, role, text in rows if n == conv_id
        ]
        assert list(map(tuple, result.turns)) == expected
        bodies = [segment.text for segment in result.segments[1::3]]
        assert not any(
            marker in body for body in bodies for marker in INSTRUCT_TEMPLATE.markers
        )


def test_turn_order_is_deterministic_with_ties_duplicates_and_null_keys(spark):
    turns = [
        (-1, "user", "z"),
        (0, "assistant", "b"),
        *[(0, "user", "a")] * 2,
        (None, "user", ""),
    ]
    result = formatted(spark, [(None, *turn) for turn in reversed(turns)])[None]
    assert list(map(tuple, result.turns)) == [turn[1:] for turn in turns]


def test_template_supports_custom_state_machine(spark):
    question_role = Role("Q: ", "<end>", allowed_in=(START,), enters="open")
    answer_role = Role(
        "A: ",
        "<end>",
        ("open", "done"),
        "done",
        loss_on_text=True,
        loss_on_closing=True,
    )
    template = Template(
        {"asker": question_role, "solver": answer_role}, final_states=("done",)
    )
    rows = [(0, 0, "asker", "A: ?"), (0, 1, "solver", "x"), (0, 2, "solver", "y")]
    result = formatted(spark, rows, template)[0]
    assert result.is_valid and result.formatted == r"Q: A\: ?<end>A: x<end>A: y<end>"
    assert (
        "".join(segment.text for segment in result.segments if segment.loss)
        == "x<end>y<end>"
    )
    with pytest.raises(ValueError, match="opening of its own"):
        replace(template, roles={"asker": question_role, "other": question_role})
