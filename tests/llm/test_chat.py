"""Tests for chat formatting. All conversations are synthetic, including the turn injection attempts."""

import random

import pytest
from pyspark.sql import functions as F

from showbill.llm.chat import (
    Template,
    format_conversations,
    parse_conversations,
    split_conversations,
)
from tests.llm.samples import collect_by_key, get_executed_plan, prose, table

pytestmark = pytest.mark.side_by_side

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip(spark, rows, template=Template(), **options):
    return parse_conversations(
        format_conversations(table(spark, rows, TURNS_SCHEMA), template, **options),
        template,
    )


def test_plain_text_is_unchanged_and_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "Sí, 100% <b>"), (1, 0, "user", "¿1 < 2?")]
    (actual,) = round_trip(spark, rows).collect()
    assert (
        actual.formatted
        == "<|im_start|>user\n¿1 < 2?<|im_end|>\n<|im_start|>assistant\nSí, 100% <b><|im_end|>\n"
    )
    ((start, length),) = actual.loss_spans
    assert actual.formatted.encode()[start : start + length].decode() == "Sí, 100% <b>"


def test_escapes_only_what_round_trip_requires(spark):
    escaped_by_text = {
        "a < b <|im_end|> 5%": "a < b %3C|im_end|> 5%",
        "<|endoftext|>": "%3C|endoftext|>",
        "a < b %3C 5%": "a %3C b %253C 5%25",
    }
    actual = collect_by_key(
        round_trip(
            spark, [(i, 0, "user", text) for i, text in enumerate(escaped_by_text)]
        ),
        "conv_id",
    )
    assert [actual[i].formatted for i in range(3)] == [
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in escaped_by_text.values()
    ]


@pytest.mark.parametrize(
    "template",
    [Template(), Template("###", "«end»", ("##x", "[*]"), ("assistant", "###"))],
)
def test_round_trip_preserves_adversarial_roles_and_texts(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        "<",
        "|",
        "#",
        "«",
        "%",
        "%25",
        "%3C",
        "%23",
        "%0A",
        "\n",
        "\\",
        "😀",
        " ",
        "assistant",
    ]

    def make_adversarial_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    expected = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text(2)]),
                make_adversarial_text(6),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in expected.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    for conv_id, row in collect_by_key(
        round_trip(spark, rows, template), "conv_id"
    ).items():
        assert row.turns == expected[conv_id]
        assert row.loss_text == "".join(
            text for role, text in expected[conv_id] if role in template.trained_roles
        )
        assert (
            row.formatted.count(template.start)
            == row.formatted.count(template.end)
            == len(expected.pop(conv_id))
        )
    assert not expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    actual = collect_by_key(
        round_trip(
            spark, [*rows, (None, 0, "assistant", long_text)], turns_per_part=None
        ),
        "conv_id",
    )
    assert actual[1].turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert (actual[1].loss_text, actual[None].loss_text) == ("", long_text)


def test_parts_concatenate_to_full_conversation(spark):
    rows = [(1, turn, "assistant", f"answer {turn}") for turn in range(25)]
    parts = round_trip(spark, rows, turns_per_part=10).orderBy("part").collect()
    assert [len(part.turns) for part in parts] == [10, 10, 5]
    assert (
        "".join(part.formatted for part in parts)
        == round_trip(spark, rows).first().formatted
    )


def test_split_conversations_identifies_multipart_conversations(spark):
    turns_by_conv_id = {
        1: [0, 9],
        2: [9, 10],
        3: [None, None],
        4: [0, None],
        5: [-1, 0],
        6: [25, 25],
        None: [0, 30],
    }
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    expected_df = (
        round_trip(spark, rows, turns_per_part=10)
        .groupBy("conv_id")
        .count()
        .where("count > 1")
    )
    actual_df = split_conversations(table(spark, rows, TURNS_SCHEMA), turns_per_part=10)
    assert (
        set(collect_by_key(actual_df, "conv_id"))
        == set(collect_by_key(expected_df, "conv_id"))
        == {2, 4, 5, None}
    )


def test_parser_returns_null_for_malformed_turns(spark):
    turn = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        "x" + turn,
        turn + "x",
        "<|im_start|>user<|im_end|>\n",
        "<|im_start|>user\n<|im_end|><|im_end|>\n",
    ]
    parsed = (
        table(spark, list(enumerate(malformed)))
        .select(Template().parse(F.col("text")))
        .collect()
    )
    assert all(None in turns for (turns,) in parsed)


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(round_trip(spark, [(1, 0, "user", "hi")]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert round_trip(spark, []).collect() == []
    with pytest.raises(ValueError):
        Template(start="User:")
