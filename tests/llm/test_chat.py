"""Tests for chat normalisation and templating. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from rankloom.llm.chat_layouts import TURNS_SCHEMA, normalise_turns, group_turns
from rankloom.llm.chat_template import ChatTemplate
from rankloom.tasks import create_local_df
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]


def collect_turns(spark, records):
    records_df = create_local_df(spark, enumerate(records), "id long, record string")
    results = collect_by_id(
        normalise_turns(
            with_conflicting_columns(records_df, "layout turns fingerprint")
        ),
        "id",
    )
    return [results[i] for i in range(len(records))]


def test_layouts_normalise_to_same_turns(spark):
    multipart_messages = [{"role": "user", "content": [{"text": "q"}, {"image": 1}]}]
    cases = [
        ({"prompt": "q", "completion": "a", "meta": {"n": [1]}}, EXCHANGE),
        ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
        (
            {"instruction": "q", "input": "i", "output": None},
            [("user", "q\n\ni"), ("assistant", "")],
        ),
        ({"system": "s", "question": "q", "answer": "a"}, [("system", "s"), *EXCHANGE]),
        ({"history": [["q", "a"]], "prompt": "q", "response": "a"}, EXCHANGE * 2),
        (
            {
                "prompt": "x",
                "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
            },
            EXCHANGE,
        ),
        (
            {"messages": [*multipart_messages, {"role": "assistant", "content": "a"}]},
            EXCHANGE,
        ),
        (
            {"messages": [{"role": None, "content": '[{"text": "q"}]'}]},
            [("", '[{"text": "q"}]')],
        ),
        ({"conversations": [{"from": "human", "value": "q"}]}, EXCHANGE[:1]),
        ({"contents": [{"role": "model", "parts": [{"text": "a"}]}]}, EXCHANGE[1:]),
    ]
    results = collect_turns(spark, [json.dumps(record) for record, _ in cases])
    assert [row.turns for row in results] == [turns for _, turns in cases]


def test_unknown_layouts_are_fingerprinted_by_json_paths(spark):
    same_paths = [
        '{"a": {"b": 1}, "c": [{"d": 2}]}',
        '{"c": [{"d": "x"}, {"d": 3}], "a": {"b": null}}',
    ]
    results = collect_turns(
        spark, [*same_paths, '{"a": 1, "b": 1}', '{"prompt": ', "", None, "[" * 100_000]
    )
    assert results[0].fingerprint == results[1].fingerprint != results[2].fingerprint
    assert [row.fingerprint for row in results[3:]] == [None] * 4
    assert all(row.layout is None and row.turns is None for row in results)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|end|>")]
)
def test_adversarial_text_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "<\\/s>",
        "\n",
        "$1",
        "😀",
        "assistant",
    ]

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_payload()]), generate_payload())
            for _ in range(i % 6)
        ]
        for i in range(150)
    ] + [[("assistant", "long " * 200_000)]]
    rendered_df = template.render(
        create_local_df(spark, enumerate(chats), f"id long, turns {TURNS_SCHEMA}")
    )
    text_col = col("formatted")
    spans_col = col("loss_spans")
    derived_cols = {
        "parsed": template.parse(text_col),
        "trained": template.trained_text(text_col, spans_col),
    }
    for i, row in collect_by_id(rendered_df.withColumns(derived_cols), "id").items():
        assert row.parsed == chats[i]
        assert row.formatted.count(template.turn_end) == len(chats[i])
        assert row.trained == "".join(
            text for role, text in chats[i] if role == "assistant"
        )


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>>")


def test_long_conversations_are_hashed_incrementally(spark, either_plan):
    long_turns = [
        (7, i, "assistant" if i % 2 else "user", f"é{i}") for i in range(-3, 50)
    ]
    edge_case_turns = [
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
    ]
    edge_case_turns += [(None, 1, None, None), (None, None, "assistant", "last")]
    short_turns = [
        (8, -900, "user", None),
        (8, 900, "assistant", "</s>😀"),
        (8, None, "assistant", "z"),
    ]
    turns_df = create_local_df(
        spark, (long_turns + edge_case_turns + short_turns)[::-1], TURN_SCHEMA
    )
    turns_df = with_conflicting_columns(turns_df, "part turns is_whole count long_id")
    template = ChatTemplate()
    parts_df = group_turns(turns_df, turns_per_part=4)
    assert parts_df.agg(F.max(size("turns"))).first()[0] < 8
    results = collect_by_id(template.audit(template.render(parts_df)), "conv_id")
    for conv_id, turns in ((7, long_turns), (None, edge_case_turns), (8, short_turns)):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns
        )
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        assert results[conv_id][1:5] == (
            len(turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            hashlib.sha256(assistant_text.encode()).hexdigest(),
        )


@pytest.mark.parametrize("turn", [0, None])
def test_part_size_is_bounded_when_all_turn_numbers_tie(spark, as_if_large, turn):
    texts = [f"{'same beginning ' * (i % 4)}{i % 150}" for i in range(400)]
    turns_df = create_local_df(
        spark, [(None, turn, "user", text) for text in texts], TURN_SCHEMA
    )
    parts = sorted(
        group_turns(turns_df, turns_per_part=5).collect(), key=lambda row: row.part
    )
    assert max(len(row.turns) for row in parts) == 5
    assert [message.text for row in parts for message in row.turns] == sorted(texts)


def test_short_conversations_are_shuffled_once(spark):
    turns_df = create_local_df(
        spark, [(i // 2, i % 2, *EXCHANGE[i % 2]) for i in range(20)], TURN_SCHEMA
    )
    template = ChatTemplate()
    audit_df = template.audit(template.render(group_turns(turns_df)))
    assert get_physical_plan(audit_df).count("hashpartitioning(conv_id") == 1
    assert [row.n_turns for row in audit_df.collect()] == [2] * 10


def test_empty_input_returns_no_conversations(spark):
    template = ChatTemplate()
    assert template.audit(
        template.render(group_turns(create_local_df(spark, [], TURN_SCHEMA)))
    ).isEmpty()
    assert collect_turns(spark, []) == []
