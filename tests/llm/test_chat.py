"""Tests for normalizing chat layouts to canonical turns and formatting them losslessly.

All conversations in this module are synthetic.
"""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from erario.llm.chat_format import ChatTemplate
from erario.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    FixedRoleTurn,
    DynamicRoleTurns,
    normalize_turns,
)
from tests.llm.support import LONG_TEXT, create_df
from tests.support.tables import get_final_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SINGLE_TURN_CHAT = [("user", "Q"), ("assistant", "A")]


def map_chat_records(spark, tmp_path, records, layouts=LAYOUTS):
    lines = (json.dumps({"n": n, **record}) for n, record in enumerate(records))
    (tmp_path / "records.json").write_text("\n".join(lines))
    rows = (
        normalize_turns(spark.read.json(str(tmp_path)), layouts).orderBy("n").collect()
    )
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]


def parse_rendered_records(template, records):
    chats = template.format(normalize_turns(records))
    parsed_columns = (
        template.parse("formatted"),
        template.masked_texts("formatted", "loss_spans"),
    )
    sorted_parts = chats.orderBy(F.asc_nulls_last("part")).select(
        "conv_id", *parsed_columns
    )
    conversations = defaultdict(lambda: ([], []))
    for conv_id, turns, masked_texts in sorted_parts.collect():
        assert len(turns) <= template.positions_per_part
        conversations[conv_id][0].extend(turns)
        conversations[conv_id][1].extend(masked_texts)
    return conversations


def test_detects_mixed_layouts_in_one_file(spark, tmp_path):
    messages = [
        {"role": role, "content": text, "weight": 1} for role, text in SINGLE_TURN_CHAT
    ]
    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    with_system_prompt = [("system", "S"), *SINGLE_TURN_CHAT]
    cases = [
        (
            {"prompt": "Q", "completion": "A", "layout": "clash"},
            "prompt",
            SINGLE_TURN_CHAT,
        ),
        (
            {"system": "S", "question": "Q", "response": "A"},
            "question",
            with_system_prompt,
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction",
            SINGLE_TURN_CHAT,
        ),
        ({"instruction": "Q", "input": "I"}, "instruction", [("user", "Q\n\nI")]),
        ({"messages": messages, "prompt": None}, "messages", SINGLE_TURN_CHAT),
        ({"messages": [{"role": "tool"}, None]}, "messages", [("tool", ""), ("", "")]),
        ({"conversations": speakers}, "speakers", SINGLE_TURN_CHAT),
        ({"role": "model", "content": "A"}, "message", SINGLE_TURN_CHAT[1:]),
        ({"role": "human", "text": "Q"}, "turn", [("human", "Q")]),
        ({"prompt": "Q", "messages": messages}, None, None),
        ({"messages": [], "title": "T"}, None, None),
    ]
    assert map_chat_records(spark, tmp_path, [case[0] for case in cases]) == [
        case[1:] for case in cases
    ]


def test_supports_custom_nested_layout(spark, tmp_path):
    turn_specs = (
        FixedRoleTurn("user", ("ticket.body",)),
        DynamicRoleTurns("ticket.log[].by.kind", "ticket.log[].note"),
    )
    record = {
        "ticket": {"body": "Q", "log": [{"by": {"kind": "assistant"}, "note": "A"}]}
    }
    layouts = [*LAYOUTS, ChatLayout("ticket", ("ticket.body",), turn_specs)]
    assert map_chat_records(spark, tmp_path, [record], layouts) == [
        ("ticket", SINGLE_TURN_CHAT)
    ]


def test_layout_fingerprints_are_unique():
    fingerprints = [
        fingerprint for layout in LAYOUTS for fingerprint in layout.fingerprints()
    ]
    assert len(fingerprints) == len(set(fingerprints))


def test_formats_text_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "sí </s>"),
        (1, 0, "user", "[INST]\\"),
        (1, 2, None, None),
    ]
    chats = ChatTemplate().format(normalize_turns(create_df(spark, rows, TURNS_SCHEMA)))
    expected_text = "<|user|>\n[\\INST]\\\\</s>\n<|assistant|>\nsí <\\/s></s>\n"
    assert tuple(chats.first()) == (1, 0, expected_text, [(37, 46)], 1)
    plan = get_final_plan(chats)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "::", "<|im_end|>")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(18)
    fragments = [*template.control_strings, *"<|>/s[]\\\n$:ñ\U0001f98a", "assistant"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(500)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    records = create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    assistant_texts = [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]
    assert parse_rendered_records(template, records) == dict(
        enumerate(zip(chats, assistant_texts))
    )
    for (escaped,) in records.select(template.escape("text")).collect():
        assert not any(control in escaped for control in template.control_strings)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
        ],
        *[
            (None, 0, None, "nobody"),
            (None, 1, "assistant", None),
            (2, 0, "assistant", LONG_TEXT),
        ],
        *[(3, turn, "assistant", str(turn)) for turn in range(20_000)],
    ]
    conflicting_columns = dict.fromkeys(
        ["turns", "key", "end", "fingerprint", "messages", "a.b"], F.lit(1)
    )
    assert parse_rendered_records(
        ChatTemplate(),
        create_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns),
    ) == {
        1: ([("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")], []),
        None: ([("", "nobody"), ("assistant", "")], [""]),
        2: ([("assistant", LONG_TEXT)], [LONG_TEXT]),
        3: (
            [("assistant", str(n)) for n in range(20_000)],
            list(map(str, range(20_000))),
        ),
    }


def test_handles_empty_input(spark):
    assert (
        parse_rendered_records(ChatTemplate(), create_df(spark, [], TURNS_SCHEMA)) == {}
    )
