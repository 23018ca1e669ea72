"""Tests for chat layouts, the chat template and format/parse round trips. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tellerstar.llm import chat_layouts, chat_template
from tellerstar.llm.chat_layouts import (
    TURNS_SCHEMA,
    ForEach,
    Layout,
    Turn,
    normalise_turns,
    collect_turns,
    profile_schemas,
)
from tellerstar.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_row_multiset, physical_plan, rows

EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]
EXCHANGE_WITH_SYSTEM_PROMPT = [("system", "Be brief"), *EXCHANGE]
USER_PART, MODEL_PART = (
    {"author": {"role": role}, "parts": [text]}
    for role, text in [("user", "Hi"), ("model", "Yo")]
)
TYPED_PARTS = [
    {"type": "text", "text": "H"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]
CASES = [
    (
        "messages",
        {
            "messages": [
                {"role": role, "content": text}
                for role, text in EXCHANGE_WITH_SYSTEM_PROMPT
            ]
        },
        EXCHANGE_WITH_SYSTEM_PROMPT,
    ),
    (
        "messages",
        {
            "prompt": 1,
            "completion": 2,
            "messages": [{"role": "user", "content": TYPED_PARTS}],
        },
        EXCHANGE[:1],
    ),
    (
        "messages",
        {"messages": [{"role": "tool", "content": None}, {"content": 7}]},
        [("tool", ""), ("", "7")],
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        EXCHANGE,
    ),
    ("parts", {"request": {"contents": [USER_PART, MODEL_PART]}}, EXCHANGE),
    (
        "exchanges",
        {"system": "Be brief", "history": [{"question": "Hi", "answer": "Yo"}] * 2},
        EXCHANGE_WITH_SYSTEM_PROMPT + EXCHANGE,
    ),
    (
        "instruction",
        {"instruction": "Add", "input": "1 2", "output": "Yo"},
        [("user", "Add\n\n1 2"), EXCHANGE[1]],
    ),
    (
        "instruction_context",
        {"instruction": "Hi", "context": "", "response": "Yo"},
        EXCHANGE,
    ),
    (
        "prompt",
        {"prompt": "Hi", "completion": "Yo", "system": None, "meta": {"tags": [1]}},
        EXCHANGE,
    ),
    (None, {"prompt": "Hi", "reply": {"completion": "Yo"}}, None),
    (None, {"messages": []}, None),
    (None, ["not an object"], None),
]


def records(spark, json_strings):
    return table(spark, "conv_id long, record string", enumerate(json_strings))


def make_chats_df(spark, conversations):
    return table(spark, f"conv_id long, turns {TURNS_SCHEMA}", enumerate(conversations))


def test_normalises_known_layouts_and_keeps_unrecognised_records_with_null_turns(spark):
    json_strings = [
        *(json.dumps(record) for _, record, _ in CASES),
        "{broken",
        "",
        None,
    ]
    result = normalise_turns(
        with_conflicting_columns(
            records(spark, json_strings), "layout turns value paths fingerprint"
        )
    )
    actual = [
        (row.layout, row.turns and [*map(tuple, row.turns)])
        for row in result.orderBy("conv_id").collect()
    ]
    assert (
        actual == [(layout, turns) for layout, _, turns in CASES] + [(None, None)] * 3
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(format_chats(result)))


def test_schema_fingerprint_depends_only_on_nested_paths(spark):
    json_strings = [
        '{"a": [{"b": 1}, {"c": 2}], "d": 3}',
        '{"d": "x", "a": [{"c": null, "b": "y"}]}',
        '{"a": {"b": 1}}',
    ]
    profile = profile_schemas(records(spark, json_strings)).select("paths", "n_records")
    assert sorted(rows(profile)) == [
        (["a", "a.b"], 1),
        (["a", "a[]", "a[].b", "a[].c", "d"], 2),
    ]


def test_supports_custom_layout_and_preserves_duplicate_null_ids(spark):
    custom_layout = Layout(
        "tickets",
        [
            ForEach(
                "ticket.thread", [Turn("user", "mail.body"), Turn("assistant", "reply")]
            )
        ],
    )
    json_string = json.dumps(
        {"ticket": {"thread": [{"mail": {"body": "Hi"}, "reply": "Yo"}]}}
    )
    result = normalise_turns(
        table(spark, "conv_id long, record string", [(None, json_string)] * 2),
        [custom_layout],
    )
    assert rows(result.drop("fingerprint")) == [(None, "tickets", EXCHANGE)] * 2


def test_template_delimits_turns_and_escapes_control_strings(spark):
    turns = [
        ("system", "é"),
        ("user", "</s>[INST] \\"),
        ("assistant", "<s>"),
        ("tool", None),
        (None, "x"),
    ]
    result = format_chats(
        with_conflicting_columns(
            make_chats_df(spark, [turns, [], None]), "formatted loss_mask"
        )
    )
    expected_text = r"<s>[SYSTEM]é[/SYSTEM][INST]<\/s>[\INST] \\[/INST][ANSWER]<\s></s>"
    expected_text += "[ROLE]tool[SAYS][/ROLE][ROLE][SAYS]x[/ROLE]"
    assert rows(result) == [
        (0, expected_text, [(expected_text.encode().index(rb"<\s>"), 4)]),
        (1, "<s>", []),
        (2, None, None),
    ]


def test_random_turns_round_trip_and_loss_mask_covers_exactly_the_assistant_text(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"\\\\<[/s>]\n\r$é𡈽", "INST]", "[ANSWER"]

    def make_random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def make_random_turn() -> tuple[str, str]:
        return (
            rng.choice(
                ["system", "user", "assistant", "assistant", make_random_string()]
            ),
            make_random_string(),
        )

    conversations = [
        [make_random_turn() for _ in range(size)]
        for size in (*range(40), 255, 256, 257, 3000)
    ]
    conversations.append([("assistant", "long </s> " * 100_000)])
    formatted = col("formatted")
    parsed = format_chats(make_chats_df(spark, conversations)).select(
        parse_turns(formatted), extract_loss_text(formatted, col("loss_mask"))
    )
    assert rows(parsed) == [
        (turns, "".join(text for role, text in turns if role == "assistant"))
        for turns in conversations
    ]


def test_collect_turns_orders_rows_with_ties_nulls_and_duplicates(spark):
    turn_rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    turns_df = table(
        spark,
        "conv_id long, turn long, role string, text string",
        [*turn_rows, (None, 0, "user", "x")],
    )
    assert dict(
        rows(collect_turns(with_conflicting_columns(turns_df, "turns said")))
    ) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")],
    }


def test_digests_from_size_limited_runs_match_full_conversation_digests(
    spark, monkeypatch
):
    monkeypatch.setattr(chat_layouts, "RUN_BYTES", 1000)
    turn_rows = [
        (1, n, ["user", "assistant", "tool"][n % 3], f"é</s>{n}\\")
        for n in range(-5, 600)
    ]
    turn_rows += [
        (None, turn, "assistant", str(n % 30)) for turn in (None, 7) for n in range(50)
    ] + [(2, 0, None, None)]
    turns_df = table(
        spark, "conv_id long, turn long, role string, text string", turn_rows
    )
    runs = chat_layouts.collect_turn_runs(turns_df)
    assert max(len(row.turns) for row in runs.collect()) < 20
    expected = chat_template.compute_chat_digests(format_chats(collect_turns(turns_df)))
    assert to_row_multiset(
        chat_template.compute_digests_from_runs(format_chats(runs))
    ) == to_row_multiset(expected)


def test_unparsed_run_fails_the_job(spark):
    runs = format_chats(make_chats_df(spark, [EXCHANGE, None])).withColumns(
        {"run": col("conv_id"), "conv_id": lit(5)}
    )
    with pytest.raises(Exception, match="a run of conversation 5 could not be read"):
        chat_template.compute_digests_from_runs(runs).collect()


def test_empty_input_returns_no_rows(spark):
    assert rows(format_chats(normalise_turns(records(spark, [])))) == []
