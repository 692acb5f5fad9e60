"""Tests for linking, ordering and validating tool calls. All chat turns and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.json_values import (
    to_canonical_json,
    parse_strict_json,
    find_schema_violations,
)
from tallyhouse.llm.tool_calls import to_conversation_jsonl, link_tool_calls
from tests.comparing import assert_rows_equal

TOOL_CALL_SCHEMA = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
MESSAGES_SCHEMA = f"conv_id long, turn int, role string, text string, tool_calls array<{TOOL_CALL_SCHEMA}>, tool_call_id string, place int"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "additionalProperties": False,
}
LONG_TEXT = 'a "long" line\n' * 100_000


def make_message(
    turn: int | None, text: str | None, role: str | None = "user"
) -> tuple:
    return turn, role, text, None, None


def make_tool_call(
    call_id: str | None,
    *depends_on: str,
    name: str = "weather",
    arguments: str | None = "{}",
) -> tuple:
    return call_id, name, arguments, list(depends_on) or None


def make_tool_call_message(turn: int, *calls: tuple | None) -> tuple:
    return turn, "assistant", None, list(calls), None


def result(turn: int, call_id: str | None, text: str = "done") -> tuple:
    return turn, "tool", text, None, call_id


def make_random_tool_plan(rng: random.Random, turn: int) -> list[tuple]:
    call_ids = [f"c{turn}-{i}" for i in range(8)]
    calls = [
        make_tool_call(call_id, *rng.sample(call_ids[:i], min(i, rng.randrange(3))))
        for i, call_id in enumerate(call_ids)
    ]
    return [
        make_tool_call_message(turn, *rng.sample(calls, len(calls))),
        *(result(rng.randrange(40), call_id) for call_id in call_ids),
    ]


CONVERSATIONS = {
    1: [
        make_message(0, "Rain?"),
        make_tool_call_message(
            1,
            make_tool_call("b", "a", arguments=' { "city" : "K\\u00f6ln" }'),
            make_tool_call("a", arguments=None),
        ),
        result(2, "b"),
        make_message(3, "Well?"),
        result(4, "a"),
    ],
    2: [
        make_tool_call_message(
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("early", "late"),
            make_tool_call("u", name="other"),
            None,
        ),
        make_tool_call_message(
            1,
            make_tool_call("late", "early", arguments='{"city": 1} x'),
            make_tool_call("x"),
            make_tool_call(None, arguments='{"town": 1}'),
        ),
        *(result(2, call_id) for call_id in ("x", "y", "early", "late", "a", None)),
        result(3, "late", "again"),
    ],
    3: [
        message
        for turn in range(30)
        for message in make_random_tool_plan(random.Random(turn), turn)
    ],
    None: [
        make_message(None, "last"),
        make_message(0, ""),
        make_message(0, ""),
        make_message(1, None, None),
        make_message(2, LONG_TEXT),
    ],
}


@pytest.fixture(scope="module")
def tools(table):
    return table(
        "name string, parameters string",
        [("weather", json.dumps(WEATHER_TOOL_SCHEMA))] * 2,
    )


@pytest.fixture(scope="module")
def linked(table, tools):
    rows = [
        (conv_id, *message, 0)
        for conv_id, messages in CONVERSATIONS.items()
        for message in messages
    ]
    return link_tool_calls(
        table(MESSAGES_SCHEMA, random.Random(0).sample(rows, len(rows))), tools
    )


@pytest.fixture(scope="module")
def chats(linked) -> dict:
    rows = sorted(linked.collect(), key=lambda row: row.position)
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def test_results_follow_their_calls_in_dependency_order(chats):
    assert [row.json for row in chats[1]] == [
        '{"content":"Rain?","role":"user"}',
        '{"role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"weather"},'
        '{"arguments":{"city":"Köln"},"depends_on":["a"],"id":"b","name":"weather"}]}',
        '{"content":"done","role":"tool","tool_call_id":"a"}',
        '{"content":"done","role":"tool","tool_call_id":"b"}',
        '{"content":"Well?","role":"user"}',
    ]
    assert not any(row.problems for row in chats[1])


def test_reports_all_validation_errors_without_dropping_messages(chats):
    assert [(row.turn, row.problems) for row in chats[2]] == [
        (
            0,
            [
                "early: unmet dependency",
                "u: unknown tool",
                "u: no result",
                "x: dependency cycle",
                "y: dependency cycle",
            ],
        ),
        *[(2, [])] * 3,
        (
            1,
            [
                "late: malformed arguments",
                "late: several results",
                "x: repeated id",
                "$.town: not allowed",
                "no result",
            ],
        ),
        (2, []),
        (3, []),
        *[(2, ["without a call"])] * 2,
    ]


def test_long_conversation_is_in_topological_order(chats):
    assert [row.position for row in chats[3]] == list(range(len(CONVERSATIONS[3])))
    messages = [json.loads(row.json) for row in chats[3]]
    for start in range(0, len(messages), 9):
        calls = messages[start]["tool_calls"]
        call_ids = [call["id"] for call in calls]
        assert all(
            set(call.get("depends_on", [])) <= set(call_ids[:i])
            for i, call in enumerate(calls)
        )
        assert [
            tool_result["tool_call_id"]
            for tool_result in messages[start + 1 : start + 9]
        ] == call_ids


def test_handles_nulls_duplicates_and_long_texts(chats):
    assert [json.loads(row.json).get("content") for row in chats[None]] == [
        "",
        None,
        LONG_TEXT,
        "last",
    ]


def test_jsonl_is_canonical_and_splits_long_conversations(linked):
    lines = to_conversation_jsonl(linked, messages_per_line=200).collect()
    assert sorted(
        (line.part, line.n_messages) for line in lines if line.conv_id == 3
    ) == [(0, 200), (1, 70)]
    for line in lines:
        assert line.json == json.dumps(
            json.loads(line.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


def test_empty_input_returns_no_rows(table, tools):
    assert link_tool_calls(table(MESSAGES_SCHEMA, []), tools).isEmpty()


def test_strict_json_requires_single_complete_value(table):
    cases = {
        '{"b": [1.50, 2.0, {"z": null, "a": true}], "a": ""}': '{"a":"","b":[1.5,2,{"a":true,"z":null}]}'
    }
    cases |= {"null": "null"} | dict.fromkeys(
        ["", "{", "{} x", "1, 2", "{'a': 1}", "[1]]", None]
    )
    texts = table("text string", [(text,) for text in cases])
    assert_rows_equal(
        texts.withColumn("json", to_canonical_json(parse_strict_json(F.col("text")))),
        list(cases.items()),
    )


def test_schema_validation_is_recursive(table):
    item_schema = {
        "properties": {"n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 9}},
        "required": ["n"],
    }
    nested_schema = {
        "properties": {"a.b": {"items": item_schema, "maxItems": 3}},
        "additionalProperties": {"type": "null"},
    }
    string_schema = {"type": ["string", "null"], "minLength": 2, "pattern": "^[a-z]+$"}
    cases = [
        (nested_schema, {"a.b": [{"n": 1}, {"n": 8.0}], "other": None}, []),
        (
            nested_schema,
            {"a.b": [{"n": 0.5}], "x": 1},
            ["$.a.b[0].n: minimum", "$.a.b[0].n: type", "$.x: type"],
        ),
        (
            nested_schema,
            {"a.b": [{}, {"n": 9}, 7, 7]},
            ["$.a.b: maxItems", "$.a.b[0].n: required", "$.a.b[1].n: exclusiveMaximum"],
        ),
        (item_schema, {"n": "0"}, ["$.n: type"]),
        (item_schema, {"n": None}, ["$.n: type"]),
        (string_schema, None, []),
        (string_schema, "Ü", ["$: minLength", "$: pattern"]),
        (string_schema, True, ["$: type"]),
        ({"enum": [1, "two", None, {"a": 1}]}, {"a": 1.0}, []),
        ({"enum": [1, None]}, None, []),
        ({"enum": [1, "two"]}, "1", ["$: enum"]),
        ({"const": 2, "maximum": 2.5}, 3, ["$: const", "$: maximum"]),
        (True, [1], []),
    ]
    rows = [
        (json.dumps(schema), json.dumps(value), violations)
        for schema, value, violations in cases
    ]
    input_df = table("schema string, value string", [row[:2] for row in rows])
    assert_rows_equal(
        input_df.withColumn(
            "problems",
            find_schema_violations(F.parse_json("value"), F.parse_json("schema")),
        ),
        rows,
    )
