"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_colliding_columns
from tests.support import collect_sorted_rows
from wearline.llm.json_schema import find_schema_violations
from wearline.llm.tool_calls import link_tool_calls, serialise_chats
from wearline.runtime import create_local_df

TOOLS = {"f": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def call(call_id, *dependencies, name="f", **arguments) -> str:
    arguments |= {f"from_{dep_id}": {"$ref": dep_id} for dep_id in dependencies}
    return f"<tool_call>{json.dumps(dict(name=name, id=call_id, arguments=arguments))}</tool_call>"


def result(call_id, content="ok") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def create_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_chat_is_ordered_by_dependencies_and_serialised_canonically(spark, capsys):
    encoded = json.dumps(
        dict(id="a", name="f", arguments='{"z": 1.50, "b": {"y": 1, "x": 2}}')
    )
    chat = [
        (1, 3, "tool", result("a", {"k": [1, None], "b": "é"})),
        (1, 4, "assistant", "Done."),
        (
            1,
            1,
            "assistant",
            f"Wait.\n{call('b', 'a')} <tool_call>{encoded}</tool_call>",
        ),
        (1, 2, "tool", result("b")),
        (1, 0, "user", f'Say "{call("x")}"'),
    ]
    records = serialise_chats(
        link_tool_calls(with_colliding_columns(create_turns_df(spark, chat)), TOOLS)
    )
    messages = [
        dict(role="user", content=chat[-1][3]),
        dict(role="assistant", content="Wait."),
        dict(
            role="tool_call",
            id="a",
            name="f",
            arguments={"z": 1.5, "b": {"y": 1, "x": 2}},
        ),
        dict(role="tool", id="a", name="f", content={"k": [1, None], "b": "é"}),
        dict(role="tool_call", id="b", name="f", arguments={"from_a": {"$ref": "a"}}),
        dict(role="tool", id="b", name="f", content="ok"),
        dict(role="assistant", content="Done."),
    ]
    json_options = dict(sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert collect_sorted_rows(records) == [
        (1, 0, 7, 2, [], True, json.dumps({"messages": messages}, **json_options))
    ]
    records.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Cartesian" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_reports_validation_errors_without_dropping_messages(spark):
    def turns_with_results(text, *call_ids):
        return [
            (0, "assistant", text),
            *((1, "tool", result(call_id)) for call_id in call_ids),
        ]

    forward_reference = [
        *turns_with_results(call("a", "b"), "a", "b"),
        (2, "assistant", call("b")),
    ]
    cases = [
        ([], 2, [(0, "user", None), (0, "user", "x" * 500_000)]),
        (
            ["malformed_call"],
            2,
            turns_with_results('<tool_call>{"id"</tool_call><tool_call>[1]'),
        ),
        (["malformed_result"], 2, [(0, "tool", "plain"), (1, "tool", None)]),
        (["unknown_tool"], 2, turns_with_results(call("a", name="g"), "a")),
        (["$.n: type"], 2, turns_with_results(call("a", n="1"), "a")),
        (["duplicate_id"], 3, turns_with_results(call("a") + call("a", n=1), "a")),
        (["unanswered"], 1, turns_with_results(call("a"))),
        (["duplicate_result"], 3, turns_with_results(call("a"), "a", "a")),
        (["orphan_result"], 1, [(0, "tool", result("a"))]),
        (["unresolved_reference"], 2, turns_with_results(call("a", "nowhere"), "a")),
        (["unresolved_reference"], 4, forward_reference),
        (
            ["cyclic_reference"],
            4,
            turns_with_results(call("a", "b") + call("b", "a"), "a", "b"),
        ),
        (["missing_role", "missing_turn"], 2, [(None, None, None)] * 2),
    ]
    conv_ids = [None, *range(1, len(cases))]
    rows = [
        (conv_id, *turn)
        for conv_id, (_, _, chat) in zip(conv_ids, cases)
        for turn in chat
    ]
    records = serialise_chats(link_tool_calls(create_turns_df(spark, rows), TOOLS))
    expected = [
        (conv_id, errors, n) for conv_id, (errors, n, _) in zip(conv_ids, cases)
    ]
    assert collect_sorted_rows(records, "conv_id", "errors", "n_messages") == expected


def test_large_conversation_of_random_dags_is_topologically_sorted(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(0, 40_000, 700):
        call_ids = [f"{turn}.{i}" for i in range(6)]
        for call_id in call_ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-7:], min(len(dependencies), rng.randrange(3))
            )
        text = "".join(
            call(call_id, *dependencies[call_id]) for call_id in rng.sample(call_ids, 6)
        )
        rows += [(7, turn, "assistant", text)]
        rows += [
            (7, rng.randrange(50_000), "tool", result(call_id)) for call_id in call_ids
        ]
    messages = link_tool_calls(create_turns_df(spark, rows), TOOLS)
    positions = {(row.role, row.call_id): row.position for row in messages.collect()}
    assert sorted(positions.values()) == list(range(2 * len(dependencies)))
    for call_id, dep_ids in dependencies.items():
        assert positions["tool_call", call_id] < positions["tool", call_id]
        assert all(
            positions["tool", dep_id] < positions["tool_call", call_id]
            for dep_id in dep_ids
        )
    parts = collect_sorted_rows(
        serialise_chats(messages, max_messages=500), "part", "n_messages", "valid"
    )
    assert parts == [(0, 500, True), (1, len(positions) - 500, True)]


def test_validates_values_against_nested_schema(spark):
    tag_schema = {"type": "string", "pattern": "^#", "maxLength": 3}
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
            "unit": {"enum": ["c", 1, None]},
            "tags": {"type": ["array", "null"], "items": tag_schema, "minItems": 1},
            "flags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"n": 2.0, "unit": null, "tags": null, "flags": {"a": true}}': [],
        '{"n": 1.5, "unit": "1"}': ["$.n: type", "$.unit: enum"],
        '{"n": 10, "tags": []}': ["$.n: exclusiveMaximum", "$.tags: minItems"],
        '{"n": 0, "tags": ["#a", "long", 3]}': [
            "$.n: minimum",
            "$.tags[1]: pattern",
            "$.tags[1]: maxLength",
            "$.tags[2]: type",
        ],
        '{"x": 1, "flags": {"a": 0}}': [
            "$.n: required",
            "$.flags.a: type",
            "$.x: additionalProperties",
        ],
        '{"n": null}': ["$.n: type"],
        "[1]": ["$: type"],
    }
    df = create_local_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            df.select(
                "text", find_schema_violations(F.parse_json("text"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("text"), {"oneOf": []})


def test_empty_input_returns_no_records(spark):
    assert (
        serialise_chats(link_tool_calls(create_turns_df(spark, []), {})).collect() == []
    )
