"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from trailflow.llm import tool_calls
from trailflow.llm.json_schema import find_violations
from trailflow.llm.tool_calls import link_tool_calls
from trailflow.storage import create_small_dataframe

ROW_SCHEMA = {"required": ["a.b"], "properties": {"a.b": {"enum": [1, "x"]}}}
SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "maxLength": 3},
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "rows": {"type": "array", "maxItems": 2, "items": ROW_SCHEMA},
        "free": {},
    },
}


def make_tool_call(call_id: str, *dependencies: str, **overrides) -> str:
    body = {
        "id": call_id,
        "name": "find",
        "arguments": {"q": "x"},
        "depends_on": dependencies,
    } | overrides
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id: str, content: object = "ok") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def run_link_tool_calls(spark, turns: list[tuple]):
    turns = create_small_dataframe(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = dict.fromkeys(
        ("at", "kind", "call", "name", "position", "tie", "slot", "message"),
        F.lit("extra"),
    )
    tools = [("find", json.dumps(SCHEMA))] * 2 + [("anything", None), (None, "{}")]
    return link_tool_calls(
        turns.withColumns(conflicting_columns),
        create_small_dataframe(spark, tools, "name string, parameters string"),
    )


def generate_random_dag(seed: int) -> dict[str, list[str]]:
    """Return a random DAG as a shuffled mapping from call ID to its dependencies."""
    rng = random.Random(seed)
    dependencies = {
        f"c{n}": [f"c{m}" for m in rng.sample(range(n // 4 * 4), min(n // 4, 2))]
        for n in range(16)
    }
    return dict(rng.sample(sorted(dependencies.items()), len(dependencies)))


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    """Return linked messages grouped by conversation ID and sorted by position."""
    non_canonical_call = '<tool_call> { "name":"anything", "id":"a", "arguments":{"z":[1.50,{"y":"\\u00e9","x":null}],"a":true} }'
    turns = [
        *(
            (1, 0, "tool", result("b")),
            (1, 1, "assistant", f"Wait. {make_tool_call('b', 'a')}"),
            (1, 2, "user", "well?"),
        ),
        *(
            (1, 3, "assistant", make_tool_call("a")),
            (1, 4, "assistant", "Done."),
            (1, 5, "tool", result("a")),
        ),
        (
            2,
            0,
            "assistant",
            make_tool_call("a")
            + make_tool_call("a")
            + make_tool_call("b", "lost")
            + make_tool_call("c", name="?")
            + make_tool_call("d", arguments={}),
        ),
        (
            2,
            1,
            "tool",
            result("a")
            + result("a", 2)
            + result("z")
            + result("c")
            + result("d")
            + "<tool_response>{",
        ),
        (
            3,
            0,
            "assistant",
            make_tool_call("a", "b")
            + make_tool_call("b", "a")
            + make_tool_call("c", "a")
            + make_tool_call("d", "d")
            + make_tool_call("e"),
        ),
        (4, 0, "assistant", non_canonical_call),
        (4, 1, "tool", result("a", {"b": 1, "a": ["\n"]})),
        (4, 2, "assistant", make_tool_call("b", "a", "a", arguments='{"q": "x"}')),
        *[
            (None, None, None, None),
            (None, 1, "user", make_tool_call("quoted")),
            (None, 1, "user", "x" * 2_000_000),
        ]
        * 2,
        *(
            (5, turn, "assistant", make_tool_call(f"c{turn}", *[f"c{turn - 1}"][:turn]))
            for turn in range(500)
        ),
        *(
            (seed, turn, "assistant", make_tool_call(call_id, *dependencies))
            for seed in range(10, 15)
            for turn, (call_id, dependencies) in enumerate(
                generate_random_dag(seed).items()
            )
        ),
    ]
    messages_df = run_link_tool_calls(spark, turns)
    assert "Python" not in get_physical_plan(
        messages_df
    ) and "InArrow" not in get_physical_plan(messages_df)
    chats = {}
    for message in sorted(messages_df.collect(), key=lambda row: row.position):
        assert message.position == len(chats.setdefault(message.conv_id, []))
        chats[message.conv_id].append(message)
    return chats


def test_orders_results_after_calls_and_calls_after_dependencies(chats):
    assert [(message.kind, message.call_id, message.turn) for message in chats[1]] == [
        *(("prose", None, 1), ("prose", None, 2), ("call", "a", 3), ("result", "a", 5)),
        *(("call", "b", 1), ("result", "b", 0), ("prose", None, 4)),
    ]
    assert not any(message.problems for message in chats[1])


def test_flags_invalid_messages_without_dropping_them(chats):
    assert [
        (message.kind, message.call_id, *message.problems) for message in chats[2]
    ] == [
        *(("call", "a"), ("result", "a"), ("call", "a", "duplicate_id")),
        *(
            ("call", "b", "unanswered", "unknown_dependency"),
            ("call", "c", "unknown_tool"),
            ("result", "c"),
        ),
        *(
            ("call", "d", "$.q: required"),
            ("result", "d"),
            ("result", "a", "duplicate_id"),
        ),
        *(("result", "z", "orphan_result"), ("result", None, "malformed")),
    ]


def test_calls_in_or_downstream_of_cycle_are_ordered_last(chats):
    actual = [
        (message.call_id, "dependency_cycle" in message.problems)
        for message in chats[3]
    ]
    assert actual == [("e", False), ("a", True), ("b", True), ("c", True), ("d", True)]


def test_messages_are_canonical_json(chats):
    assert [message.message for message in chats[4]] == [
        '{"role":"assistant","tool_calls":[{"arguments":{"a":true,"z":[1.5,{"x":null,"y":"é"}]},'
        '"depends_on":[],"id":"a","name":"anything"}]}',
        '{"content":{"a":["\\n"],"b":1},"role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_calls":[{"arguments":{"q":"x"},"depends_on":["a"],"id":"b","name":"find"}]}',
    ]


def test_handles_nulls_ties_duplicates_and_long_turns(chats):
    first, *tied = (json.loads(message.message) for message in chats[None])
    assert first == {"content": "", "role": None}
    assert sorted(message["content"] for message in tied) == [
        make_tool_call("quoted"),
        "x" * 2_000_000,
    ]


def test_preserves_order_of_long_sorted_chain(chats):
    assert [message.turn for message in chats[5]] == list(range(500))


@pytest.mark.parametrize("seed", range(10, 15))
def test_sorts_shuffled_calls_topologically(chats, seed):
    positions = {message.call_id: message.position for message in chats[seed]}
    assert all(
        positions[dependency] < positions[call_id]
        for call_id, dependencies in generate_random_dag(seed).items()
        for dependency in dependencies
    )
    assert all(message.problems == ["unanswered"] for message in chats[seed])


def test_long_unsorted_chains_and_cycle_converge_in_few_iterations(spark, monkeypatch):
    def make_call_turns(conv_id: int, get_dependencies) -> list[tuple]:
        return [
            (
                conv_id,
                turn,
                "assistant",
                make_tool_call(f"c{turn}", *(f"c{n}" for n in get_dependencies(turn))),
            )
            for turn in range(200)
        ]

    reversed_chain = make_call_turns(1, lambda turn: [turn + 1] * (turn < 199))
    rotated_chain = make_call_turns(2, lambda turn: [(turn - 1) % 200] * (turn < 199))
    cycle = make_call_turns(3, lambda turn: [(turn - 1) % 200])
    iterations = []
    original_best_moves = tool_calls._best_moves
    monkeypatch.setattr(
        tool_calls,
        "_best_moves",
        lambda *args: iterations.append(1) or original_best_moves(*args),
    )

    messages_df = run_link_tool_calls(spark, reversed_chain + rotated_chain + cycle)
    assert_same_rows(
        messages_df.select(
            "conv_id",
            "turn",
            "position",
            F.array_contains("problems", "dependency_cycle"),
        ),
        [
            row
            for n in range(200)
            for row in (
                (1, n, 199 - n, False),
                (2, n, (n + 1) % 200, False),
                (3, n, n, True),
            )
        ],
    )
    assert len(iterations) < 16


def test_empty_input_returns_no_messages(spark):
    assert run_link_tool_calls(spark, []).count() == 0


def test_validates_values_at_every_nesting_level(spark):
    cases = {
        '{"q": "é\U0001f3c3x", "n": 2.0, "rows": [{"a.b": 1.0}, 7], "free": [null]}': (),
        '{"q": "x", "n": null}': (),
        '{"q": null, "n": "2"}': ("$.n: type", "$.q: type"),
        '{"q": "", "n": 0.5}': ("$.n: minimum", "$.n: type", "$.q: minLength"),
        '{"q": "long", "n": 10, "Q": 1}': (
            "$.Q: not allowed",
            "$.n: maximum",
            "$.q: maxLength",
        ),
        '{"q": "x", "rows": [{}, {"a.b": "1"}]}': (
            "$.rows[0].a.b: required",
            "$.rows[1].a.b: enum",
        ),
        '{"q": "x", "rows": [[], [], []]}': ("$.rows: maxItems",),
        "[]": ("$: type",),
    }
    input_df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    violations_df = input_df.select(
        "text",
        find_violations(F.parse_json("text"), F.parse_json(F.lit(json.dumps(SCHEMA)))),
    )
    assert_same_rows(violations_df, cases.items())


def assert_violations(spark, cases: list[tuple]) -> None:
    expected = [
        (json.dumps(schema), json.dumps(value), tuple(violations))
        for schema, value, *violations in cases
    ]
    input_df = create_small_dataframe(
        spark, [case[:2] for case in expected], "schema string, value string"
    ).repartition(2)
    assert_same_rows(
        input_df.select(
            "*", find_violations(F.parse_json("value"), F.parse_json("schema"))
        ),
        expected,
    )


def test_validates_constants_patterns_and_exclusive_bounds(spark):
    numeric_bounds = {"exclusiveMinimum": 0, "exclusiveMaximum": 1}
    boolean_bounds = {
        "minimum": 0,
        "exclusiveMinimum": True,
        "maximum": 1,
        "exclusiveMaximum": False,
    }
    cases = [
        *(
            (numeric_bounds, 0, "$: exclusiveMinimum"),
            (numeric_bounds, 1, "$: exclusiveMaximum"),
            (numeric_bounds, 0.5),
            (numeric_bounds, "0"),
        ),
        *((boolean_bounds, 0, "$: exclusiveMinimum"), (boolean_bounds, 1)),
        *(
            ({"const": None}, 0, "$: const"),
            ({"const": None}, None),
            ({"const": {"a": 1, "b": 2}}, {"b": 2.0, "a": 1}),
        ),
        *(
            ({"pattern": "^a+$"}, "ab", "$: pattern"),
            ({"pattern": "b"}, "abc"),
            ({"pattern": "b"}, 1),
        ),
    ]
    assert_violations(spark, cases)


def test_validates_refs_and_composed_schemas(spark):
    one_of_schema = {"oneOf": [{"type": "integer"}, {"minimum": 2}]}
    nested_schema = {
        "items": {
            "anyOf": [
                {"type": "null"},
                {"type": "object", "properties": {"n": one_of_schema}},
            ]
        }
    }
    node_schema = {
        "properties": {"n": {"type": "integer"}, "next": {"$ref": "#/$defs/a~1b%20c"}}
    }
    linked_list_schema, nested_value = {
        "$defs": {"a/b c": node_schema},
        "$ref": "#/$defs/a~1b%20c",
    }, {"n": "x"}
    for _ in range(40):
        nested_value = {"n": 1, "next": nested_value}
    cases = [
        *(
            (one_of_schema, 1),
            (one_of_schema, 2.5),
            (one_of_schema, 3, "$: oneOf"),
            (one_of_schema, 1.5, "$: oneOf"),
        ),
        *(({"not": one_of_schema}, 3), ({"not": one_of_schema}, 1, "$: not")),
        (nested_schema, [None, {"n": 1}, {"n": 3}, 7], "$[2]: anyOf", "$[3]: anyOf"),
        (
            {"allOf": [{"minimum": 2}, {"$ref": "#/allOf/0"}, {"type": "string"}]},
            1,
            "$: minimum",
            "$: type",
        ),
        *(
            (linked_list_schema, {"n": 1, "next": {}}),
            (linked_list_schema, nested_value, "$" + ".next" * 40 + ".n: type"),
        ),
        ({"type": "array", "items": {"$ref": "#"}}, [[], [[1]]], "$[1][0][0]: type"),
    ]
    assert_violations(spark, cases)


def test_validates_recursive_one_of_at_any_depth(spark):
    schema = {
        "oneOf": [
            {"properties": {"op": {"const": op}, "of": {"$ref": "#"}}} for op in "abc"
        ]
    }
    valid, invalid = {"op": "a"}, {"op": "z"}
    for op in "abc" * 10:
        valid = {"op": op, "of": valid}
        invalid = {"op": op, "of": invalid}
    assert_violations(spark, [(schema, valid), (schema, invalid, "$: oneOf")])


def test_reports_unchecked_keywords_as_violations(spark):
    even_schema = {"multipleOf": 2}
    cases = [
        ({"properties": {"n": even_schema}}, {"n": 3}, "$.n: unchecked multipleOf"),
        *(
            ({"not": even_schema}, 3, "$: unchecked multipleOf"),
            ({"anyOf": [even_schema, {"minimum": 0}]}, 3),
        ),
        *(
            ({"$ref": target}, 1, "$: unchecked $ref")
            for target in ("#", "#/lost", "#anchor", "other.json#")
        ),
        ({"pattern": "("}, "a", "$: unchecked pattern"),
        ({"items": [{"type": "string"}]}, [1], "$: unchecked items"),
        (
            {
                "title": "t",
                "x-note": 1,
                "properties": {"multipleOf": {"default": even_schema}},
            },
            {"multipleOf": 3},
        ),
    ]
    assert_violations(spark, cases)
