"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from daybook.llm.json_values import canonical, check_schema, parse, find_violations
from daybook.llm.tool_calls import CALLS_TYPE, format_conversations, link_tool_calls
from tests.comparing import collect_sorted_rows

TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    },
    "now": {},
}
TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"


def make_message_turn(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def make_tool_call(call_id, *depends_on, name="now", arguments=None):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_turn(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture
def formatted(frame):
    return lambda rows, **options: format_conversations(
        frame(TURNS_SCHEMA, *rows).repartition(3), TOOL_SCHEMAS, **options
    )


def test_formats_conversation_as_canonical_json_with_results_after_calls(formatted):
    turns = [
        make_tool_result_turn(1, 0, "sum", "3"),
        make_message_turn(1, 1, "user", 'Add "é"\n'),
        make_tool_call_turn(
            1,
            2,
            make_tool_call(
                "sum", "clock", name="add", arguments='{ "b": [1.50], "a": 2.0 }'
            ),
            make_tool_call("clock"),
        ),
        make_message_turn(1, 3, "assistant", ""),
        make_tool_result_turn(1, 4, "clock", None),
    ]
    expected = (
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{},"id":"clock","name":"now"},'
        '{"arguments":{"a":2,"b":[1.5]},"id":"sum","name":"add"}]},'
        '{"content":null,"name":"now","role":"tool","tool_call_id":"clock"},'
        '{"content":"3","name":"add","role":"tool","tool_call_id":"sum"},'
        '{"content":"","role":"assistant"}]}'
    )
    assert collect_sorted_rows(formatted(turns * 2)) == [
        (1, 0, 0, expected, 5, 2, 2, [], True)
    ]


def test_groups_messages_and_results_into_deduplicated_exchanges(frame):
    turns = [
        make_message_turn(1, 0, "user", "hi"),
        make_tool_call_turn(1, 1, make_tool_call("a"), make_tool_call("b")),
        make_tool_result_turn(1, 2, "a"),
    ]
    exchanges_df = link_tool_calls(frame(TURNS_SCHEMA, *turns * 2), TOOL_SCHEMAS)
    assert collect_sorted_rows(
        exchanges_df, "place.turn", "n_messages", "problems"
    ) == [(0, 1, []), (1, 2, ["missing_result: b"])]


def test_reports_each_problem_without_dropping_messages(formatted):
    cases = {
        "unknown_tool: a": [
            make_tool_call_turn(0, 0, make_tool_call("a", name="other")),
            make_tool_result_turn(0, 1, "a"),
        ],
        "malformed_arguments: a": [
            make_tool_call_turn(1, 0, make_tool_call("a", arguments='{"a":')),
            make_tool_result_turn(1, 1, "a"),
        ],
        "invalid_arguments ($.a type): a": [
            make_tool_call_turn(
                2, 0, make_tool_call("a", name="add", arguments='{"a":true}')
            ),
            make_tool_result_turn(2, 1, "a"),
        ],
        "missing_id": [make_tool_call_turn(3, 0, make_tool_call(None))],
        "duplicate_id: a": [
            make_tool_call_turn(4, 0, make_tool_call("a")),
            make_tool_result_turn(4, 1, "a"),
            make_tool_call_turn(4, 2, make_tool_call("a")),
        ],
        "duplicate_id: b": [
            make_tool_call_turn(5, 0, make_tool_call("b"), make_tool_call("b")),
            make_tool_result_turn(5, 1, "b"),
        ],
        "missing_result: a": [make_tool_call_turn(6, 0, make_tool_call("a"))],
        "dependency_cycle: a": [
            make_tool_call_turn(7, 0, make_tool_call("a", "a")),
            make_tool_result_turn(7, 1, "a"),
        ],
        "unmet_dependency: a": [
            make_tool_call_turn(8, 0, make_tool_call("a", "b")),
            make_tool_call_turn(8, 1, make_tool_call("b")),
            *(make_tool_result_turn(8, 2, call_id) for call_id in "ab"),
        ],
        "unmet_dependency: b": [
            make_tool_call_turn(9, 0, make_tool_call("b", "absent", None)),
            make_tool_result_turn(9, 1, "b"),
        ],
        "orphan_result: a": [make_tool_result_turn(10, 0, "a")],
        "orphan_result": [make_tool_result_turn(11, 0, None)],
        "duplicate_result: a": [
            make_tool_call_turn(12, 0, make_tool_call("a")),
            make_tool_result_turn(12, 1, "a"),
            make_tool_result_turn(12, 2, "a", "again"),
        ],
        "missing_role": [make_message_turn(13, 0, None, None)],
    }
    actual = collect_sorted_rows(
        formatted([row for rows in cases.values() for row in rows]),
        "conv_id",
        "problems",
        "chat_json",
    )

    assert [
        (problems, len(json.loads(chat_json)["messages"]))
        for _, problems, chat_json in actual
    ] == [([problem], len(rows)) for problem, rows in cases.items()]


def test_sorts_random_dependencies_topologically(formatted):
    rng, turns, dependencies = random.Random(0), [], {}
    for conv_id in range(30):
        call_ids = [f"{conv_id}-{n}" for n in range(8)]
        dependencies |= {
            call_id: rng.sample(call_ids[:n], min(n, rng.randrange(3)))
            for n, call_id in enumerate(call_ids)
        }
        for turn, batch in enumerate([call_ids[:3], call_ids[3:]]):
            turns.append(
                make_tool_call_turn(
                    conv_id,
                    turn,
                    *(
                        make_tool_call(call_id, *dependencies[call_id])
                        for call_id in rng.sample(batch, len(batch))
                    ),
                )
            )
        turns += [
            make_tool_result_turn(conv_id, rng.randrange(-5, 5), call_id, call_id)
            for call_id in call_ids
        ]

    for valid, chat_json in collect_sorted_rows(formatted(turns), "valid", "chat_json"):
        messages = json.loads(chat_json)["messages"]
        order = [
            call["id"] for message in messages for call in message.get("tool_calls", [])
        ]
        assert valid and chat_json == canonical(parse(chat_json))
        assert [message["content"] for message in messages] == [
            None,
            *order[:3],
            None,
            *order[3:],
        ]
        assert all(
            order.index(dependency) < order.index(call_id)
            for call_id in order
            for dependency in dependencies[call_id]
        )


def test_output_is_order_independent_with_nulls_ties_long_text_and_extra_columns(frame):
    turns = [
        make_message_turn(None, None, "user", "last"),
        make_message_turn(None, 0, "user", "x" * 10**6),
        make_message_turn(None, 0, "user", "tie"),
    ]
    turns += [
        make_tool_call_turn(None, 1, ("a", "now", "", None)),
        make_tool_result_turn(None, None, "a"),
        make_tool_call_turn(None, 2, None),
    ]
    extra_columns = {
        name: lit(name)
        for name in ("place", "message", "salt", "id", "call", "problems", "_salt")
    }

    results = [
        collect_sorted_rows(
            format_conversations(
                frame(TURNS_SCHEMA, *rows).withColumns(extra_columns), TOOL_SCHEMAS
            )
        )
        for rows in (turns, turns[::-1])
    ]

    ((conv_id, _, _, chat_json, *counts, problems, _),) = results[0]
    assert results[0] == results[1]
    assert (conv_id, counts, problems) == (
        None,
        [6, 2, 1],
        ["unknown_tool", "missing_id"],
    )
    assert [message["content"] for message in json.loads(chat_json)["messages"]][
        2:
    ] == [None, "ok", None, "last"]


def test_splits_large_conversation_into_bounded_parts(formatted):
    long_conversation = [
        make_message_turn(1, turn, "user", str(turn)) for turn in range(100)
    ]
    long_conversation += [
        make_tool_call_turn(1, 100, make_tool_call("a")),
        make_tool_result_turn(1, 900, "a"),
    ]
    tied_turns = [make_message_turn(2, None, "user", str(n)) for n in range(200)]

    parts = collect_sorted_rows(
        formatted(long_conversation + tied_turns, turns_per_part=40),
        "conv_id",
        "part",
        "piece",
        "n_messages",
    )

    assert parts[:3] == [(1, 0, 0, 40), (1, 1, 0, 40), (1, 2, 0, 22)]
    sizes = [size for *_, size in parts[3:]]
    assert (len(sizes), sum(sizes)) == (5, 200) and max(sizes) < 60


def test_handles_missing_tool_columns_and_empty_input(frame, formatted):
    text_only_df = frame(
        "conv_id int, turn int, role string, text string", (1, 0, "user", "hi")
    )
    assert collect_sorted_rows(format_conversations(text_only_df, {}), "chat_json") == [
        ('{"messages":[{"content":"hi","role":"user"}]}',)
    ]
    assert formatted([]).collect() == []


@pytest.mark.parametrize(
    "spellings",
    [
        ["100000000000000000000000", "1e23", "1.0E+23", "100000000000000000000000.0"],
        ["9007199254740993", "9007199254740993.0", "9.007199254740993e15"],
        ["0", "-0", "-0.0", "0e999999999999999999999"],
        ["0.25", "25e-2", "0.250"],
    ],
)
def test_equivalent_numbers_have_same_canonical_form(spellings):
    assert {canonical(parse(text)) for text in spellings} == {spellings[0]}


@pytest.mark.parametrize(
    "text",
    [
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        "9" * 400,
        '"\\ud800"',
        "[" * 100_000,
        "{'a':1}",
        "1 2",
    ],
)
def test_rejects_non_interoperable_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("schema", "good", "bad", "violation"),
    [
        ({"type": ["number", "null"]}, None, True, "$ type"),
        ({"enum": [1, "a"]}, 1, True, "$ enum"),
        ({"const": None}, None, 0, "$ const"),
        ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, 3, 2, "$ anyOf"),
        ({"exclusiveMaximum": 3}, "any text", 3, "$ exclusiveMaximum"),
        ({"pattern": "^a", "maxLength": 2}, "a😀", "ba", "$ pattern"),
        (
            {"items": {"minLength": 1}, "minItems": 1},
            ["a"],
            ["a", ""],
            "$[1] minLength",
        ),
        ({"required": ["a"]}, {"a": None}, {}, "$ required"),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            {"a": 1},
            {"b": 1},
            "$.b unexpected",
        ),
        ({"oneOf": [{"type": "integer"}, {"minimum": 3}]}, 2, 3, "$ oneOf"),
        ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, 2, 3, "$ maximum"),
        ({"not": {"type": "null"}}, 0, None, "$ not"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "$ multipleOf"),
        ({"uniqueItems": True}, [1, True], [{"a": 1}, {"a": 1}], "$ uniqueItems"),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", "b"],
            "$[1] unexpected",
        ),
        (
            {"minProperties": 1, "maxProperties": 1},
            {"a": 1},
            {"a": 1, "b": 2},
            "$ maxProperties",
        ),
        (
            {"patternProperties": {"^x": {}}, "additionalProperties": False},
            {"x1": 1},
            {"y": 1},
            "$.y unexpected",
        ),
        (
            {"$defs": {"a/b": {"minimum": 1}}, "items": {"$ref": "#/$defs/a~1b"}},
            [1],
            [0],
            "$[0] minimum",
        ),
    ],
)
def test_schema_keywords_accept_valid_and_reject_invalid_values(
    schema, good, bad, violation
):
    check_schema(schema)
    assert (find_violations(good, schema), find_violations(bad, schema)) == (
        [],
        [violation],
    )


def test_validates_nested_arguments_against_recursive_schema(frame):
    node_schema = {
        "type": "object",
        "properties": {"size": {"type": "integer"}, "next": {"$ref": "#/$defs/node"}},
    }
    nested_arguments = [
        '{"next":{"size":1e20}}',
        '{"next":{"next":{"size":"1"}}}',
        '{"next":' * 3000 + "{}" + "}" * 3000,
    ]
    turns = [
        make_tool_call_turn(
            conv_id, 0, make_tool_call("a", name="walk", arguments=text)
        )
        for conv_id, text in enumerate(nested_arguments)
    ]
    turns += [
        make_tool_result_turn(conv_id, 1, "a")
        for conv_id in range(len(nested_arguments))
    ]

    result_df = format_conversations(
        frame(TURNS_SCHEMA, *turns),
        {"walk": {"$defs": {"node": node_schema}, "$ref": "#/$defs/node"}},
    )

    assert collect_sorted_rows(result_df, "conv_id", "problems") == [
        (0, []),
        (1, ["invalid_arguments ($.next.next.size type): a"]),
        (2, ["invalid_arguments ($ depth): a"]),
    ]


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"properties": {"a": {"items": {"contains": {}}}}}, "contains"),
        (
            {"$defs": {"a": {"if": {}}}, "oneOf": [{"$ref": "#/$defs/a"}]},
            "keywords: if",
        ),
        ({"type": "text"}, "unknown types"),
        ({"items": [{}]}, "not a schema"),
        ({"pattern": "("}, "malformed"),
        ({"multipleOf": 0}, "above 0"),
        ({"$ref": "other.json#/a"}, "names no part"),
        ({"anyOf": [{"$ref": "#"}]}, "refers to itself"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        check_schema(schema)
