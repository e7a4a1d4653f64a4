"""Formatted conversations with hand-made calls; all messages are made up for the test."""

import json

from jobrefine.llm import chat

MESSAGES = ("conv_id long, turn long, role string, text string, "
            "calls array<struct<id: string, name: string, arguments: string>>, call_id string, at int")
TOOLS = [("add", '{"properties":{"a":{"type":"number"},"b":{"type":"integer"}},"required":["a"]}'), ("now", "{}")]


def test_links_orders_and_checks_calls(spark):
    rows = [
        (1, 0, "user", 'Add "one" é', None, None, 0),
        (1, 3, "assistant", None, [("x", "add", '{"b": 2, "a": 1.5}'), ("y", "now", "{}"), ("z", "add", '{"b": 2}')], None, 0),
        (1, 4, "user", "well?", None, None, 0),
        (1, 5, "tool", "noon", None, "y", 0),
        (1, 1, "tool", "3.5", None, "x", 0),
        (1, 6, "tool", "?", None, "none", 0),
        (2, 0, "assistant", "", [("x", "add", '{"a":"1"}'), ("x", "gone", "not json"), (None, "add", None)], None, 0),
        (3, None, None, None, None, None, 0), (3, None, None, None, None, None, 0),
        (None, 1, "user", "no id", [], None, 0),
    ]
    got = {r["conv_id"]: r for r in chat.format_conversations(
        spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(TOOLS, "name string, parameters string")).collect()}
    first = json.loads(got[1]["conversation"])
    assert [m.get("content") for m in first] == ['Add "one" é', None, "3.5", "noon", "well?", "?"]
    assert [c["arguments"] for c in first[1]["tool_calls"]] == [{"a": 1.5, "b": 2}, {}, {"b": 2}]
    assert '{"role":"assistant","tool_calls":[{"arguments":{"a":1.5,"b":2},"id":"x","name":"add"}' in got[1]["conversation"]
    assert tuple(got[1])[2:] == (6, 3, 1, 2, 1)
    second = json.loads(got[2]["conversation"])[0]
    assert [c.get("arguments") for c in second["tool_calls"]] == [{"a": "1"}, "not json", None]
    assert tuple(got[2])[2:] == (1, 3, 3, 0, 0)
    assert json.loads(got[3]["conversation"]) == [{}, {}]
    assert json.loads(got[None]["conversation"]) == [{"content": "no id", "role": "user"}]


def test_empty_tables(spark):
    messages = spark.createDataFrame([], MESSAGES)
    assert chat.format_conversations(messages, spark.createDataFrame([], "name string, parameters string")).collect() == []


CASES = [  # schema, arguments that obey it, arguments that don't
    ({"properties": {"a": {"type": ["string", "null"]}}}, [{"a": "x"}, {"a": None}, {}], [{"a": 1}]),
    ({"properties": {"a": {"type": "integer"}}}, [{"a": 2}, {"a": 2.0}], [{"a": 2.5}, {"a": "2"}, {"a": None}, {"a": True}]),
    ({"properties": {"a": {"type": "number"}}}, [{"a": 2}, {"a": 2.5}, {"a": 1e300}], [{"a": [2]}]),
    ({"properties": {"a": {"enum": ["x", 1, None, {"k": [1]}]}}},
     [{"a": "x"}, {"a": 1}, {"a": None}, {"a": {"k": [1]}}], [{"a": "y"}, {"a": "1"}, {"a": {"k": []}}]),
    ({"properties": {"a": {}}, "additionalProperties": False}, [{"a": 1}, {}], [{"a": 1, "b": 2}, {"b": None}]),
    ({"additionalProperties": {"type": "boolean"}}, [{"b": True}], [{"b": "true"}]),
    ({"properties": {"a": {"type": "array", "items": {"type": "string"}}}}, [{"a": []}, {"a": ["x"]}],
     [{"a": ["x", 1]}, {"a": [None]}, {"a": "x"}]),
    ({"properties": {"a": {"type": "object", "required": ["b"], "properties": {
        "b": {"type": "array", "items": {"properties": {"c": {"enum": [1, 2]}}, "required": ["c"]}}}}}},
     [{"a": {"b": [{"c": 1}, {"c": 2}]}}, {"a": {"b": []}}, {}],
     [{"a": {}}, {"a": {"b": [{"c": 3}]}}, {"a": {"b": [{"c": 1}, {}]}}]),
    ({"properties": {"a": False, "{\"[": True}}, [{"{\"[": 1}], [{"a": 1}]),
]


def test_each_schema_keyword(spark):
    tools = [(str(n), json.dumps(schema)) for n, (schema, _, _) in enumerate(CASES)] + [("broken", "{"), ("none", None)]
    calls = [(str(n), json.dumps(arguments), valid) for n, (_, good, bad) in enumerate(CASES)
             for valid, group in ((True, good), (False, bad)) for arguments in group]
    calls += [("broken", "{}", False), ("none", "{}", False), ("0", "[]", False), ("0", "null", False)]
    rows = [(n, 0, "assistant", None, [("id", tool, arguments)], None, 0) for n, (tool, arguments, _) in enumerate(calls)]
    got = {r["conv_id"]: r["n_invalid_calls"] for r in chat.format_conversations(
        spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(tools, "name string, parameters string")).collect()}
    assert [c for n, c in enumerate(calls) if (got[n] == 0) != c[2]] == []
