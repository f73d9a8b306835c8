import json
import random
import re

from pyspark.sql import functions as F

from martsmith.llm.json_schema import find_schema_violations
from martsmith.llm.tool_calls import MESSAGES, TOOLS, format_chats
from tests.support import get_executed_plan, create_df

# All chats and tools in this file are synthetic test data.
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["at"], "properties": {"at": {"type": "number"}}},
        },
        "code": {"pattern": "^a"},
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_message(conv_id, turn, role, text, *calls, answers=None):
    return dict(
        zip(MESSAGES.columns, (conv_id, turn, role, text, list(calls) or None, answers))
    )


def tools(spark):
    return TOOLS.of(
        spark,
        [
            {"name": "weather", "parameters": json.dumps(WEATHER_SCHEMA)},
            *[{"name": "any", "parameters": "{}"}] * 2,
        ],
    )


def format_messages(spark, messages, **options):
    return format_chats(
        MESSAGES.of(spark, messages).withColumn("message", F.lit("mine")),
        tools(spark),
        **options,
    )


def test_schema_validation_checks_arguments_recursively(spark):
    expected = {
        '{"city": "Oslo", "days": 7.0, "unit": 0, "stops": [{"at": 1.5, "x": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 2.5}': ["$: lacks city", "$.days: wrong type"],
        '{"city": null, "days": 8, "unit": "0"}': [
            "$.city: wrong type",
            "$.days: out of range",
            "$.unit: not in enum",
        ],
        '{"city": "X", "days": "3", "extra": null}': [
            "$.city: wrong length",
            "$.days: wrong type",
            "$.extra: not allowed",
        ],
        '{"city": "Oslo", "stops": [{}, {"at": true}, {"at": 1e999}]}': [
            "$.stops: wrong item count",
            "$.stops[0]: lacks at",
            "$.stops[1].at: wrong type",
            "$.stops[2].at: wrong type",
        ],
        '{"city": "Oslo", "code": "b"}': ["$.code: doesn't match the pattern"],
        "[1]": ["$: wrong type"],
    }
    values_df = create_df(spark, "value string", [(value,) for value in expected])
    violations_df = values_df.select(
        "value",
        find_schema_violations(
            F.parse_json("value"), F.parse_json(F.lit(json.dumps(WEATHER_SCHEMA)))
        ),
    )
    assert dict(violations_df.collect()) == expected


def test_chat_is_linked_ordered_and_serialised_canonically_without_python_udfs(spark):
    weather_call = make_tool_call(
        "w",
        "g",
        name="weather",
        arguments='{ "stops": [{"x": 1, "at": 2.50}],\n"city": "Tromsø" }',
    )
    messages = [
        make_message(1, 9, "assistant", 'It is "cold".\n'),
        make_message(1, 2, "tool", "-3", answers="w"),
        make_message(1, 7, "tool", "north", answers="g"),
        make_message(1, 1, "assistant", None, weather_call, make_tool_call("g")),
        make_message(1, 0, "user", "Weather?"),
    ]
    arguments = {"stops": [{"x": 1, "at": 2.5}], "city": "Tromsø"}
    tool_calls = [
        {"id": "g", "name": "any", "arguments": {}},
        {"id": "w", "name": "weather", "arguments": arguments},
    ]
    expected = [
        {"role": "user", "content": "Weather?"},
        {"role": "assistant", "tool_calls": tool_calls},
        {"role": "tool", "name": "any", "tool_call_id": "g", "content": "north"},
        {"role": "tool", "name": "weather", "tool_call_id": "w", "content": "-3"},
        {"role": "assistant", "content": 'It is "cold".\n'},
    ]
    canonical_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    result = format_messages(spark, messages * 2)
    assert [tuple(row) for row in result.collect()] == [
        (1, 0, 0, 5, 2, [], canonical_json)
    ]
    assert not re.search("Python|Pandas|ArrowEval|InArrow", get_executed_plan(result))


def test_tool_calls_are_topologically_sorted(spark):
    rng, dependencies = random.Random(5), {}
    for conv_id in range(30):
        call_ids = rng.sample("abcdefghijkl", 12)
        dependencies[conv_id] = {
            call_id: rng.sample(call_ids[:pos], min(pos, rng.randrange(3)))
            for pos, call_id in enumerate(call_ids)
        }
    messages = [
        make_message(
            n,
            0,
            "assistant",
            "",
            *(
                make_tool_call(call_id, *dependencies[n][call_id])
                for call_id in sorted(dependencies[n])
            ),
        )
        for n in dependencies
    ]
    rows = format_messages(spark, messages).collect()
    assert len(rows) == 30
    for row in rows:
        order = [
            call["id"] for call in json.loads(row.json)["messages"][0]["tool_calls"]
        ]
        assert sorted(order) == sorted(dependencies[row.conv_id])
        assert all(
            set(dependencies[row.conv_id][call_id]) <= set(order[:pos])
            for pos, call_id in enumerate(order)
        )


def test_validation_issues_are_reported_per_conversation(spark):
    cases = [
        ([make_tool_call("a", name="nothing")], ["a: unknown tool"]),
        ([make_tool_call("a", name="weather")], ["a: $: lacks city"]),
        ([make_tool_call("a", arguments='{"cut')], ["a: arguments aren't JSON"]),
        ([make_tool_call("a"), make_tool_call("b")], ["b: has no result"]),
        ([make_tool_call("a"), make_tool_call("a")], ["a: repeats an id"]),
        ([make_tool_call("a", "a")], ["a: waits on a cycle"]),
        ([make_tool_call("a", "z", None)], ["a: needs z, which was not called before"]),
        (
            [make_tool_call("a"), None],
            ["can't be linked", "unknown tool", "arguments aren't JSON"],
        ),
        ([], ["a: result without a call of its own"]),
    ]
    messages = [
        make_message(n, 0, "assistant", "", *calls)
        for n, (calls, _) in enumerate(cases)
    ]
    messages += [
        make_message(n, 1, "tool", "done", answers="a") for n in range(len(cases))
    ]
    messages += [
        make_message(20, 0, "assistant", "", make_tool_call("a", "b")),
        make_message(20, 2, "assistant", "", make_tool_call("b", "a")),
    ]
    messages += [
        make_message(20, turn, "tool", str(turn), answers=call_id)
        for turn, call_id in [(1, "a"), (3, "b"), (4, "b")]
    ]
    rows = sorted(format_messages(spark, messages).collect())
    assert [row.issues for row in rows[:-1]] == [issues for _, issues in cases]
    assert rows[-1].issues == [
        "a: needs b, which was not called before",
        "b: result without a call of its own",
    ]
    assert (
        json.loads(rows[2].json)["messages"][0]["tool_calls"][0]["arguments"] == '{"cut'
    )


def test_long_and_skewed_conversations_are_split_without_data_loss(spark):
    long_chat = [make_message(1, turn, "user", f"long {turn}") for turn in range(1, 30)]
    long_chat += [
        make_message(1, 0, "assistant", "long 0", make_tool_call("a")),
        make_message(1, 99, "tool", "late", answers="a"),
    ]
    skewed_chat = [make_message(None, None, None, f"crowded {n}") for n in range(200)]
    rows = format_messages(
        spark,
        [*long_chat, *skewed_chat, make_message(2, 0, "user", "x" * 3_000_000)],
        part_turns=10,
    ).collect()
    texts = {
        row[:3]: [message["content"] for message in json.loads(row.json)["messages"]]
        for row in rows
    }
    assert texts[1, 0, 0] + texts[1, 1, 0] + texts[1, 2, 0] == [
        "long 0",
        "late",
        *(f"long {n}" for n in range(1, 30)),
    ]
    shards = [shard for key, shard in texts.items() if key[0] is None]
    assert (
        len({text for shard in shards for text in shard}) == 200
        and max(map(len, shards)) <= 25
    )
    assert texts[2, 0, 0] == ["x" * 3_000_000]


def test_empty_input_returns_no_rows(spark):
    assert format_messages(spark, []).collect() == []


def test_tool_call_message_with_null_role_and_text_produces_valid_json(spark):
    [row] = format_messages(
        spark, [make_message(None, None, None, None, make_tool_call("a"))]
    ).collect()
    assert json.loads(row.json) == {
        "messages": [{"tool_calls": [{"arguments": {}, "id": "a", "name": "any"}]}]
    }
    assert (row.n_messages, row.issues) == (1, ["a: can't be linked"])
