"""Tests for chat formatting. All chat turns are synthetic."""

import json
import random
from decimal import Context, Decimal
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import col

from tarnworks.llm.jobs import chat_transcripts
from tarnworks.llm.json_schemas import canonical_json, parse_json, violations
from tarnworks.llm.tool_calls import format_chats
from tarnworks.sources.inputs import scan
from tests.llm.support import assert_no_python_or_cross_join, with_conflicting_columns
from tests.support import (
    final_plan,
    collect_rows,
    table,
    evaluate_expression,
    write_tables,
)

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<name string, id string, arguments string>>, tool_call_id string"
)
FORECAST_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", "F", None]},
        "hours": {
            "type": "array",
            "maxItems": 2,
            "items": {"anyOf": [{"type": "number"}, {"const": "noon"}]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_TOOL_SCHEMA, "any": {}}


def make_message(conv_id, turn, text, role="user"):
    return {"conv_id": conv_id, "turn": turn, "role": role, "text": text}


def calls(conv_id, turn, name="any", text=None, **arguments_by_id):
    tool_calls = [
        {"id": call_id, "name": name, "arguments": arguments}
        for call_id, arguments in arguments_by_id.items()
    ]
    return make_message(conv_id, turn, text, "assistant") | {"tool_calls": tool_calls}


def answers(conv_id, turn, call_id, text="ok"):
    return make_message(conv_id, turn, text, "tool") | {"tool_call_id": call_id}


def formatted(spark, messages, **options):
    return format_chats(
        with_conflicting_columns(table(spark, messages, MESSAGE_SCHEMA, partitions=3)),
        TOOLS,
        **options,
    )


def test_results_follow_their_calls_in_dependency_order(spark):
    messages = [
        make_message(1, 0, 'Weather "here"?\n'),
        answers(1, 1, "b", "sunny"),
        calls(1, 2, text="Looking.", b='{ "z": 1.50, "city": "${a}" }', a=""),
        answers(1, 4, "a", "Oslo"),
        make_message(1, 3, None, "assistant"),
    ]
    chats_df = formatted(spark, messages + messages[:3])
    assert_no_python_or_cross_join(chats_df)
    assert "HashJoin" in final_plan(chats_df)
    expected = [
        {"role": "user", "content": 'Weather "here"?\n'},
        {"role": "assistant", "content": "Looking."},
        {
            "role": "assistant",
            "tool_calls": [{"id": "a", "name": "any", "arguments": {}}],
        },
        {"role": "tool", "tool_call_id": "a", "name": "any", "content": "Oslo"},
        {
            "role": "assistant",
            "tool_calls": [
                {"id": "b", "name": "any", "arguments": {"z": 1.5, "city": "${a}"}}
            ],
        },
        {"role": "tool", "tool_call_id": "b", "name": "any", "content": "sunny"},
        {"role": "assistant", "content": ""},
    ]
    assert collect_rows(chats_df) == [
        (
            1,
            0,
            json.dumps(expected, sort_keys=True, separators=(",", ":")),
            7,
            2,
            [],
            True,
        )
    ]


def test_random_dependencies_are_sorted_topologically(spark):
    rng, graphs = random.Random(1), []
    for _ in range(20):
        call_ids = [f"c{i}" for i in rng.sample(range(12), 12)]
        graphs.append(
            dict(
                sorted(
                    (call_id, rng.sample(call_ids[:n], min(n, rng.randrange(3))))
                    for n, call_id in enumerate(call_ids)
                )
            )
        )
    messages = [
        calls(
            conv_id,
            0,
            **{
                call_id: json.dumps([f"${{{dep}}}" for dep in deps])
                for call_id, deps in graph.items()
            },
        )
        for conv_id, graph in enumerate(graphs)
    ]
    for chat in formatted(spark, messages).collect():
        sorter = TopologicalSorter(graphs[chat.conv_id])
        expected = []
        sorter.prepare()
        while ready := sorted(sorter.get_ready()):
            expected += ready
            sorter.done(*ready)
        assert [
            message["tool_calls"][0]["id"] for message in json.loads(chat.messages)
        ] == expected


def test_topological_sort_stops_early_on_large_cycle(spark):
    cyclic_calls = {f"c{i}": json.dumps(f"${{c{(i + 1) % 3000}}}") for i in range(3000)}
    chat = formatted(spark, [calls(1, 0, **cyclic_calls, free="1")]).first()
    assert chat.problems == ["cyclic_reference", "unanswered_call"]
    assert [
        message["tool_calls"][0]["id"] for message in json.loads(chat.messages)
    ] == ["free", *cyclic_calls]


def test_reports_problems_without_dropping_messages(spark):
    empty_calls_message = calls(0, 0) | {"tool_calls": [None, {}]}
    cases = [
        (
            [
                make_message(0, None, "x" * 2_000_000, None),
                make_message(0, None, "tie", "robot"),
            ],
            2,
            ["unknown_role"],
        ),
        ([calls(0, 0, "other", a="{}"), answers(0, 1, "a")], 2, ["unknown_tool"]),
        ([calls(0, 0, a='{"x": 1'), answers(0, 1, "a")], 2, ["malformed_arguments"]),
        ([calls(0, 0, a="[1e400]"), answers(0, 1, "a")], 2, ["oversized_number"]),
        (
            [calls(0, 0, "forecast", a="{}")],
            1,
            ["forecast$.city:required", "unanswered_call"],
        ),
        (
            [empty_calls_message, answers(0, 1, None)],
            2,
            ["missing_call_id", "orphan_result", "unknown_tool"],
        ),
        (
            [calls(0, 0, a="1"), answers(0, 1, "a"), calls(0, 2, a="2")],
            3,
            ["repeated_call_id"],
        ),
        (
            [calls(0, 0, a="1"), answers(0, 1, "a"), answers(0, 2, "a")],
            3,
            ["repeated_result"],
        ),
        ([calls(0, 0, a='"${b}"'), answers(0, 1, "a")], 2, ["unknown_reference"]),
        (
            [calls(0, 0, a='"${b}"'), calls(0, 1, b="1")],
            2,
            ["forward_reference", "unanswered_call"],
        ),
        (
            [calls(0, 0, a='"${b}"', b='"${a}"', c="1")],
            3,
            ["cyclic_reference", "unanswered_call"],
        ),
    ]
    messages = [
        message | {"conv_id": n or None}
        for n, (chat, _, _) in enumerate(cases)
        for message in chat
    ]
    result_df = (
        formatted(spark, messages).orderBy("conv_id").select("n_messages", "problems")
    )
    assert collect_rows(result_df) == [
        (count, problems) for _, count, problems in cases
    ]


def test_splits_long_conversation_into_parts(spark):
    messages = [make_message(1, turn // 50, str(turn)) for turn in range(95)] + [
        make_message(2, 0, "short")
    ]
    messages += [calls(1, -1, a="{}"), answers(1, 99, "a")]
    parts = (
        formatted(spark, messages, max_messages=40).orderBy("conv_id", "part").collect()
    )
    sizes = [(part.conv_id, part.part, part.n_messages) for part in parts]
    assert sizes == [(1, 0, 41), (1, 1, 40), (1, 2, 16), (2, 0, 1)]
    user_contents = [
        int(m["content"])
        for part in parts[:3]
        for m in json.loads(part.messages)
        if m["role"] == "user"
    ]
    assert sorted(user_contents[:50]) + sorted(user_contents[50:]) == list(range(95))
    assert formatted(spark, []).isEmpty()


def test_validation_result_is_independent_of_conversation_splitting(spark):
    messages = [make_message(1, turn, "hello") for turn in range(4999)] + [
        answers(1, 4999, "lost"),
        make_message(2, 0, "short"),
    ]
    for max_messages, sizes in ((2000, [2000, 2000, 1000]), (None, [5000])):
        chats_df = formatted(spark, messages, max_messages=max_messages).orderBy(
            "conv_id", "part"
        )
        expected = [
            *((size, ["orphan_result"], False) for size in sizes),
            (1, [], True),
        ]
        assert (
            collect_rows(chats_df.select("n_messages", "problems", "valid")) == expected
        )


def plain_transcript(log):
    """Return a conversation's expected JSON and problems, assuming distinct turns and ``days`` as the only call argument."""
    tool_calls = [
        (message, call) for message in log for call in message.get("tool_calls", [])
    ]
    first_calls = {call["id"]: call for _, call in reversed(tool_calls)}
    first_results = {
        m["tool_call_id"]: m
        for m in reversed(log)
        if m["role"] == "tool" and m["tool_call_id"] in first_calls
    }
    transcript, problems = [], set()

    def append_result(message):
        name_field = (
            {"name": "forecast"} if message["tool_call_id"] in first_calls else {}
        )
        transcript.append(
            {
                "role": "tool",
                "content": message["text"],
                "tool_call_id": message["tool_call_id"],
                **name_field,
            }
        )

    for message in log:
        if (
            message["role"] == "tool"
            and first_results.get(message["tool_call_id"]) is not message
        ):
            problems.add(
                "repeated_result"
                if message["tool_call_id"] in first_calls
                else "orphan_result"
            )
            append_result(message)
        elif message["role"] != "tool" and message["text"]:
            transcript.append({"role": message["role"], "content": message["text"]})
        for call in message.get("tool_calls", []):
            days = int(json.loads(call["arguments"])["days"])
            transcript.append(
                {
                    "role": message["role"],
                    "tool_calls": [call | {"arguments": {"days": days}}],
                }
            )
            problem_flags = {
                "forecast$.days:enum": days != 100,
                "call_by_other_role": message["role"] != "assistant",
                "repeated_call_id": first_calls[call["id"]] is not call,
                "unanswered_call": call["id"] not in first_results,
            }
            problems |= {
                name for name, is_flagged in problem_flags.items() if is_flagged
            }
            if first_calls[call["id"]] is call and call["id"] in first_results:
                append_result(first_results[call["id"]])
    return json.dumps(transcript, sort_keys=True, separators=(",", ":")), sorted(
        problems
    )


def test_job_matches_python_reference_on_random_logs(spark, tmp_path):
    def make_random_message(conv_id, turn):
        call_id = rng.choice("abc")
        days = rng.choice(["100", "1e2", "100.00", "1000E-1", "0.7e1"])
        call = calls(conv_id, turn, "forecast", **{call_id: f'{{ "days" : {days} }}'})
        result = answers(conv_id, turn, call_id, str(turn))
        return rng.choice(
            [
                make_message(conv_id, turn, 'a "b"'),
                call,
                call,
                call | {"role": "user"},
                result,
                result,
            ]
        )

    rng = random.Random(2)
    logs = [
        [make_random_message(conv_id, turn) for turn in range(rng.randint(1, 7))]
        for conv_id in range(150)
    ]
    source = write_tables(
        tmp_path, conversations=table(spark, sum(logs, []), MESSAGE_SCHEMA)
    )
    chats_df = chat_transcripts(
        spark, source, {"forecast": {"properties": {"days": {"enum": [100]}}}}
    )
    assert collect_rows(
        chats_df.orderBy("conv_id").select("messages", "problems")
    ) == list(map(plain_transcript, logs))


def test_canonicalizes_numbers_without_precision_loss(spark):
    numbers = [
        "100",
        "1e2",
        "1.0E+2",
        "-0",
        "0e999999999999",
        "-12.50e-4",
        "1e37",
        "1e-38",
        "9" * 38,
        "1." + "0" * 60,
    ]
    texts = [f'["{number} \\" 1e2", {number}]' for number in numbers]
    canonical_numbers = [
        format(Decimal(number).normalize(Context(99)) or Decimal(0), "f")
        for number in numbers
    ]
    invalid_texts = [
        "1e400",
        "1e38",
        "1e-39",
        "9" * 41,
        "1e99999999999",
        "01e2",
        "1e",
        '"1e2',
    ]
    actual = evaluate_expression(
        spark, canonical_json(parse_json(col("value"))), texts + invalid_texts
    )
    assert actual == [
        f'["{number} \\" 1e2",{digits}]'
        for number, digits in zip(numbers, canonical_numbers)
    ] + [None] * len(invalid_texts)
    enum_violations = violations(parse_json(col("value")), {"enum": [1e-7, 1e300]})
    assert evaluate_expression(spark, enum_violations, ["0.0000001", "10e-8", "2"]) == [
        [],
        [],
        ["$:enum"],
    ]


def test_validates_arguments_against_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": null, "hours": [1.5, "noon"]}': [],
        '{"city": "o", "days": 8}': [
            "city:minLength",
            "city:pattern",
            "days:exclusiveMaximum",
        ],
        '{"city": "Rome", "unit": "K"}': ["unit:enum"],
        '{"city": null, "days": "3", "more": null}': [
            "city:type",
            "days:type",
            "*:not_allowed",
        ],
        '{"days": 0.5}': ["city:required", "days:type", "days:minimum"],
        '{"city": "Rome", "hours": [1, "dusk", true]}': [
            "hours:maxItems",
            "hours[]:anyOf",
        ],
    }
    actual = evaluate_expression(
        spark,
        violations(parse_json(col("value")), FORECAST_TOOL_SCHEMA),
        [*cases, "[]", "null", None],
    )
    expected = [[f"$.{problem}" for problem in problems] for problems in cases.values()]
    assert actual == [*expected, ["$:type"], ["$:type"], []]


def test_supports_schema_composition_and_refs(spark):
    schema = {
        "$defs": {
            "a/b": {
                "type": "array",
                "prefixItems": [{"type": "string"}],
                "items": {"multipleOf": 0.1},
            }
        },
        "properties": {
            "route": {"allOf": [{"$ref": "#/$defs/a~1b"}, {"uniqueItems": True}]},
            "seats": {
                "oneOf": [{"minimum": 4}, {"multipleOf": 2}],
                "not": {"const": 13},
            },
        },
        "minProperties": 1,
        "maxProperties": 2,
    }
    cases = {
        '{"route": ["north", 0.3, 59.9], "seats": 2}': [],
        '{"route": [1, 0.25]}': ["$.route[0]:type", "$.route[]:multipleOf"],
        '{"route": ["north", 1, 1.0]}': ["$.route:uniqueItems"],
        '{"route": {}, "seats": 6, "more": 0}': [
            "$:maxProperties",
            "$.route:type",
            "$.seats:oneOf",
        ],
        '{"seats": 13}': ["$.seats:not"],
        "{}": ["$:minProperties"],
        "7": [],
    }
    assert evaluate_expression(
        spark, violations(parse_json(col("value")), schema), list(cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"contains": {}}, "can't be checked: contains"),
        ({"items": {"$ref": "#"}}, "contains itself"),
        ({"$ref": "other.json#/name"}, "has no part"),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        violations(col("value"), schema)


def test_parse_json_requires_single_complete_value(spark):
    texts = [
        ' {"b": [1.0, {"d": null, "c": "\\u00e9"}], "a": true} ',
        "{} x",
        "{}, 1",
        "{}]",
        '{"a": 1, "a": 2}',
        "",
    ]
    actual = evaluate_expression(spark, canonical_json(parse_json(col("value"))), texts)
    assert actual == [
        '{"a":true,"b":[1,{"c":"é","d":null}]}',
        None,
        None,
        None,
        None,
        None,
    ]


def test_job_round_trips_conversations_without_tool_calls(spark, source):
    expected = {}
    for conv_id, _, role, text in sorted(
        set(collect_rows(scan(spark, source, "conversations")))
    ):
        expected.setdefault(conv_id, []).append({"role": role, "content": text})
    assert {
        chat.conv_id: json.loads(chat.messages)
        for chat in chat_transcripts(spark, source).collect()
    } == expected
