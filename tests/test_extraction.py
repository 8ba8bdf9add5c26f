"""Tests for schema-driven record extraction. All texts, models and replies are synthetic."""

import json
import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnworks.models import NamedModel, Rejected
from tarnworks.models.offline import LineExtractor
from tarnworks.operators.extraction import (
    WindowConfig,
    extract_records,
    build_reply_schema,
)
from tarnworks.operators.inference import ModelOutageError
from tarnworks.operators.record_schemas import (
    SchemaMismatchError,
    SchemaNode,
    inline_refs,
)
from tarnworks.plans.reports.records import (
    REPORT_SCHEMAS,
    SKIPPED_FILES_TABLE,
    report_schema_extraction,
)
from tarnworks.plans.texts.records import extract_table
from tarnworks.sources.store import Store
from tests.fakes import read_recorded_calls, pdf, with_call_recording, with_outage
from tests.support import assert_same_rows, collect_rows, table, utc, write_tables

TEXT_SCHEMA = "id int, text string"
ORDER_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "placed on": {"type": "string", "format": "date"},
        "paid.at": {
            "anyOf": [{"type": "string", "format": "date-time"}, {"type": "null"}]
        },
        "items": {"type": "array", "items": {"$ref": "#/$defs/item"}, "minItems": 1},
        "text": {"type": "string", "enum": ["rush", "plain"]},
    },
    "required": ["placed on", "items"],
    "additionalProperties": False,
    "$defs": {
        "item": {
            "type": "object",
            "properties": {
                "count": {"type": "integer", "minimum": 1},
                "kg": {"type": "number"},
            },
        }
    },
}
VALID_ORDER = {"placed on": "2024-02-29", "items": [{"count": 2.0, "kg": 1}]}


@given(st.text("ab\n", max_size=80), st.integers(1, 14), st.sampled_from([0, 0.3, 0.9]))
def test_passages_fit_window_and_own_each_character_once(text, window_size, overlap):
    passages = list(WindowConfig(window_size, overlap).passages(text))
    assert all(
        len(p.text) <= window_size and text.startswith(p.text, p.start)
        for p in passages
    )
    owned_offsets = [
        p.start + i
        for p in passages
        for i, char in enumerate(p.text[: p.owned])
        if char != "\n"
    ]
    assert owned_offsets == [i for i, char in enumerate(text) if char != "\n"]
    complete_lines = [
        line
        for p in passages
        if not p.is_fragment
        for line in p.text[: p.owned].split("\n")
        if line
    ]
    assert complete_lines == [
        line for line in text.split("\n") if 0 < len(line) <= window_size
    ]


@pytest.mark.parametrize("windowing", [WindowConfig(24, 0), WindowConfig(60, 0.7)])
def test_extracts_each_line_once_regardless_of_windowing(spark, tmp_path, windowing):
    lines = [
        "A beat its plan",
        "x",
        *["A beat its plan"] * 2,
        " BA missed its plan",
        "BA beat its plan",
    ] * 5
    text = "\n".join([*lines, "Too long" * 9 + " beat its plan", "A beat its plan"])
    model = with_call_recording(LineExtractor, tmp_path)
    texts_df = table(spark, [(1, text), (2, ""), (3, None)], TEXT_SCHEMA)
    result = extract_records(
        texts_df, REPORT_SCHEMAS["plan"], model, windowing=windowing
    )
    matches = re.finditer(r"^(.{1,3}) (beat|missed) its plan$", text, re.MULTILINE)
    assert_same_rows(
        result.records,
        [(1, match[1], match[2] == "beat", match.start()) for match in matches],
    )
    assert result.problems.isEmpty()

    prompts = [prompt for (prompt,) in read_recorded_calls(tmp_path)]
    assert len(prompts) == result.figures["calls"] and any(
        "Too long" in content for _, content, _ in prompts
    )
    assert {schema for *_, schema in prompts} == {
        json.dumps(build_reply_schema(REPORT_SCHEMAS["plan"]))
    }
    assert max(len(content) for _, content, _ in prompts) <= windowing.characters


def test_record_spanning_mid_line_window_boundary_is_extracted_once(spark):
    def extract_codes(prompt):
        codes = re.finditer(r"<(\d+)>", prompt.content)
        return json.dumps(
            {
                "records": [
                    {"quote": code[0], "record": {"problem": int(code[1])}}
                    for code in codes
                ]
            }
        )

    text = " ".join(f"<{n // 3}>" for n in range(400))
    schema = {"properties": {"problem": {"type": "integer"}}}
    texts_df = table(spark, [(text,)], "text string")
    result = extract_records(
        texts_df,
        {"type": "object", **schema},
        lambda: extract_codes,
        windowing=WindowConfig(47, 0.25),
    )
    assert_same_rows(
        result.records,
        [(int(code[1]), code.start()) for code in re.finditer(r"<(\d+)>", text)],
    )


def test_derives_columns_from_schema_and_reports_invalid_replies(
    spark, tmp_path, output
):
    def make_reply(*records, quote="order"):
        return json.dumps(
            {"records": [{"quote": quote, "record": record} for record in records]}
        )

    paid_order = VALID_ORDER | {"paid.at": "2024-03-01T01:00+01:00", "text": "rush"}
    replies = {
        "an order": f"```json\n{make_reply(paid_order)}\n```",
        "order, order": make_reply(
            VALID_ORDER | {"items": [{"count": "2"}]}, VALID_ORDER
        ),
        "chatty order": "Here you are!",
        "bare order": "[]",
        "invented": make_reply(VALID_ORDER),
        "nothing": make_reply(),
    }

    def client(prompt):
        if prompt.content not in replies:
            raise Rejected("too rude")
        return replies[prompt.content]

    mails_df = table(spark, list(enumerate([*replies, "rude"])), "id int, body string")
    source = write_tables(tmp_path / "raw", mails=mails_df)
    orders_df = extract_table(
        spark,
        source,
        output,
        "mails",
        "order",
        ORDER_JSON_SCHEMA,
        NamedModel("clerk", lambda: client),
        column="body",
    )
    assert orders_df.dtypes == [
        *(("id", "int"), ("placed on", "date"), ("paid.at", "timestamp")),
        *(
            ("items", "array<struct<count:bigint,kg:double>>"),
            ("text", "string"),
            ("text_offset", "bigint"),
        ),
    ]
    leap_day = date(2024, 2, 29)
    items = [{"count": 2, "kg": 1.0}]
    assert_same_rows(
        orders_df,
        [
            (0, leap_day, utc("2024-03-01"), items, "rush", 3),
            (1, leap_day, None, items, None, 0),
        ],
    )
    expected = [
        (1, 0, "records[0].items[0].count is no integer", replies["order, order"]),
        (2, 0, "The reply is no JSON", "Here you are!"),
        (3, 0, "The reply has no list of records", "[]"),
        (4, 0, "records[0] quotes nothing from the passage", replies["invented"]),
        (6, 0, "Rejected: too rude", None),
    ]
    assert_same_rows(Store(spark, output).read("order_problems"), expected)


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"placed on": "2023-02-29"}, "placed on is no valid date"),
        ({"placed on": None}, "placed on is no date"),
        ({"items": []}, "items breaks its minItems"),
        ({"items": [{"count": 0}]}, "count breaks its minimum"),
        ({"items": [{"count": True}]}, "count is no integer"),
        ({"items": [{"count": 1.5}]}, "count is no valid integer"),
        ({"items": [{"count": 2**63}]}, "count is no valid integer"),
        ({"items": [{"kg": float("nan")}]}, "kg is no valid number"),
        ({"text": "slow"}, "text breaks its enum"),
        ({"text": "\ud800"}, "text is no valid string"),
        ({"tip": 1}, "has no field 'tip'"),
    ],
)
def test_invalid_values_are_rejected_not_coerced(change, problem):
    with pytest.raises(SchemaMismatchError, match=problem):
        SchemaNode.of(inline_refs(ORDER_JSON_SCHEMA)).read(VALID_ORDER | change)


@pytest.mark.parametrize(
    "field",
    [
        {"ID": {"type": "string"}},
        {"x": {"type": ["string", "integer"]}},
        {"x": {"type": "array"}},
        {"x": {"type": "integer", "multipleOf": 2}},
        {"x": {"$ref": "#"}},
    ],
)
def test_unsupported_schema_is_rejected_before_calling_model(spark, field):
    with pytest.raises(ValueError):
        extract_records(
            table(spark, [(1, "text")], TEXT_SCHEMA),
            {"type": "object", "properties": field},
            lambda: 1 / 0,
        )


def test_rerun_prompts_only_for_new_and_failed_passages(spark, tmp_path, output):
    def run_extraction(name, texts, model):
        source = write_tables(
            tmp_path / name, notes=table(spark, list(enumerate(texts)), TEXT_SCHEMA)
        )
        model = with_call_recording(
            NamedModel("reader", model), tmp_path / f"{name} calls"
        )
        records_df = extract_table(
            spark, source, output, "notes", "plan", REPORT_SCHEMAS["plan"], model
        )
        prompted_units = [
            content[0]
            for ((_, content, _),) in read_recorded_calls(tmp_path / f"{name} calls")
        ]
        return sorted(row.unit for row in records_df.collect()), sorted(prompted_units)

    def make_faulty_extractor():
        return lambda prompt: (
            "No idea." if prompt.content.startswith("B") else LineExtractor()(prompt)
        )

    texts = [f"{unit} beat its plan" for unit in "AAB"]
    assert run_extraction("first", texts, make_faulty_extractor) == (
        ["A", "A"],
        ["A", "B"],
    )
    assert run_extraction("second", [*texts, "C missed its plan"], LineExtractor) == (
        ["A", "A", "B", "C"],
        ["B", "C"],
    )


def test_empty_input_preserves_output_columns(spark):
    result = extract_records(
        table(spark, [], TEXT_SCHEMA), REPORT_SCHEMAS["plan"], LineExtractor
    )
    assert (result.records.columns, result.records.count()) == (
        ["id", "unit", "beat", "text_offset"],
        0,
    )


def test_report_extraction_writes_table_per_schema_and_preserves_them_on_outage(
    spark, tmp_path, output
):
    forecast = (
        "Forward-Looking Statements",
        "Toys beat its plan | Year | 2022 | $(1,250)",
    )
    report = pdf("Cash | Year | 2021 | n/a", *forecast)
    files_df = table(
        spark,
        [("2022 Q3 AC.pdf", report), ("2022 Q4 AC.pdf", b"")],
        "file_path string, content binary",
    )
    companies_df = table(spark, [("ac", "Acme")], "code string, company string")
    source = write_tables(
        tmp_path / "raw", report_files=files_df, report_companies=companies_df
    )
    store = Store(spark, output)
    report_schema_extraction(spark, source, output)
    with pytest.raises(ModelOutageError):
        report_schema_extraction(
            spark, source, output, model=with_outage(LineExtractor), characters=60
        )
    metadata = "2022 Q3 AC.pdf", "Acme", 2022, 3
    expected_figures = [
        (*metadata, "Cash", "Year", 2021, None, 0),
        (*metadata, "Toys beat its plan", "Year", 2022, -1250, 52),
    ]
    assert_same_rows(store.read("figure_records"), expected_figures)
    assert collect_rows(store.read("plan_records")) == [(*metadata, "Toys", True, 52)]
    assert collect_rows(store.read(SKIPPED_FILES_TABLE)) == [
        ("2022 Q4 AC.pdf", "ValueError: The file is empty")
    ]
