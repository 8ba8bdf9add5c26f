"""Tests for the report pipeline, from file name parsing to analysis. Companies, figures and corrupt files are synthetic."""

import os

import pytest
from pyspark.sql.functions import substring

from tarnworks.models import RateLimited
from tarnworks.models.offline import FigureLineReader, KeywordSentiment, PlainPdfText
from tarnworks.operators.inference import CallPolicy, ModelOutageError
from tarnworks.plans.reports import statements
from tarnworks.plans.reports.manifest import (
    InvalidReportsError,
    build_report_manifest,
    build_manifest,
    verify_files,
)
from tarnworks.plans.reports.sentiment import (
    judge_report_folder,
    report_sentiment_counts,
)
from tarnworks.plans.reports.texts import report_intake_summary, report_texts
from tarnworks.sources.files import list_changes
from tarnworks.sources.store import Store
from tarnworks.streaming.reports import follow_report_uploads
from tests.fakes import (
    read_recorded_calls,
    pdf,
    with_call_recording,
    with_outage,
    write_folder,
)
from tests.support import assert_same_rows, collect_rows, table, write_tables

VALID_REPORTS = {
    "a/2022 Q1 ACME.pdf": pdf(
        "Net income | Three Months | 2022 | $(1,250)",
        "Net income | Three Months | 2021 | n/a",
        "Net income | Three Months | 2021 | (5",
        " Net income | Three Months | 2021 | 5",
        *["growth ahead"] * 3000,
        "Net income | Six Months | 2022 | 250",
        "See Forward-Looking Statements",
        "Net income | Next Year | 2023 | 9,999",
        *["decline"] * 4000,
    ),
    "b/2022_q2_amended_ac2.pdf": pdf(
        "Net income | Three Months | 2022 | 100", "A decline (café \\ bar)"
    ),
}
INVALID_REPORTS = {
    "a/2022 Q3 ACME.pdf": b"",
    "a/2022 Q4 ACME.pdf": pdf("cut off")[:-3],
    "b/2022 Q1 OTHER.pdf": pdf(),
    "b/Q1 2022 ACME.pdf": pdf(),
}


@pytest.fixture
def companies(spark):
    return table(
        spark, [("acme", "Acme"), ("ac2", "Acme")], "code string, company string"
    )


@pytest.fixture
def lookup(companies, tmp_path):
    return write_tables(tmp_path / "source", report_companies=companies)


@pytest.fixture
def folder(tmp_path):
    return write_folder(
        tmp_path / "uploads",
        {
            **VALID_REPORTS,
            **INVALID_REPORTS,
            "a/2022 Q1 ACME.PDF": pdf(),
            "a/notes.txt": b"x",
        },
    )


def test_build_manifest_parses_file_names(spark, companies):
    bad_names = [
        "2022 Q5 ACME.pdf",
        "22 Q1 ACME.pdf",
        "2022  Q1 ACME.pdf",
        "2022 Q1.pdf",
        ".pdf",
    ]
    expected = {
        "2022 Q3 ACME.pdf": ("Acme", 2022, 3, None),
        "x y_z/2019_q1_late copy_ac2.pdf": ("Acme", 2019, 1, None),
        "2022 Q3 NOPE.pdf": (None, 2022, 3, "unknown_code"),
        "2022 Q3 ACME .pdf": (None, 2022, 3, "unknown_code"),
        **dict.fromkeys(bad_names, (None, None, None, "bad_name")),
    }
    files = table(
        spark, [(path,) for path in [*expected, "2022 Q3 ACME.PDF"]], "file_path string"
    )
    assert {
        row[0]: row[1:]
        for row in collect_rows(build_manifest(files, companies).drop("id"))
    } == expected


def test_manifest_table_contains_only_valid_entries(
    spark, lookup, folder, output, caplog
):
    manifest = build_report_manifest(
        spark, lookup, folder, "filings", "metadata", output
    )
    assert {row.pdf_path for row in manifest.collect()} == {
        *VALID_REPORTS,
        *INVALID_REPORTS,
    }
    assert (
        spark.table("filings.metadata").count() == 4
        and "1 files with unknown_code" in caplog.text
    )
    with pytest.raises(InvalidReportsError):
        build_report_manifest(
            spark, lookup, folder, "filings", "metadata", output, strict=True
        )
    assert_same_rows(
        build_report_manifest(spark, lookup, folder, "filings", "metadata", output),
        manifest,
    )


def test_verify_files_distinguishes_empty_from_missing(spark, folder, output):
    manifest = table(
        spark,
        [("a/notes.txt",), ("a/2022 Q3 ACME.pdf",), ("a/NOTES.txt",)],
        "file_path string",
    )
    verified_df = verify_files(manifest, folder, output).select(
        "status", "size_bytes", substring("sha256", 1, 8)
    )
    assert_same_rows(
        verified_df,
        [("ok", 1, "2d711642"), ("empty", 0, "e3b0c442"), ("missing", None, None)],
    )
    assert Store(spark, output).resolve().metrics == {"missing": 1, "empty": 1}


def test_report_texts_raises_on_invalid_file_in_strict_mode(spark, source):
    with pytest.raises(InvalidReportsError):
        report_texts(spark, source, strict=True)


def test_parse_responses_flags_malformed_and_accepts_empty_statements(spark):
    record = (
        '{"statement": "Net income", "time_label": "Year", "usd": %s, "year": 2022}'
    )
    valid = [
        '{"statements": []}',
        '{"statements": [%s]}' % (record % 5),
        '```json\n{"statements": []}\n```\n',
    ]
    malformed = ["Sorry, I can't.", "", "{}", "[]", valid[1][:-2]]
    malformed += ['{"statements": [null]}', '{"statements": [{"usd": 1}]}']
    malformed += [
        '{"statements": [%s, %s]}' % (record % 5, record % usd)
        for usd in ('"many"', "1.5", "null")
    ]
    rows = [(response, None) for response in valid + malformed] + [(None, "Timeout")]
    responses_df = table(spark, rows, "reply string, error string")
    errors = [row.error for row in statements.parse_responses(responses_df).collect()]
    assert errors == [None] * len(valid) + ["Malformed reply"] * len(malformed) + [
        "Timeout"
    ]


def test_analysis_processes_each_report_once_and_records_failures(
    spark, lookup, folder, tmp_path, output
):
    converter = with_call_recording(PlainPdfText, tmp_path / "converted")
    model = with_call_recording(FigureLineReader, tmp_path / "asked")
    analysis = statements.analyze_report_folder(
        spark, lookup, folder, output, converter, model
    )
    assert collect_rows(analysis) == [("Acme", "Net income", -300.0)]
    assert (
        len(read_recorded_calls(tmp_path / "converted")),
        len(read_recorded_calls(tmp_path / "asked")),
    ) == (4, 2)
    assert sorted(
        row.pdf_path for row in Store(spark, output).read(statements.FAILURES).collect()
    ) == sorted(INVALID_REPORTS)


def test_failed_analysis_publishes_no_table(spark, lookup, folder, output):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        statements.analyze_report_folder(
            spark, lookup, folder, output, model=lambda: 1 / 0
        )
    assert Store(spark, output).find() is None


@pytest.mark.parametrize(
    "job, published",
    [
        (statements.analyze_report_folder, statements.ANALYSIS_TABLE),
        (judge_report_folder, "report_sentiment"),
    ],
)
def test_model_outage_raises_and_preserves_published_tables(
    spark, lookup, folder, output, job, published
):
    baseline_df = job(spark, lookup, folder, output)
    with pytest.raises(ModelOutageError, match="no route"):
        job(spark, lookup, folder, output, model=with_outage(FigureLineReader))
    store = Store(spark, output)
    assert store.log.latest().status == "failed" and not baseline_df.isEmpty()
    assert_same_rows(store.read(published), baseline_df)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_intake_summary_counts_each_outcome(
    spark, companies, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tarnworks.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    files = table(
        spark,
        [*(VALID_REPORTS | INVALID_REPORTS).items(), ("2020 Q1 AC2.pdf", pdf())],
        "file_path string, content binary",
    )
    summary = report_intake_summary(
        spark, write_tables(tmp_path, report_files=files, report_companies=companies)
    )
    expected_folder_b = [
        ("b", outcome, 1) for outcome in ("ok", "unknown_code", "bad_name")
    ]
    assert_same_rows(
        summary,
        [
            ("", "no_text", 1),
            ("a", "ok", 1),
            ("a", "unreadable", 2),
            *expected_folder_b,
        ],
    )


def test_sentiment_stores_full_text_and_records_failures_separately(
    spark, lookup, folder, tmp_path, output
):
    model = with_call_recording(KeywordSentiment, tmp_path / "asked")
    by_quarter = {
        row.quarter: row
        for row in judge_report_folder(
            spark, lookup, folder, output, model=model
        ).collect()
    }
    assert (by_quarter[1].sentiment, by_quarter[2].sentiment) == (
        "positive",
        "negative",
    )
    assert by_quarter[1].markdown_text.count("decline") == 4000 and by_quarter[
        2
    ].markdown_text.endswith("(café \\ bar)")
    assert len(read_recorded_calls(tmp_path / "asked")) == 2
    assert collect_rows(report_sentiment_counts(spark, lookup, output)) == [
        ("negative", 1),
        ("positive", 1),
    ]
    instructions, content, _ = max(
        (prompt for (prompt,) in read_recorded_calls(tmp_path / "asked")),
        key=lambda p: len(p[1]),
    )
    assert (
        "Acme for 2022, quarter 1" in instructions
        and content == by_quarter[1].markdown_text[:20_000].strip()
    )

    def failing_model(prompt):
        if "quarter 1" in prompt.instructions:
            raise RateLimited("slow down")
        return "bullish"

    lenient_policy = CallPolicy(first_wait=0, max_unanswered=0.5)
    judge_report_folder(
        spark,
        lookup,
        folder,
        output,
        model=lambda: failing_model,
        policy=lenient_policy,
    )
    failures = dict(collect_rows(Store(spark, output).read("sentiment_failures")))
    assert [failures[path] for path in VALID_REPORTS] == [
        "RateLimited: slow down",
        "Unexpected reply: bullish",
    ]
    assert failures["a/2022 Q3 ACME.pdf"] == "ValueError: The file is empty" and set(
        failures
    ) == {*VALID_REPORTS, *INVALID_REPORTS}


def test_upload_stream_processes_each_file_once(spark, lookup, tmp_path, output):
    model = with_call_recording(FigureLineReader, tmp_path / "asked")
    all_reports = {**VALID_REPORTS, **INVALID_REPORTS}
    for subfolder in ("a/", "b/", "nothing new"):
        new_files = {
            path: content
            for path, content in all_reports.items()
            if path.startswith(subfolder)
        }
        follow_report_uploads(
            spark,
            lookup,
            write_folder(tmp_path / "up loads", new_files),
            output,
            model=model,
        )
    store = Store(spark, output)
    assert sorted(row.usd for row in store.read(statements.STATEMENTS).collect()) == [
        -1250,
        100,
        250,
    ]
    assert sorted(
        row.pdf_path for row in store.read(statements.FAILURES).collect()
    ) == sorted(INVALID_REPORTS)
    assert (
        len(read_recorded_calls(tmp_path / "asked")) == 2
        and store.resolve().version == 2
    )


def test_upload_stream_recovers_after_model_outage(
    spark, lookup, folder, tmp_path, output
):
    converter = with_call_recording(PlainPdfText, tmp_path / "converted")
    model = with_call_recording(FigureLineReader, tmp_path / "asked")
    for model_factory in (with_outage(model), model, model):
        follow_report_uploads(
            spark, lookup, folder, output, converter=converter, model=model_factory
        )
    store = Store(spark, output)
    assert sorted(row.usd for row in store.read(statements.STATEMENTS).collect()) == [
        -1250,
        100,
        250,
    ]
    assert sorted(
        row.pdf_path for row in store.read(statements.FAILURES).collect()
    ) == sorted(INVALID_REPORTS)
    assert (
        len(read_recorded_calls(tmp_path / "converted")),
        len(read_recorded_calls(tmp_path / "asked")),
    ) == (4, 2)


def test_list_changes_rescans_only_modified_folders(spark, tmp_path):
    folder, listing_state = (
        write_folder(tmp_path, {"old/deep/1.pdf": b"", "other/2.pdf": b""}),
        None,
    )
    for path in (tmp_path, *tmp_path.rglob("*")):
        os.utime(path, (1e9, 1e9))
    for _ in range(4):
        files, listing_state = list_changes(spark, folder, listing_state)
    assert files.isEmpty()
    write_folder(tmp_path, {"old/deep/3.pdf": b"", "old/new/er/4.pdf": b""})
    listed_paths = {
        row.file_path for row in list_changes(spark, folder, listing_state)[0].collect()
    }
    assert listed_paths == {"old/deep/1.pdf", "old/deep/3.pdf", "old/new/er/4.pdf"}
