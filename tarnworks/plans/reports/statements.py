"""Extract typed financial statements from reports with an LLM and analyze them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    forall,
    format_string,
    from_json,
    inline,
    isnotnull,
    least,
    regexp_replace,
    when,
)

from tarnworks.concurrency import run_concurrently
from tarnworks.jobs import job
from tarnworks.models import ChatModel, Converter
from tarnworks.models.offline import FigureLineReader, PlainPdfText
from tarnworks.operators.changes import period_over_period
from tarnworks.operators.inference import CallPolicy, require_answered, run_prompts
from tarnworks.plans.reports.manifest import (
    get_failed_files,
    list_reports,
    read_stored_manifest,
    filter_valid_files,
)
from tarnworks.plans.reports.texts import convert_reports, convert_stored_reports
from tarnworks.sources.files import fetch_files
from tarnworks.sources.key_ranges import RangeListing
from tarnworks.sources.runlog import REPLACE
from tarnworks.sources.store import Run, Store, rebalance_for_write
from tarnworks.sources.tables import union_with_labels

EXTRACTION_INSTRUCTIONS = """\
The message is the quarterly report of %s for %d, quarter %d.
List every figure that it gives for Net income, Net product sales and Net service sales.
Reply with JSON only. Write amounts and years as whole numbers, and losses as negative ones:
{"statements": [{"statement": "Net income", "time_label": "Three Months Ended June 30", "usd": -1250, "year": 2021}]}"""

# Chat models often wrap JSON in a Markdown code block.
CODE_FENCE_PATTERN = r"\A\s*```(json)?|```\s*\z"

RESPONSE_SCHEMA = "statements array<struct<statement: string, time_label: string, usd: bigint, year: bigint>>"
RECORD_FIELDS = ("statement", "time_label", "usd", "year")
STATEMENT_SCHEMA = (
    "pdf_path string, statement string, time_label string, usd bigint, year bigint, report_company string, "
    "report_year bigint, report_quarter bigint"
)

TEXTS = "report_texts"
REPLIES = "statement_replies"
STATEMENTS = "report_statements"
FAILURES = "report_failures"
ANALYSIS_TABLE = "statement_analysis"


def extract_statements(
    texts: DataFrame, model: ChatModel, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Prompt the model once per report with its full text. Adds ``reply``, plus ``statements`` or an ``error``."""
    instructions = format_string(EXTRACTION_INSTRUCTIONS, "company", "year", "quarter")
    return parse_responses(
        run_prompts(texts, instructions, col("markdown_text"), model, policy)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each JSON ``reply`` into ``statements``, setting ``error`` if any field is missing or of the wrong type."""
    response = col("reply")
    json_text = when(
        response.contains("```"), regexp_replace(response, CODE_FENCE_PATTERN, "")
    ).otherwise(response)
    parsed = responses.withColumn(
        "statements", from_json(json_text, RESPONSE_SCHEMA)["statements"]
    )
    is_complete = forall(
        "statements",
        lambda record: least(*(isnotnull(record[name]) for name in RECORD_FIELDS)),
    )
    parse_error = when(~is_complete.eqNullSafe(True), "Malformed reply")
    return parsed.withColumn("error", coalesce("error", parse_error))


def explode_statements(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per statement, with the report's company and period."""
    metadata_columns = (
        col(name).alias(f"report_{name}") for name in ("company", "year", "quarter")
    )
    return filter_valid_files(responses).select(
        "pdf_path", inline("statements"), *metadata_columns
    )


def compute_statement_means(statements: DataFrame) -> DataFrame:
    """Compute the mean ``usd`` per company and statement across all periods."""
    keys = ["report_company", "statement"]
    return statements.dropna(subset=keys).groupBy(*keys).agg(avg("usd").alias("usd"))


def stage_statements(
    run: Run,
    texts: DataFrame,
    manifest: DataFrame,
    model: ChatModel,
    policy: CallPolicy,
) -> DataFrame:
    """Stage ``texts``, model responses, extracted statements and failures from every step; return the statements.

    Texts and responses are materialized before use, so each file is converted and sent to the model only once.
    Invalid files and malformed responses are recorded as row-level failures. A model outage raises an exception.
    """
    texts = run.replace(TEXTS, texts)
    responses = run.replace(
        REPLIES,
        extract_statements(filter_valid_files(texts), model, policy).drop(
            "markdown_text"
        ),
    )
    statements, _ = run_concurrently(
        run.store.spark,
        lambda: stage_extraction_results(
            run, responses, get_failed_files(manifest, texts), REPLACE
        ),
        lambda: run.report(**policy.require_answers(responses)),
    )
    return statements


def stage_extraction_results(
    run: Run, responses: DataFrame, failed_files: DataFrame, strategy: str
) -> DataFrame:
    """Stage and return the statements in ``responses``. Failures are staged with a ``step`` of file or model."""
    failures = union_with_labels(
        {"file": failed_files, "model": get_failed_files(responses)}, "step"
    ).select("pdf_path", "error", "step")
    statements, _ = run_concurrently(
        run.store.spark,
        lambda: run.materialize(STATEMENTS, explode_statements(responses), strategy),
        lambda: run.materialize(FAILURES, rebalance_for_write(failures), strategy),
    )
    run.report(
        statements=run.rows_written(STATEMENTS), failed_files=run.rows_written(FAILURES)
    )
    return statements


@job
def report_statements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = FigureLineReader,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Rebuild the statements table from the stored report files. Failures are written to ``report_failures``."""
    texts = convert_stored_reports(spark, source, converter)
    manifest = read_stored_manifest(spark, source)
    with Store(spark, output).run() as run:
        return stage_statements(run, texts, manifest, model, policy)


@job
def analyze_report_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = FigureLineReader,
    policy: CallPolicy = CallPolicy(),
    listing: RangeListing | None = None,
) -> DataFrame:
    """Extract statements from the reports in an upload folder and compute each company's mean amounts.

    Metadata, texts, statements, failures and the analysis are published atomically when the run succeeds.
    Invalid files don't fail the run. If unanswered calls exceed the ``policy`` limit, the run fails and the
    previously published tables are unchanged.
    """
    manifest = list_reports(spark, source, folder, listing)
    with Store(spark, output).run() as run:
        reports = fetch_files(
            run.replace("report_metadata", filter_valid_files(manifest)),
            folder,
            "pdf_path",
        )
        statements = stage_statements(
            run, convert_reports(reports, converter), manifest, model, policy
        )
        return run.replace(ANALYSIS_TABLE, compute_statement_means(statements))


@job
def net_income_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = FigureLineReader,
) -> DataFrame:
    """Compute each company's quarterly net income and the percentage change from its previous report.

    Only figures for the reporting quarter are included; year-to-date and prior-year figures are excluded. Uses the
    statements published in ``output`` if available; otherwise runs the model to extract them.
    """

    def extract_from_stored_reports() -> DataFrame:
        texts = convert_stored_reports(spark, source, converter)
        return explode_statements(
            require_answered(extract_statements(filter_valid_files(texts), model))
        )

    is_reporting_quarter = col("time_label").startswith("Three Months") & (
        col("year") == col("report_year")
    )
    quarterly_income = (
        Store(spark, output)
        .read_or_compute(STATEMENTS, extract_from_stored_reports)
        .filter((col("statement") == "Net income") & is_reporting_quarter)
        .groupBy("report_company", "report_year", "report_quarter")
        .agg(avg("usd").alias("net_income"))
        .withColumn("period", col("report_year") * 4 + col("report_quarter"))
    )
    changes = period_over_period(
        quarterly_income,
        "period",
        {"income_change": "net_income"},
        by=["report_company"],
    )
    return changes.drop("period")
