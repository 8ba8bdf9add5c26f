"""Classify the investment sentiment of each report with an LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    substring,
    when,
)

from tarnworks.functions.text import first_word, strip
from tarnworks.jobs import job
from tarnworks.models import ChatModel, Converter
from tarnworks.models.offline import KeywordSentiment, PlainPdfText
from tarnworks.operators.inference import CallPolicy, require_answered, run_prompts
from tarnworks.operators.ordering import value_counts
from tarnworks.plans.reports.manifest import (
    get_failed_files,
    list_reports,
    filter_valid_files,
)
from tarnworks.plans.reports.texts import (
    TEXT_COLUMNS,
    convert_reports,
    convert_stored_reports,
)
from tarnworks.sources.files import fetch_files
from tarnworks.sources.key_ranges import RangeListing
from tarnworks.sources.store import Store, rebalance_for_write
from tarnworks.workspace import scratch_table

JUDGED_REPORTS = "report_sentiment"
FAILURES = "sentiment_failures"

SENTIMENTS = ("positive", "neutral", "negative")
SENTIMENT_INSTRUCTIONS = """\
The message is the quarterly report of %s for %d, quarter %d; a long report is cut short.
Judge it as an investor would, and reply with exactly one word: positive, neutral or negative."""

# Reports are truncated to this length to fit the model's context window. The stored text is never truncated.
PROMPT_CHARACTERS = 20_000
EXCLUDED_COMPANY = "Quillomar Devices Inc."


def classify_report_sentiment(
    texts: DataFrame,
    model: ChatModel,
    policy: CallPolicy = CallPolicy(),
    max_chars: int = PROMPT_CHARACTERS,
) -> DataFrame:
    """Add each report's ``sentiment``, or an ``error`` if the call failed or the response isn't a valid sentiment.

    Reports that failed conversion have no text to classify and keep their conversion ``error``.
    """
    texts = texts.withColumnRenamed("error", "conversion_error")
    instructions = format_string(SENTIMENT_INSTRUCTIONS, "company", "year", "quarter")
    responses = run_prompts(
        texts,
        instructions,
        strip(substring("markdown_text", 1, max_chars)),
        model,
        policy,
    )
    classified = responses.withColumn(
        "sentiment", when(first_word("reply").isin(*SENTIMENTS), first_word("reply"))
    )
    parse_error = when(isnull("sentiment"), concat(lit("Unexpected reply: "), "reply"))
    error = coalesce("conversion_error", "error", parse_error)
    return classified.withColumn("error", error).drop("reply", "conversion_error")


@job
def judge_report_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = KeywordSentiment,
    policy: CallPolicy = CallPolicy(),
    excluded_company: str | None = EXCLUDED_COMPANY,
    listing: RangeListing | None = None,
) -> DataFrame:
    """Store the full text and sentiment of each report in an upload folder.

    Failed files and model calls are written to ``sentiment_failures`` with their errors. If unanswered calls
    exceed the ``policy`` limit, the run fails and the previously published tables are unchanged.
    """
    manifest = list_reports(spark, source, folder, listing)
    with Store(spark, output).run() as run:
        reports = _exclude_company(
            run.replace("report_metadata", filter_valid_files(manifest)),
            excluded_company,
        )
        texts = convert_reports(
            fetch_files(reports, folder, "pdf_path"), converter, cut_at=None
        )
        classified = scratch_table(classify_report_sentiment(texts, model, policy))
        run.replace(
            FAILURES, rebalance_for_write(get_failed_files(manifest, classified))
        )
        run.report(
            failed_files=run.rows_written(FAILURES),
            **policy.require_answers(classified),
        )
        return run.replace(
            JUDGED_REPORTS,
            filter_valid_files(classified).select(*TEXT_COLUMNS, "sentiment"),
        )


@job
def report_sentiment_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = KeywordSentiment,
    excluded_company: str | None = EXCLUDED_COMPANY,
) -> DataFrame:
    """Count reports by sentiment, most frequent first.

    Uses the sentiments published in ``output`` if available; otherwise runs the model on the stored files.
    """

    def classify_stored_reports() -> DataFrame:
        texts = _exclude_company(
            convert_stored_reports(spark, source, converter, cut_at=None),
            excluded_company,
        )
        return filter_valid_files(
            require_answered(classify_report_sentiment(texts, model))
        )

    classified = Store(spark, output).read_or_compute(
        JUDGED_REPORTS, classify_stored_reports
    )
    return value_counts(classified, "sentiment", "report_count").withColumnRenamed(
        "sentiment", "investment_sentiment"
    )


def _exclude_company(reports: DataFrame, company: str | None) -> DataFrame:
    return reports if company is None else reports.filter(col("company") != company)
