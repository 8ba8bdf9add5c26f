"""Convert report files to text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, isnotnull, regexp_extract, when

from tarnworks.functions.text import text_before
from tarnworks.jobs import job
from tarnworks.models import Converter
from tarnworks.models.offline import PlainPdfText
from tarnworks.operators.inference import convert_to_text
from tarnworks.operators.joins import fits_broadcast
from tarnworks.operators.profiling import SizeMeter
from tarnworks.plans.reports.manifest import (
    get_failed_files,
    parse_file_names,
    raise_on_failure,
    read_companies,
    read_stored_manifest,
    filter_valid_files,
    with_company,
)
from tarnworks.sources.inputs import scan
from tarnworks.workspace import scratch_table

# Figures after this heading are forecasts and must not be extracted as actual results.
FORWARD_LOOKING_HEADING = "Forward-Looking Statements"

TEXT_COLUMNS = ["pdf_path", "company", "year", "quarter", "markdown_text"]


def convert_reports(
    reports: DataFrame,
    converter: Converter,
    cut_at: str | None = FORWARD_LOOKING_HEADING,
) -> DataFrame:
    """Convert each manifest row's ``content`` to text, truncated at ``cut_at``. Unreadable files get an ``error``."""
    return _select_report_texts(convert_to_text(reports, "content", converter), cut_at)


def convert_stored_reports(
    spark: SparkSession,
    source: str,
    converter: Converter,
    cut_at: str | None = FORWARD_LOOKING_HEADING,
) -> DataFrame:
    """Apply :func:`convert_report_files` to the ``report_files`` table."""
    files = scan(spark, source, "report_files", ["file_path", "content"])
    return convert_report_files(files, read_companies(spark, source), converter, cut_at)


def convert_report_files(
    files: DataFrame,
    companies: DataFrame,
    converter: Converter,
    cut_at: str | None = FORWARD_LOOKING_HEADING,
) -> DataFrame:
    """Convert valid ``file_path`` and ``content`` rows as in :func:`convert_reports`, without shuffling binary content.

    If the company table is small enough, it is broadcast and files with unknown company codes are dropped before
    conversion. Otherwise all files with valid names are converted before the join, so only their text is shuffled.
    """
    parsed_files = parse_file_names(files).filter(isnotnull("year"))
    if fits_broadcast(SizeMeter(companies).measure_now()):
        return convert_reports(
            filter_valid_files(with_company(parsed_files, broadcast(companies))),
            converter,
            cut_at,
        )
    texts = convert_to_text(parsed_files, "content", converter).withColumnRenamed(
        "error", "broken"
    )
    return _select_report_texts(
        filter_valid_files(with_company(texts, companies)).withColumnRenamed(
            "broken", "error"
        ),
        cut_at,
    )


@job
def report_texts(
    spark: SparkSession,
    source: str,
    converter: Converter = PlainPdfText,
    strict: bool = False,
) -> DataFrame:
    """Return the text of each stored report, excluding forward-looking statements.

    Unreadable files are flagged as ``failed``, or raise an exception if ``strict`` is set.
    """
    texts = convert_stored_reports(spark, source, converter)
    if strict:
        texts = scratch_table(texts)
        raise_on_failure(texts)
    return texts.select(*TEXT_COLUMNS, isnotnull("error").alias("failed"))


@job
def report_intake_summary(
    spark: SparkSession, source: str, converter: Converter = PlainPdfText
) -> DataFrame:
    """Count PDFs by upload folder and ingestion outcome (``ok`` or the failure reason)."""
    manifest = read_stored_manifest(spark, source)
    texts = convert_stored_reports(spark, source, converter, cut_at=None)
    outcome = (
        when(isnotnull("error"), "unreadable")
        .when(col("markdown_text") == "", "no_text")
        .otherwise("ok")
    )
    outcomes = texts.select("pdf_path", outcome.alias("outcome")).union(
        get_failed_files(manifest)
    )
    folder = regexp_extract("pdf_path", r"(?s)\A(.*)/", 1)
    return outcomes.groupBy(folder.alias("folder"), "outcome").agg(
        count("*").alias("file_count")
    )


def _select_report_texts(converted: DataFrame, cut_at: str | None) -> DataFrame:
    text = col("text") if cut_at is None else text_before("text", cut_at)
    return converted.withColumn("markdown_text", text).select(*TEXT_COLUMNS, "error")
