"""Extract typed tables from full report text using caller-defined JSON Schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from tarnworks.functions.text import quoted
from tarnworks.jobs import job
from tarnworks.models import ChatModel, Converter
from tarnworks.models.offline import LineExtractor, PlainPdfText
from tarnworks.operators.extraction import OFFSET, WindowConfig
from tarnworks.operators.inference import CallPolicy
from tarnworks.plans.reports.manifest import (
    get_failed_files,
    read_stored_manifest,
    filter_valid_files,
)
from tarnworks.plans.reports.texts import convert_stored_reports
from tarnworks.plans.texts.records import stage_records
from tarnworks.sources.store import Store, rebalance_for_write
from tarnworks.workspace import scratch_table

SKIPPED_FILES_TABLE = "unextracted_reports"
CONTEXT_TEMPLATE = "The document is the quarterly report of %s for %d, quarter %d."

REPORT_SCHEMAS = {
    "figure": {
        "title": "figure",
        "description": "One amount of a financial statement.",
        "type": "object",
        "properties": {
            "statement": {"type": "string", "description": "What is measured."},
            "time_label": {
                "type": "string",
                "description": "The period, as the report words it.",
            },
            "year": {"type": "integer"},
            "usd": {
                "type": ["integer", "null"],
                "description": "Negative for a loss, and null if not available.",
            },
        },
        "required": ["statement", "time_label", "year", "usd"],
        "additionalProperties": False,
    },
    "plan": {
        "title": "plan",
        "description": "A business unit that did better or worse than planned.",
        "type": "object",
        "properties": {"unit": {"type": "string"}, "beat": {"type": "boolean"}},
        "required": ["unit", "beat"],
        "additionalProperties": False,
    },
}


@job
def report_schema_extraction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schemas: Mapping[str, Mapping] | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = LineExtractor,
    policy: CallPolicy = CallPolicy(),
    characters: int = WindowConfig.characters,
) -> DataFrame:
    """Extract one table per named JSON Schema from the full text of the stored reports.

    The default schemas cover financial figures and performance against plan. Each file is converted once.
    ``NAME_records`` holds a schema's records with the report's company and period, and ``NAME_problems`` holds the
    responses that failed validation. All tables are published atomically. Returns each record's ``pdf_path``,
    ``schema_name`` and fields, with nulls for fields from other schemas.
    """
    with Store(spark, output).run() as run:
        converted = scratch_table(
            convert_stored_reports(spark, source, converter, cut_at=None)
        )
        run.replace(
            SKIPPED_FILES_TABLE,
            rebalance_for_write(
                get_failed_files(read_stored_manifest(spark, source), converted)
            ),
        )
        metadata_aliases = {
            name: f"report_{name}" for name in ("company", "year", "quarter")
        }
        texts = filter_valid_files(converted).withColumnsRenamed(
            {**metadata_aliases, "markdown_text": "text"}
        )
        context = format_string(CONTEXT_TEMPLATE, *metadata_aliases.values())
        tables = []
        options = {
            "policy": policy,
            "windowing": WindowConfig(characters),
            "context": context,
        }
        for name, schema in (schemas or REPORT_SCHEMAS).items():
            records = stage_records(run, name, texts, schema, model, **options)
            fields = map(
                quoted,
                records.drop("pdf_path", *metadata_aliases.values(), OFFSET).columns,
            )
            tables.append(
                records.select("pdf_path", lit(name).alias("schema_name"), *fields)
            )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
