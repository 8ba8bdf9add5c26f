"""Streaming job that extracts financial statements from report files as they are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnworks.concurrency import run_concurrently
from tarnworks.jobs import job
from tarnworks.models import ChatModel, Converter
from tarnworks.models.offline import FigureLineReader, PlainPdfText
from tarnworks.operators.inference import CallPolicy
from tarnworks.plans.reports.manifest import (
    build_manifest,
    get_failed_files,
    read_companies,
    filter_valid_files,
)
from tarnworks.plans.reports.statements import (
    REPLIES,
    TEXTS,
    extract_statements,
    stage_extraction_results,
)
from tarnworks.plans.reports.texts import TEXT_COLUMNS, convert_report_files
from tarnworks.sources.inputs import scan
from tarnworks.sources.key_ranges import RangeListing
from tarnworks.sources.runlog import APPEND
from tarnworks.sources.store import Run, Store
from tarnworks.streaming.arrivals import ArrivalLog, poll_while_active
from tarnworks.streaming.runner import start_publishing_stream
from tarnworks.workspace import truncate_lineage, scratch_table

UPLOADS = "report_uploads"
PENDING = "pending_reports"
STREAM_NAME = "report-uploads"


@job
def follow_report_uploads(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str,
    every: str | None = None,
    converter: Converter = PlainPdfText,
    model: ChatModel = FigureLineReader,
    policy: CallPolicy = CallPolicy(),
    notifications: str | None = None,
    listing: RangeListing | None = None,
) -> StreamingQuery:
    """Append the statements from each new PDF in ``folder`` exactly once. Company codes are read from ``source``.

    New files are discovered by listing changed subdirectories, or key ranges if ``listing`` is set. Alternatively,
    ``notifications`` names a table in ``source`` with the ``file_path`` of recent uploads, which avoids listing.
    Invalid files are appended to ``report_failures`` with the reason and don't fail the stream. Reports whose model
    call gets no response are queued in ``pending_reports`` and retried on every trigger. Files must appear atomically,
    as they do on object storage or when moved into place.
    """
    store = Store(spark, output)
    arrival_log = ArrivalLog(
        spark, folder, f"{store.location}/streams/{STREAM_NAME}-arrivals", listing
    )

    def poll_uploads() -> None:
        if notifications:
            arrival_log.announce(scan(spark, source, notifications))
        else:
            arrival_log.discover()
        if _has_pending(store):
            arrival_log.nudge()

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        files_df = scratch_table(batch_df)
        companies_df = read_companies(spark, source)
        manifest_df = build_manifest(files_df.select("file_path"), companies_df)
        if manifest_df.isEmpty() and not _has_pending(store):
            return
        texts_df = run.append(
            TEXTS, convert_report_files(files_df, companies_df, converter)
        )
        pending_df = filter_valid_files(texts_df).unionByName(
            store.read_or_empty(PENDING, texts_df.schema).drop("error")
        )
        results_df = truncate_lineage(extract_statements(pending_df, model, policy))
        responses_df = results_df.filter("NOT unanswered").drop("markdown_text")
        run_concurrently(
            spark,
            lambda: run.append(UPLOADS, manifest_df),
            lambda: run.append(REPLIES, responses_df),
            lambda: run.replace(
                PENDING, results_df.filter("unanswered").select(*TEXT_COLUMNS, "error")
            ),
            lambda: stage_extraction_results(
                run, responses_df, get_failed_files(manifest_df, texts_df), APPEND
            ),
        )
        run.report(pending_reports=run.rows_written(PENDING))

    poll_uploads()
    query = start_publishing_stream(
        arrival_log.stream(), store, STREAM_NAME, process_batch, every or "0 seconds"
    )
    if every is None:
        # Spark doesn't support the availableNow trigger for Python data sources.
        query.processAllAvailable()
        query.stop()
    else:
        poll_while_active(spark, query, poll_uploads, every)
    return query


def _has_pending(store: Store) -> bool:
    return any(write.rows for write in store.live_writes(PENDING))
