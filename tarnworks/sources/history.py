"""Versioned table publishing, time-travel reports and run audit queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, size

from tarnworks.operators.ordering import top_n_ranked
from tarnworks.sources.runlog import PUBLISHED, LogEntry
from tarnworks.sources.store import NotPublished, Store
from tarnworks.sources.tables import union_with_labels


def publish_version(
    store: Store,
    table: str,
    df: DataFrame,
    run_id: int,
    job_id: str | None = None,
    author: str | None = None,
    audits: Sequence[Callable[[DataFrame], object]] = (),
) -> LogEntry:
    """Overwrite ``table`` with ``df``, adding ``run_id`` and ``run_at`` columns, and return the run's log entry.

    Each audit is called with the staged data before publishing. If one raises, the run is logged as failed, its data
    stays available through ``Store.inspect``, readers still see the previous version, and the error is re-raised.
    """
    output_df = df.withColumns(
        {"run_id": lit(run_id).cast("bigint"), "run_at": lit(datetime.now(UTC))}
    )
    with store.run(job_id, run_id, author) as run:
        staged_df = run.replace(table, output_df)
        for audit in audits:
            audit(staged_df)
    return store.resolve(job_id=run.job_id)


def report_as_of(
    store: Store,
    table: str,
    refs: Mapping[str, Mapping],
    build_report: Callable[[DataFrame, LogEntry], DataFrame],
    label_column: str,
) -> DataFrame:
    """Run ``build_report`` on several table versions and union the results, with each ref's name in ``label_column``.

    Each ref holds the filter arguments for ``Store.find``. Refs that match no published run are skipped.
    """
    runs = {name: store.find(**filters) for name, filters in refs.items()}
    reports = {
        name: build_report(store.read(table, run.version), run)
        for name, run in runs.items()
        if run is not None
    }
    if not reports:
        raise NotPublished(
            f"No published run at {store.location} matches any of {dict(refs)}"
        )
    return union_with_labels(reports, label_column)


def list_published_runs(
    store: Store,
    table: str,
    author: str | None = None,
    job_id: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest published runs that wrote ``table``, with row counts, optionally filtered by author or job."""
    runs_df = store.log.table().filter(col("status") == PUBLISHED)
    if author is not None:
        runs_df = runs_df.filter(col("author") == author)
    if job_id is not None:
        runs_df = runs_df.filter(col("job_id") == job_id)
    table_writes = F.filter("writes", lambda write: write["table"] == table)
    row_count = aggregate(
        table_writes, lit(0).cast("bigint"), lambda acc, write: acc + write["rows"]
    )
    runs_df = runs_df.filter(size(table_writes) > 0).select(
        "version",
        "run_id",
        "job_id",
        "author",
        "message",
        "finished_at",
        row_count.alias("row_count"),
    )
    return top_n_ranked(runs_df, limit, [desc("version")])
