"""Extract typed records from any text table using a caller-defined schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnworks.concurrency import run_concurrently
from tarnworks.jobs import job
from tarnworks.models import ChatModel
from tarnworks.operators.extraction import WindowConfig, extract_records
from tarnworks.operators.inference import CallPolicy
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Run, Store, rebalance_for_write


def stage_records(
    run: Run, name: str, texts: DataFrame, schema: Mapping, model: ChatModel, **options
) -> DataFrame:
    """Stage the output of :func:`extract_records` and return the records.

    The staged tables are ``{name}_records``, ``{name}_problems`` and ``{name}_replies``.
    """
    store, (records_table, problems_table, replies_table) = run.store, (
        f"{name}_{suffix}" for suffix in ("records", "problems", "replies")
    )
    previous_replies = (
        store.read(replies_table) if store.exists(replies_table) else None
    )
    extraction = extract_records(
        texts, schema, model, earlier=previous_replies, **options
    )
    staged_records, *_ = run_concurrently(
        store.spark,
        lambda: run.replace(records_table, extraction.records),
        lambda: run.replace(problems_table, rebalance_for_write(extraction.problems)),
        lambda: run.replace(replies_table, extraction.replies),
    )
    metrics = {
        f"{name}_{metric}": value for metric, value in extraction.figures.items()
    }
    run.report(
        **metrics,
        **{table: run.rows_written(table) for table in (records_table, problems_table)},
    )
    return staged_records


@job
def extract_table(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    name: str,
    schema: Mapping,
    model: ChatModel,
    column: str = "text",
    keep: Sequence[str] = ("id",),
    policy: CallPolicy = CallPolicy(),
    characters: int = WindowConfig.characters,
) -> DataFrame:
    """Use a model to extract records matching a JSON ``schema`` from ``column``, and overwrite ``{name}_records``.

    Each record includes the ``keep`` columns of its source row. Texts longer than ``characters`` are split across
    multiple calls. Responses that fail schema validation are written to ``{name}_problems``. An outage fails the run.
    Reruns send only new or previously failed chunks to the model.
    """
    texts = scan(spark, source, table, [*keep, column])
    with Store(spark, output).run() as run:
        options = {
            "policy": policy,
            "windowing": WindowConfig(characters),
            "text_column": column,
        }
        return stage_records(run, name, texts, schema, model, **options)
