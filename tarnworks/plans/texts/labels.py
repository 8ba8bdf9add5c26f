"""Classify the texts in any table using caller-defined labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tarnworks.jobs import job
from tarnworks.models import ChatModel
from tarnworks.models.offline import KeywordLabeler
from tarnworks.operators.inference import CallPolicy
from tarnworks.operators.labeling import ERRORS, LabelTask, label_texts
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store

# Failed calls are recorded and retried by the next run, so they don't need to fail the current run.
LENIENT_CALL_POLICY = CallPolicy(max_unanswered=1.0)


@job
def label_table(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    name: str,
    instruction: str,
    labels: Sequence[str],
    requests_per_minute: int,
    column: str = "text",
    id_column: str = "id",
    model: ChatModel = KeywordLabeler,
    policy: CallPolicy = LENIENT_CALL_POLICY,
) -> DataFrame:
    """Use a model to classify each text in ``column`` as one of ``labels``, and overwrite the ``{name}_labels`` table.

    The ``requests_per_minute`` rate limit applies across all tasks and includes retries. Unlabeled rows record the
    reason in ``error``, and the run log has a count per reason. Reruns send only unlabeled texts to the model.
    """
    store = Store(spark, output)
    labels_table = f"{name}_labels"
    texts = scan(spark, source, table, [id_column, column]).toDF("id", "text")
    task = LabelTask(instruction, labels)
    policy = replace(policy, requests_per_minute=requests_per_minute)
    with store.run() as run:
        previous_labels = (
            store.read(labels_table) if store.exists(labels_table) else None
        )
        labeled = run.replace(
            labels_table, label_texts(texts, task, model, policy, previous_labels)
        )
        error_counts = (
            count_if(col("error") == reason).alias(reason) for reason in ERRORS
        )
        run.report(
            **labeled.agg(count("label").alias("labeled"), *error_counts)
            .first()
            .asDict()
        )
    return labeled.drop("prompt")
