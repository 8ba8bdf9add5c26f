"""Classify forum questions by subject and answers by the type of advice they give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnworks.jobs import job
from tarnworks.models import ChatModel
from tarnworks.models.offline import KeywordLabeler
from tarnworks.operators.inference import CallPolicy
from tarnworks.plans.texts.labels import LENIENT_CALL_POLICY, label_table
from tarnworks.sources.store import Store
from tarnworks.sources.tables import union_with_labels

# Task name -> (source table, instruction, allowed labels).
LABEL_TASKS = {
    "subject": (
        "qa_questions",
        "What is this question mainly about?",
        ("File", "Table", "Socket", "Thread"),
    ),
    "advice": (
        "qa_answers",
        "What does this answer advise the asker to do?",
        ("Wrap", "Drop", "Copy"),
    ),
}


@job
def qa_text_labeling(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: ChatModel = KeywordLabeler,
    requests_per_minute: int = 1_200_000,
    policy: CallPolicy = LENIENT_CALL_POLICY,
) -> DataFrame:
    """Label each question with a subject and each answer with an advice type, and write the results.

    The tasks run sequentially, so each can use the full rate limit. Returns ``task``, ``id``, the model's ``reply``,
    and either a ``label`` or an ``error``.
    """
    output = Store(spark, output).location
    results = {}
    for name, (table, *task) in LABEL_TASKS.items():
        results[name] = label_table(
            spark,
            source,
            output,
            table,
            name,
            *task,
            requests_per_minute,
            column="body",
            model=model,
            policy=policy,
        )
    return union_with_labels(results, "task").drop("detail")
