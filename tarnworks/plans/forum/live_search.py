"""An index of each question's latest answer that stays searchable during incremental loads and model migrations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tarnworks.functions.times import instant
from tarnworks.jobs import job
from tarnworks.models import EmbeddingModel
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators.indexes import upsert_index
from tarnworks.operators.inference import CallPolicy
from tarnworks.plans.forum.assistant import get_unanswered_questions
from tarnworks.plans.forum.index import get_latest_answers
from tarnworks.plans.texts.search import TARGET_RECALL, search_texts
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store
from tarnworks.workspace import scratch_table

LIVE_INDEX = "live_answer_index"
LOAD_CUTOFFS = ("2016-11-01T00:00Z", "2016-12-01T00:00Z")
NEXT_MODEL = partial(HashedWordEmbedder, dimensions=61)


@job
def qa_live_index_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    next_model: EmbeddingModel | None = NEXT_MODEL,
    policy: CallPolicy = CallPolicy(),
    load_ends: Sequence[str] = LOAD_CUTOFFS,
    k: int = 10,
    recall: float | None = TARGET_RECALL,
) -> DataFrame:
    """Backfill the latest-answer index in batches, migrate it to ``next_model``, and search it after each run.

    ``load_ends`` are the exclusive upper bounds of the batches. A final batch holds the remaining answers, including
    those with a null creation date. Returns the ``rank``, ``question_id``, ``answer_id`` and ``score`` of the top ``k``
    matches per ``run_id`` and unanswered question (``query_id``), showing how each batch and the new model affect them.
    """
    store = Store(spark, output)
    questions = scan(spark, source, "qa_questions")
    answers = scan(spark, source, "qa_answers")
    queries = scratch_table(
        get_unanswered_questions(questions, answers).filter(
            col("question").rlike("[A-Za-z0-9]")
        )
    )
    cutoff_flags = (
        coalesce(col("creationdate") >= lit(instant(end)), lit(True)).cast("int")
        for end in load_ends
    )
    batch_id = sum(cutoff_flags, lit(1))

    results = []
    for run_id, run_model in enumerate(
        [model] * (len(load_ends) + 1) + ([next_model] if next_model else []), start=1
    ):
        with store.run() as run:
            records = get_latest_answers(questions, answers.filter(batch_id == run_id))
            upsert_index(
                run, LIVE_INDEX, records, run_model, policy, version="answer_id"
            )
        matches = search_texts(store, LIVE_INDEX, queries, run_model, policy, k, recall)
        id_columns = {
            "run_id": lit(run_id).cast("bigint"),
            "question_id": col("id").cast("bigint"),
        }
        results.append(matches.withColumns(id_columns))
    return reduce(DataFrame.union, results).select(
        "run_id", "query_id", "rank", "question_id", "answer_id", "score"
    )
