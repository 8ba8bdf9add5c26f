"""Retrieval-augmented question answering for unanswered forum questions or user-supplied questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
)

from tarnworks.concurrency import spread
from tarnworks.functions.text import strip
from tarnworks.jobs import job
from tarnworks.models import PASSAGE, QUERY, ChatModel, EmbeddingModel
from tarnworks.models.offline import HashedWordEmbedder, QuotingAssistant
from tarnworks.operators.indexes import calibrate_search, embed_queries
from tarnworks.operators.inference import CallPolicy, run_prompts, embed
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.neighbors import nearest_neighbors
from tarnworks.operators.ordering import with_monotonic_ids
from tarnworks.plans.forum.index import (
    PASSAGE_INDEX,
    build_passages,
    update_passage_index,
)
from tarnworks.plans.forum.threads import read_threads
from tarnworks.plans.texts.search import search_texts
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store
from tarnworks.workspace import scratch_table

ANSWER_INSTRUCTIONS = """\
You help programmers on a forum. The message is a JSON object with a "question" and, as "context", passages from
earlier threads, the most similar first. Answer the question, and draw on the passages where they apply."""


def get_unanswered_questions(
    questions_df: DataFrame, answers_df: DataFrame
) -> DataFrame:
    """Return ``query_id`` and ``question`` (the title) for each question that has a title and no answer."""
    answered_ids_df = answers_df.select(col("parentid").alias("id")).distinct()
    unanswered_df = questions_df.filter(isnotnull("title")).join(
        answered_ids_df, "id", "left_anti"
    )
    return unanswered_df.select(
        col("id").alias("query_id"), col("title").alias("question")
    )


def search_passages(
    questions_df: DataFrame,
    passages_df: DataFrame,
    model: EmbeddingModel,
    k: int,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Return the exact ``k`` nearest passages for each (``query_id``, ``question``), breaking ties by id, then text.

    Passages without a ``vector`` column are embedded first. A surrogate key replaces each text during the search.
    """
    columns = [
        column
        for column in ("question_id", "chunk_text", "vector")
        if column in passages_df.columns
    ]
    keyed_df = with_monotonic_ids(
        passages_df.select(*columns), [col("question_id"), col("chunk_text")], "passage"
    )
    index_df = (
        keyed_df
        if "vector" in columns
        else embed(keyed_df, "chunk_text", model, PASSAGE, policy)
    )
    neighbors_df = nearest_neighbors(
        embed(questions_df, "question", model, QUERY, policy),
        index_df.select("passage", "vector"),
        k,
    )
    results_df = keyed_join(neighbors_df, keyed_df.drop("vector"), ["passage"])
    return results_df.select("query_id", "rank", "question_id", "score", "chunk_text")


def answer_questions(
    questions_df: DataFrame,
    passages_df: DataFrame,
    chat: ChatModel,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Run one prompt per question, with its retrieved passages as ``context``. Return an ``answer`` or an ``error``."""
    ranked_passages = sort_array(collect_list(struct("rank", "chunk_text")))
    contexts_df = passages_df.groupBy("query_id").agg(
        array_join(ranked_passages["chunk_text"], "\n").alias("context")
    )
    prompts_df = questions_df.join(contexts_df, "query_id", "left").fillna(
        {"context": ""}
    )
    responses_df = run_prompts(
        prompts_df,
        lit(ANSWER_INSTRUCTIONS),
        to_json(struct("question", "context")),
        chat,
        policy,
    )
    return responses_df.select(
        "query_id", "context", strip("reply").alias("answer"), "error", "unanswered"
    )


def answer_from_index(
    store: Store,
    questions_df: DataFrame,
    model: EmbeddingModel = HashedWordEmbedder,
    chat: ChatModel = QuotingAssistant,
    policy: CallPolicy = CallPolicy(),
    k: int = 10,
    recall: float | None = None,
) -> DataFrame:
    """Answer each distinct non-null ``question`` using the index stored by ``update_passage_index``.

    Returns a row for each of a ``query``'s ``k`` passages, with ``rank``, ``question_id``, ``chunk_text``, ``score``
    and the query's ``reply``. Only the questions are embedded, and ``model`` must be the one that built the index.
    The search is exact unless a target ``recall`` is given.
    """
    questions_df = _deduplicate_questions(questions_df)
    passages_df = scratch_table(
        search_texts(store, PASSAGE_INDEX, questions_df, model, policy, k, recall)
    )
    answers_df = scratch_table(
        answer_questions(questions_df, passages_df, chat, policy).drop("context")
    )
    policy.require_answers(answers_df)
    results_df = passages_df.join(questions_df.join(answers_df, "query_id"), "query_id")
    return results_df.select(
        col("question").alias("query"),
        "rank",
        "question_id",
        "chunk_text",
        "score",
        col("answer").alias("reply"),
    )


@job
def answer_own_questions(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    column: str = "question",
    where: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    chat: ChatModel = QuotingAssistant,
    policy: CallPolicy = CallPolicy(),
    k: int = 10,
    recall: float | None = None,
) -> DataFrame:
    """Answer the questions in a ``column`` of any ``source`` table, using the passage index stored in ``output``."""
    questions_df = scan(spark, source, table, [column], where).toDF("question")
    return answer_from_index(
        Store(spark, output), questions_df, model, chat, policy, k, recall
    )


@job
def calibrate_passage_search(
    spark: SparkSession,
    source: str,
    output: str,
    table: str,
    recall: float,
    column: str = "question",
    where: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
    k: int = 10,
) -> DataFrame:
    """Use representative questions to measure how much of the passage index must be probed to reach ``recall``.

    Without calibration, ``answer_own_questions`` probes enough for the worst case: questions similar to no passage.
    """
    questions_df = _deduplicate_questions(
        scan(spark, source, table, [column], where).toDF("question")
    )
    store = Store(spark, output)
    queries_df = embed_queries(
        store, PASSAGE_INDEX, questions_df, "question", model, policy
    )
    return calibrate_search(store, PASSAGE_INDEX, queries_df, k, recall)


@job
def qa_ask_stored_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    chat: ChatModel = QuotingAssistant,
    recall: float | None = 0.8,
) -> DataFrame:
    """Update the passage index, then use it to answer the user messages in ``conversations``."""
    output = Store(spark, output).location
    update_passage_index(spark, source, output, model)
    user_filter = "role = 'user' AND text RLIKE '[A-Za-z0-9]'"
    return answer_own_questions(
        spark,
        source,
        output,
        "conversations",
        "text",
        user_filter,
        model,
        chat,
        recall=recall,
    )


@job
def qa_semantic_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` most similar passages from recent threads for each unanswered question.

    If ``output`` is given, embeddings are persisted in its passage index, and only changed passages are embedded.
    """
    if output is None:
        passages_df = build_passages(read_threads(spark, source))
    else:
        passages_df = update_passage_index(
            spark, source, output, model, for_search=False
        )
    return search_passages(
        _read_unanswered_questions(spark, source), passages_df, model, k
    )


@job
def qa_answer_with_context(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    chat: ChatModel = QuotingAssistant,
    policy: CallPolicy = CallPolicy(),
    k: int = 10,
) -> DataFrame:
    """Generate and store an answer for each unanswered question, with its ``k`` nearest indexed passages as context.

    The passage index in ``output`` is updated first. The run fails if more model calls go unanswered than
    ``policy`` allows.
    """
    store = Store(spark, output)
    questions_df = _read_unanswered_questions(spark, source)
    index_df = update_passage_index(
        spark, source, store.location, model, policy, for_search=False
    )
    passages_df = search_passages(questions_df, index_df, model, k, policy)
    with store.run() as run:
        answers_df = run.replace(
            "suggested_answers",
            answer_questions(questions_df, passages_df, chat, policy),
        )
        run.report(**policy.require_answers(answers_df))
    return answers_df.select(col("query_id").alias("question_id"), "context", "answer")


def _deduplicate_questions(questions_df: DataFrame) -> DataFrame:
    distinct_df = questions_df.select("question").dropna().distinct()
    return spread(scratch_table(distinct_df.withColumn("query_id", md5("question"))))


def _read_unanswered_questions(spark: SparkSession, source: str) -> DataFrame:
    return get_unanswered_questions(
        scan(spark, source, "qa_questions"), scan(spark, source, "qa_answers")
    )
