"""Embed passages and maintain them in a search index, a persisted table keyed by a string id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, desc, isnotnull, sha2

from tarnworks.functions.text import join_and_truncate, or_none
from tarnworks.functions.times import Period
from tarnworks.jobs import job
from tarnworks.models import PASSAGE, EmbeddingModel
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators.indexes import prepare_for_search, sync_index, with_vectors
from tarnworks.operators.inference import CallPolicy, embed
from tarnworks.operators.projection import with_principal_components
from tarnworks.operators.upserts import KeyedTable, latest_per_key
from tarnworks.plans.forum.threads import DEFAULT_START_TIME, read_threads
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store
from tarnworks.workspace import scratch_table

# The embedding model's input limit. Pass ``characters=None`` for a model that accepts untruncated text.
PASSAGE_CHARACTERS = 600

PASSAGE_INDEX = "passage_index"
PASSAGE_COLUMNS = ["id", "question_id", "chunk_text"]
# Cluster numeric ids by range, since a load mostly contains recent ids. Non-numeric ids are distributed by hash.
ANSWER_INDEX = KeyedTable(
    "answer_index",
    ["id"],
    locality="coalesce(try_cast(id AS bigint) DIV 1000, xxhash64(id))",
)


def build_passages(
    threads: DataFrame, characters: int | None = PASSAGE_CHARACTERS
) -> DataFrame:
    """Add ``chunk_text`` (the concatenated question and answer) and a deterministic ``id``.

    The id includes a hash of the answer, so answers to the same question don't overwrite each other.
    """
    text = join_and_truncate(
        or_none("question_text"), or_none("answer_text"), limit=characters
    )
    passage_id = concat_ws(
        ":", col("question_id").cast("string"), sha2("answer_text", 256)
    )
    return threads.withColumns({"id": passage_id, "chunk_text": text})


@job
def update_passage_index(
    spark: SparkSession,
    source: str,
    output: str,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
    for_search: bool = True,
) -> DataFrame:
    """Sync the passage index with the recent threads, embedding only changed passages, and return the index.

    With ``for_search``, the vectors are also partitioned into cells, which ``answer_own_questions`` requires.
    """
    passages = build_passages(read_threads(spark, source)).select(*PASSAGE_COLUMNS)
    with Store(spark, output).run() as run:
        sync_index(run, PASSAGE_INDEX, passages, model, policy)
        if for_search:
            prepare_for_search(run, PASSAGE_INDEX)
        return run.read(PASSAGE_INDEX)


@job
def qa_embedding_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
    start: str | datetime = DEFAULT_START_TIME,
    characters: int | None = PASSAGE_CHARACTERS,
) -> DataFrame:
    """Write the embedding and 2D projection of each recent thread, and upsert the passages into the index.

    Already indexed passages are not re-embedded. Stale entries for edited or deleted passages are removed.
    """
    store = Store(spark, output)
    passages = build_passages(read_threads(spark, source, start), characters)
    passages = scratch_table(
        with_vectors(store, PASSAGE_INDEX, passages, model, policy)
    )
    projected = with_principal_components(passages, "two_d_vectors").withColumnRenamed(
        "vector", "embeddings"
    )
    with store.run() as run:
        stored = run.replace("qa_embeddings", projected)
        n_texts, n_vectors, n_positions = stored.agg(
            *map(count, ("chunk_text", "embeddings", "two_d_vectors"))
        ).first()
        if not n_texts == n_vectors == n_positions:
            raise RuntimeError(
                f"{n_texts} texts have {n_vectors} vectors and {n_positions} positions"
            )
        sync_index(
            run, PASSAGE_INDEX, passages.select(*PASSAGE_COLUMNS, "vector"), model
        )
    return stored.select(
        "question_id", "answer_text", "chunk_text", "embeddings", "two_d_vectors"
    )


def get_latest_answers(
    questions: DataFrame,
    answers: DataFrame,
    characters: int | None = PASSAGE_CHARACTERS,
) -> DataFrame:
    """Return one index record per question, built from its answer with the highest id."""
    valid_answers = answers.filter(isnotnull("body")).select(
        col("parentid").alias("id"),
        col("id").alias("answer_id"),
        col("body").alias("answer"),
    )
    complete_questions = questions.dropna(subset=["title", "body"])
    latest_answers = latest_per_key(valid_answers, ["id"], [desc("answer_id")]).join(
        complete_questions, "id"
    )
    text = join_and_truncate("title", "body", "answer", limit=characters)
    return latest_answers.select(
        col("id").cast("string"), "answer_id", text.alias("chunk_text")
    )


def upsert_answers(
    store: Store,
    questions: DataFrame,
    answers: DataFrame,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Upsert a batch of answers into the index of each question's latest answer, and return the updated index.

    Records in the batch overwrite existing records with the same key; others are unchanged. The upsert is idempotent.
    """
    records = embed(
        get_latest_answers(questions, answers), "chunk_text", model, PASSAGE, policy
    )
    with store.run() as run:
        run.report(
            records_upserted=ANSWER_INDEX.upsert(
                run, records.withColumnRenamed("vector", "embedding")
            )
        )
    return store.read(ANSWER_INDEX.name)


@job
def update_answer_index(
    spark: SparkSession,
    source: str,
    output: str,
    period: Period | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Upsert the answers created in ``period`` (default: all) into the index of each question's latest answer."""
    answers = scan(
        spark,
        source,
        "qa_answers",
        where=period.contains("creationdate") if period else None,
    )
    return upsert_answers(
        Store(spark, output),
        scan(spark, source, "qa_questions"),
        answers,
        model,
        policy,
    )
