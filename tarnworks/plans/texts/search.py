"""Jobs that upsert and query a live search index over any text table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnworks.jobs import job
from tarnworks.models import EmbeddingModel
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators.indexes import embed_queries, search_index, upsert_index
from tarnworks.operators.inference import CallPolicy
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store

TARGET_RECALL = 0.95


def search_texts(
    store: Store,
    index: str,
    questions: DataFrame,
    model: EmbeddingModel,
    policy: CallPolicy = CallPolicy(),
    k: int = 10,
    recall: float | None = TARGET_RECALL,
) -> DataFrame:
    """Return the top ``k`` records per unique ``query_id`` with a non-null ``question``. Only questions are embedded."""
    queries = embed_queries(
        store, index, questions.dropna(subset="question"), "question", model, policy
    )
    return search_index(store, index, queries, k, recall)


@job
def upsert_text_index(
    spark: SparkSession,
    source: str,
    output: str,
    index: str,
    table: str,
    column: str = "text",
    id_column: str = "id",
    keep: Sequence[str] = (),
    version: str | None = None,
    removals_table: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Upsert a table's texts into a stored ``index``, creating it if missing. The index stays searchable throughout.

    The ``keep`` columns are stored with each record. If ``version`` names one of them, an older record never
    overwrites a newer one. IDs in ``removals_table`` are deleted from the index. Changing ``model`` re-embeds all
    records. Returns each ``id`` with its ``action``.
    """
    record_id = col(id_column).cast("string").alias("id")
    records = scan(spark, source, table).select(
        record_id, col(column).alias("chunk_text"), *keep
    )
    ids_to_delete = (
        scan(spark, source, removals_table).select(record_id)
        if removals_table
        else None
    )
    with Store(spark, output).run() as run:
        return upsert_index(run, index, records, model, policy, version, ids_to_delete)


@job
def search_text_index(
    spark: SparkSession,
    source: str,
    output: str,
    index: str,
    table: str,
    column: str = "question",
    id_column: str = "id",
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
    k: int = 10,
    recall: float | None = TARGET_RECALL,
) -> DataFrame:
    """Return the top ``k`` records in ``index`` for each question in ``table``, using the index's embedding model."""
    questions = scan(spark, source, table, [id_column, column]).toDF(
        "query_id", "question"
    )
    return search_texts(
        Store(spark, output), index, questions, model, policy, k, recall
    )
