"""Question similarity: nearest-neighbor search and two 2D projections for exploring topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor

from tarnworks.concurrency import spread
from tarnworks.functions.text import join_and_truncate
from tarnworks.functions.vectors import has_direction, unit_length
from tarnworks.jobs import job
from tarnworks.models import PASSAGE, EmbeddingModel
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators.inference import embed
from tarnworks.operators.layout import compute_2d_layout
from tarnworks.operators.neighbor_graph import build_knn_graph
from tarnworks.operators.neighbors import neighbors_within
from tarnworks.operators.projection import with_principal_components
from tarnworks.plans.forum.index import PASSAGE_CHARACTERS
from tarnworks.plans.forum.threads import read_primary_tags
from tarnworks.sources.inputs import scan
from tarnworks.workspace import scratch_table


def embed_questions(
    questions: DataFrame, model: EmbeddingModel, characters: int | None = None
) -> DataFrame:
    """Return ``id`` and ``vector`` for each question with a title and body, truncating to ``characters`` if set."""
    complete_questions = questions.dropna(subset=["title", "body"])
    texts = complete_questions.select(
        "id", join_and_truncate("title", "body", limit=characters).alias("text")
    )
    return embed(spread(texts), "text", model, PASSAGE).drop("text")


@job
def approx_related_questions(
    spark: SparkSession,
    source: str,
    model: EmbeddingModel = HashedWordEmbedder,
    k: int = 10,
    recall: float = 0.9,
) -> DataFrame:
    """Find up to ``k`` approximate neighbors per question at a target ``recall``, with exact cosine similarities."""
    embeddings = embed_questions(
        scan(spark, source, "qa_questions"), model, PASSAGE_CHARACTERS
    )
    embeddings = embeddings.filter(has_direction("vector"))
    neighbors = neighbors_within(
        embeddings.withColumn("vector", unit_length("vector")), k, recall, decimals=12
    )
    return neighbors.withColumnsRenamed(
        {"query_id": "question_id", "neighbor_id": "related_id"}
    )


@job
def question_neighbor_graph(
    spark: SparkSession,
    source: str,
    model: EmbeddingModel = HashedWordEmbedder,
    k: int = 10,
    kept: int | None = None,
) -> DataFrame:
    """Build an approximate k-NN graph of the untruncated questions, at a near-constant cost per question.

    The neighbor map is based on this graph. Raising ``kept``, the number of candidates retained, improves recall.
    """
    embeddings = embed_questions(scan(spark, source, "qa_questions"), model).filter(
        has_direction("vector")
    )
    graph = build_knn_graph(
        embeddings.withColumn("vector", unit_length("vector")), k, kept
    )
    return graph.withColumnRenamed("id", "question_id")


@job
def vector_projection_2d(
    spark: SparkSession,
    source: str,
    model: EmbeddingModel = HashedWordEmbedder,
    characters: int | None = PASSAGE_CHARACTERS,
) -> DataFrame:
    """Project each question onto the first two principal components to show the global structure."""
    embeddings = scratch_table(
        embed_questions(scan(spark, source, "qa_questions"), model, characters)
    )
    projected = with_principal_components(embeddings, "place")
    return projected.select(
        col("id").alias("question_id"),
        col("place")[0].alias("x"),
        col("place")[1].alias("y"),
    )


@job
def vector_neighbor_map_2d(
    spark: SparkSession, source: str, model: EmbeddingModel = HashedWordEmbedder
) -> DataFrame:
    """Compute a 2D layout of the questions that preserves local neighborhoods, so topics appear as clusters."""
    embeddings = embed_questions(scan(spark, source, "qa_questions"), model)
    return compute_2d_layout(
        embeddings.withColumn("vector", unit_length("vector"))
    ).withColumnRenamed("id", "question_id")


@job
def question_topic_grid(
    spark: SparkSession,
    source: str,
    model: EmbeddingModel = HashedWordEmbedder,
    step: float = 0.02,
) -> DataFrame:
    """Count questions per language and grid cell of the 2D projection. Cells are identified by their center.

    A large forum has too many questions to plot individually, so they are binned into square cells of width ``step``.
    Texts are embedded without truncation, and untagged questions count as ``unknown``.
    """
    projected = vector_projection_2d(spark, source, model, characters=None)
    projected = projected.join(
        read_primary_tags(spark, source), "question_id", "left"
    ).fillna({"primary_tag": "unknown"})
    cell_center = (
        ((floor(col(axis) / step) + 0.5) * step).alias(axis) for axis in "xy"
    )
    return projected.groupBy(*cell_center, "primary_tag").agg(
        count("*").alias("question_count")
    )
