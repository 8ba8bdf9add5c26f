"""A vector index of the catalog, keyed by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, substring

from tarnworks.jobs import job
from tarnworks.models import EmbeddingModel
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators.indexes import sync_index
from tarnworks.operators.inference import CallPolicy
from tarnworks.operators.upserts import latest_per_key
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store

CATALOG_INDEX = "catalog_index"

# The embedding model's input limit.
LISTING_CHARACTERS = 600


def build_listing_records(
    products: DataFrame, characters: int = LISTING_CHARACTERS
) -> DataFrame:
    """Return one ``id`` and ``chunk_text`` per title, preferring the right catalog and then the highest listing id."""
    deduplicated = latest_per_key(
        products.dropna(subset="title"), ["title"], [desc("side"), desc("id")]
    )
    text = substring(concat_ws(" ", "title", "category", "brand"), 1, characters)
    return deduplicated.select(col("title").alias("id"), text.alias("chunk_text"))


@job
def sync_catalog_index(
    spark: SparkSession,
    source: str,
    output: str,
    where: str | None = None,
    model: EmbeddingModel = HashedWordEmbedder,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Sync the index in ``output`` with the listings that match ``where``, embedding only changed records.

    Returns each ``id`` with its ``action``, plus its ``chunk_text`` and ``embedding`` unless it was deleted.
    """
    records = build_listing_records(
        scan(spark, source, "catalog_products", where=where)
    )
    with Store(spark, output).run() as run:
        actions = sync_index(run, CATALOG_INDEX, records, model, policy)
        synced = actions.join(run.read(CATALOG_INDEX), "id", "left")
    return synced.select("id", "action", "chunk_text", col("vector").alias("embedding"))
