"""Entity resolution: generate candidate pairs for the matching model and cluster matched listings into products."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tarnworks.functions.text import distinct_words, is_affirmative
from tarnworks.jobs import job
from tarnworks.models import ChatModel
from tarnworks.models.offline import WordOverlapMatcher
from tarnworks.operators.components import connected_components
from tarnworks.operators.inference import CallPolicy
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.set_similarity import jaccard_join
from tarnworks.plans.products.catalogs import (
    SIDES,
    join_products,
    filter_priced,
    read_pairs,
    read_products,
    serialize_products,
)
from tarnworks.plans.products.matching import collect_replies
from tarnworks.sources.store import Store

# Added to right listing ids so that they sort above every left id, across the full bigint range.
RIGHT_ID_OFFSET = Decimal(2**64)


def find_similar_titles(products: DataFrame, threshold: float) -> DataFrame:
    """Return the left/right product pairs whose title words have a Jaccard similarity of at least ``threshold``."""
    titles = products.select("side", "id", distinct_words("title").alias("words"))
    return jaccard_join(
        *(titles.filter(col("side") == side) for side in SIDES), threshold
    )


def cluster_products(products: DataFrame, matches: DataFrame) -> DataFrame:
    """Cluster listings into the connected components formed by ``matches`` (``left_id``, ``right_id``).

    A cluster is identified by its first member, ordered left before right and then by id. Unmatched listings form
    singleton clusters.
    """
    edges = join_products(matches, products, []).select(
        *(_encode_node_id(lit(side), col(f"{side}_id")).alias(side) for side in SIDES)
    )
    components = connected_components(edges)
    member_counts = components.groupBy("root").agg(count("*").alias("others"))
    listings = products.select(
        "side", "id", _encode_node_id(col("side"), col("id")).alias("node")
    )
    clustered = keyed_join(listings, components, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    is_right_root = col("root") >= RIGHT_ID_OFFSET / 2
    return keyed_join(clustered, member_counts, ["root"], "left").select(
        "side",
        "id",
        when(is_right_root, "right").otherwise("left").alias("cluster_side"),
        when(is_right_root, col("root") - RIGHT_ID_OFFSET)
        .otherwise(col("root"))
        .cast("bigint")
        .alias("cluster_id"),
        (coalesce("others", lit(0)) + 1).alias("cluster_size"),
    )


@job
def product_candidate_pairs(
    spark: SparkSession, source: str, threshold: float = 0.6
) -> DataFrame:
    """Generate candidate pairs for the model from all priced products in both catalogs, by title similarity."""
    return find_similar_titles(filter_priced(read_products(spark, source)), threshold)


@job
def product_match_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the listings that refer to the same product, using the pairs labeled as matches."""
    return cluster_products(
        read_products(spark, source),
        read_pairs(spark, source).filter(col("label") == 1),
    )


@job
def resolved_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: ChatModel = WordOverlapMatcher,
    policy: CallPolicy = CallPolicy(),
    threshold: float = 0.6,
) -> DataFrame:
    """Match two full catalogs without labels: generate candidates, query the model, and write the clusters.

    Replies are cached in ``output``, so later runs only call the model for new or changed candidates.
    The run fails if more calls fail than ``policy`` allows, and the next run retries them.
    """
    store = Store(spark, output)
    products = read_products(spark, source)
    texts = serialize_products(products).withColumnRenamed(
        "serialized_product", "product"
    )
    pairs = join_products(
        find_similar_titles(filter_priced(products), threshold), texts, ["product"]
    )
    replies = collect_replies(store, pairs, model, policy, retry_failed=True)
    with store.run() as run:
        run.report(**policy.require_answers(replies))
        return run.replace(
            "resolved_catalog",
            cluster_products(products, replies.filter(is_affirmative("reply"))),
        )


def _encode_node_id(side: Column, listing_id: Column) -> Column:
    return (
        when(side == "right", listing_id + RIGHT_ID_OFFSET)
        .otherwise(listing_id)
        .cast("decimal(20, 0)")
    )
