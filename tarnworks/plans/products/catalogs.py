"""Load, serialize and join the two product catalogs and their labeled pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from tarnworks.functions.numbers import price_bucket
from tarnworks.functions.text import or_none, text_before
from tarnworks.jobs import job
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.sampling import balanced_sample
from tarnworks.sources.csv_files import ingest_csv
from tarnworks.sources.inputs import scan
from tarnworks.sources.namespace import Namespace

SIDES = ("left", "right")
PAIR_KEYS = ["left_id", "right_id"]
PAIR_COLUMN_RENAMES = {"ltable_id": "left_id", "rtable_id": "right_id"}

PRODUCTS_TABLE = "catalog_products"
CSV_DATASETS = ("left_products", "right_products", "matching_products")

# The schema is inferred, so the casts are needed when a catalog's prices are all integers or all null.
CATALOG_QUERY_TEMPLATE = """
    SELECT '{side}' AS side, try_cast(id AS bigint) AS id, title, category, try_cast(price AS double) AS price, brand
    FROM {side}_products
"""

# Serialization format for products sent to the matching model.
PRODUCT_TEXT_TEMPLATE = "Title: %s Category: %s Price range: %s Brand: %s"


@job
def load_product_csvs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the ``CSV_DATASETS`` under ``folder`` into tables of the same names and return both stored catalogs.

    A view unions the catalogs, so the matching jobs can then use ``catalog:NAMESPACE`` as their source.
    """
    target_namespace = Namespace(spark, namespace, output)
    ingest_csv(
        target_namespace,
        {name: f"{folder}/{name}" for name in CSV_DATASETS},
        ("title", "category", "brand"),
    )
    target_namespace.replace_view(
        PRODUCTS_TABLE,
        " UNION ALL ".join(CATALOG_QUERY_TEMPLATE.format(side=side) for side in SIDES),
    )
    return target_namespace.table(PRODUCTS_TABLE)


def read_products(spark: SparkSession, source: str) -> DataFrame:
    return scan(spark, source, PRODUCTS_TABLE)


def read_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Read the candidate pairs as ``left_id``, ``right_id`` and ``label`` (1: match, 0: non-match, null: unlabeled)."""
    return scan(spark, source, "matching_products").withColumnsRenamed(
        PAIR_COLUMN_RENAMES
    )


def filter_priced(products: DataFrame) -> DataFrame:
    return products.filter(col("price") > 0)


def serialize_products(products: DataFrame) -> DataFrame:
    """Serialize each priced product to a single string.

    Category and price are reduced to the top-level category and order of magnitude, as only those agree across retailers.
    """
    fields = [
        "title",
        text_before("category", "-"),
        price_bucket(col("price")),
        "brand",
    ]
    text = format_string(PRODUCT_TEXT_TEMPLATE, *map(or_none, fields))
    return filter_priced(products).select(
        "side", "id", text.alias("serialized_product"), "brand"
    )


def labeled(pairs: DataFrame, max_per_label: int | None = None) -> DataFrame:
    """Return the pairs labeled 0 or 1 with a boolean label, optionally sampling up to ``max_per_label`` per class."""
    if max_per_label is None:
        pairs = pairs.filter(col("label").isin(0, 1))
    else:
        pairs = balanced_sample(pairs, "label", (1, 0), max_per_label)
    return pairs.withColumn("label", col("label") == 1)


def join_products(
    pairs: DataFrame, products: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``left_NAME`` and ``right_NAME`` for each of ``columns``. Pairs missing either product are dropped."""
    for side in SIDES:
        prefixed_columns = (
            col(column).alias(f"{side}_{column}") for column in ("id", *columns)
        )
        pairs = keyed_join(
            pairs,
            products.filter(col("side") == side).select(*prefixed_columns),
            [f"{side}_id"],
        )
    return pairs


@job
def serialized_products(spark: SparkSession, source: str) -> DataFrame:
    """Serialize each priced product in both catalogs to the one-line input of the matching model."""
    return serialize_products(read_products(spark, source))


@job
def balanced_pair_sample(
    spark: SparkSession, source: str, max_k: int = 100
) -> DataFrame:
    """Deterministically sample up to ``max_k`` matches and ``max_k`` non-matches to evaluate a model at a known cost."""
    return labeled(read_pairs(spark, source), max_k).withColumnsRenamed(
        {new: old for old, new in PAIR_COLUMN_RENAMES.items()}
    )
