"""A low-cost matcher: logistic regression on field similarity features of listing pairs."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    isnotnull,
    least,
    lit,
    log,
    regexp_replace,
    tanh,
    when,
)

from tarnworks.concurrency import spread
from tarnworks.functions.numbers import safe_ratio, deterministic_uniform
from tarnworks.functions.text import distinct_words
from tarnworks.jobs import job
from tarnworks.plans.products.catalogs import (
    PAIR_KEYS,
    join_products,
    read_pairs,
    read_products,
)
from tarnworks.sources.store import Store
from tarnworks.sources.tables import create_summary_table
from tarnworks.workspace import scratch_table

HOLDOUT_FRACTION = 0.2
MODEL_TABLE = "match_classifier"
MODEL_SCHEMA = "intercept double, weights map<string, double>"
WORD_FIELDS = ("title", "codes", "category", "brand")


def with_similarity_features(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add non-null similarity features to each pair. Pairs missing either listing are dropped."""
    # Normalize model numbers, which retailers write with or without a separator: "tk-220", "tk 220", "tk220".
    normalized_title = regexp_replace(
        "title", r"\b([A-Za-z]{1,2})[- ](?=[0-9]{3})", "$1"
    )
    product_features = products.select(
        "side",
        "id",
        *(
            distinct_words(field).alias(field)
            for field in ("title", "category", "brand")
        ),
        F.filter(
            distinct_words(normalized_title), lambda word: word.rlike("[a-z][0-9]")
        ).alias("codes"),
        log("price").alias("log_price"),
    )
    enriched_pairs = join_products(pairs, product_features, [*WORD_FIELDS, "log_price"])
    features = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in _similarity_features().items()
    )
    return enriched_pairs.select(*pairs.columns, *features)


def fit_matcher(labeled_pairs: DataFrame) -> DataFrame:
    """Fit on labeled rows from :func:`with_similarity_features` and return the model as a single-row DataFrame.

    With no training pairs there is no evidence for a match, so the model scores every pair 0.
    """
    feature_names = list(_similarity_features())
    intercept = -math.inf
    weights = {}
    if not labeled_pairs.isEmpty():
        assembled = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(labeled_pairs)
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = estimator.fit(assembled.select("features", col("label").cast("double")))
        intercept = model.intercept
        weights = dict(zip(feature_names, model.coefficients.toArray().tolist()))
    return create_summary_table(
        labeled_pairs.sparkSession, [(intercept, weights)], MODEL_SCHEMA
    )


def score_pairs(pair_features: DataFrame, matcher: DataFrame) -> DataFrame:
    """Add ``score`` (the match probability) and ``prediction`` to rows from :func:`with_similarity_features`."""
    intercept, weights = matcher.first()
    margin = sum(
        (col(name) * weight for name, weight in sorted(weights.items())), lit(intercept)
    )
    return pair_features.withColumn("score", 1 / (1 + exp(-margin))).withColumn(
        "prediction", col("score") >= 0.5
    )


@job
def product_match_classifier(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Train on 80% of the labeled pairs and score every distinct pair, including unlabeled ones.

    A pair counts as a match if any of its rows is labeled as one. The model and scores are published together, and
    precision and recall on the 20% holdout set are recorded in the run log.
    """
    any_match = bool_or(when(col("label").isin(0, 1), col("label") == 1))
    pairs = read_pairs(spark, source).groupBy(*PAIR_KEYS).agg(any_match.alias("label"))
    pairs = pairs.withColumn(
        "held_out",
        isnotnull("label")
        & (deterministic_uniform(PAIR_KEYS, seed) < HOLDOUT_FRACTION),
    )
    pair_features = scratch_table(
        with_similarity_features(pairs, spread(read_products(spark, source)))
    )

    with Store(spark, output).run() as run:
        matcher = run.replace(
            MODEL_TABLE,
            fit_matcher(pair_features.filter(isnotnull("label") & ~col("held_out"))),
        )
        scored = score_pairs(pair_features, matcher).select(
            *pairs.columns, "score", "prediction"
        )
        stored = run.replace("match_scores", scored)
        true_positives = count_if(col("prediction") & col("label"))
        metrics = stored.filter("held_out").agg(
            safe_ratio(true_positives, count_if("prediction")).alias("precision"),
            safe_ratio(true_positives, count_if("label")).alias("recall"),
        )
        run.report(**metrics.first().asDict())
    return stored


def _similarity_features() -> dict[str, Column]:
    price_gap = F.abs(col("left_log_price") - col("right_log_price"))
    features = {"price_known": isnotnull(price_gap), "price_gap": tanh(price_gap)}
    for field in WORD_FIELDS:
        left_size = array_size(f"left_{field}")
        right_size = array_size(f"right_{field}")
        intersection_size = array_size(
            array_intersect(f"left_{field}", f"right_{field}")
        )
        features[f"{field}_known"] = (left_size > 0) & (right_size > 0)
        features[f"{field}_overlap"] = safe_ratio(
            intersection_size, left_size + right_size - intersection_size
        )
        features[f"{field}_contained"] = safe_ratio(
            intersection_size, least(left_size, right_size)
        )
    return features
