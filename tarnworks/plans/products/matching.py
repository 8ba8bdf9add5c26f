"""LLM-based product matching on listing pairs, and evaluation of the predictions against labels."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    avg,
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tarnworks.concurrency import spread
from tarnworks.functions.numbers import hash_bucket, deterministic_uniform
from tarnworks.functions.text import first_word, is_affirmative
from tarnworks.jobs import job
from tarnworks.models import ChatModel, model_name
from tarnworks.models.offline import ErraticMatcher, WordOverlapMatcher
from tarnworks.operators.inference import CallPolicy, require_answered, run_prompts
from tarnworks.operators.joins import keyed_join
from tarnworks.operators.ordering import top_n_ranked, value_counts
from tarnworks.operators.upserts import latest_per_key
from tarnworks.plans.products.catalogs import (
    PAIR_KEYS,
    join_products,
    labeled,
    filter_priced,
    read_pairs,
    read_products,
    serialize_products,
)
from tarnworks.sources.store import Store, rebalance_for_write
from tarnworks.workspace import scratch_table_with_count, scratch_table

MATCH_INSTRUCTIONS = """\
You compare listings from two shops. Each message is a JSON object with listing "a" and listing "b".
Begin your reply with yes if they offer the very same article, and with no otherwise.

{"a": "Title: Norvale TK-220 steel kettle 1.7 l Brand: norvale", "b": "Title: norvale tk220 kettle, steel"}
Yes. Maker and model number agree; only the wording differs.

{"a": "Title: Norvale TK-220 kettle Brand: norvale", "b": "Title: Norvale TK-340 kettle Brand: norvale"}
No. These are two different models of one maker."""

MATCHES = "product_matches"
TRIALS = "product_match_trials"
REPLIES = "prompt_replies"
REPLY_SCHEMA = "left_id bigint, right_id bigint, prompt string, reply string, error string, unanswered boolean"
REPLY_KEYS = [*PAIR_KEYS, "prompt"]
MATCH_COLUMNS = [
    *PAIR_KEYS,
    "label",
    "left_product",
    "right_product",
    "left_brand",
    "right_brand",
    "prediction",
]


def predict_matches(
    pairs: DataFrame, model: ChatModel, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Predict whether ``left_product`` and ``right_product`` match, using one model prompt per row.

    Adds ``reply``, ``error`` and ``prediction``.
    """
    return run_prompts(
        pairs, lit(MATCH_INSTRUCTIONS), _listings_json(), model, policy
    ).withColumn("prediction", is_affirmative("reply"))


@job
def product_model_matches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: ChatModel = WordOverlapMatcher,
    max_per_label: int | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Write match predictions for all labeled pairs, or for at most ``max_per_label`` pairs per label.

    The output table also includes each response and error. A response other than yes or no is treated as no, and a
    failed call has a null prediction; both are counted in the run log. The run fails if unanswered calls exceed the
    ``policy`` limit. Sampled runs are written to ``product_match_trials`` so that downstream reports don't mistake
    them for the full dataset.
    """
    pairs = _read_enriched_pairs(spark, source, max_per_label)
    with Store(spark, output).run() as run:
        matches = run.replace(
            MATCHES if max_per_label is None else TRIALS,
            predict_matches(pairs, model, policy),
        )
        ambiguous_count = count_if(~first_word("reply").isin("yes", "no"))
        run.report(**policy.require_answers(matches, unclear_replies=ambiguous_count))
    return matches.select(*MATCH_COLUMNS)


def read_match_predictions(
    spark: SparkSession, source: str, output: str | None, model: ChatModel
) -> DataFrame:
    """Read the predictions that :func:`product_model_matches` published in ``output``, or compute them if absent."""
    return Store(spark, output).read_or_compute(
        MATCHES,
        lambda: require_answered(
            predict_matches(_read_enriched_pairs(spark, source), model)
        ),
    )


@job
def match_mismatches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: ChatModel = WordOverlapMatcher,
) -> DataFrame:
    """Return the pairs whose prediction differs from the label."""
    mismatches = read_match_predictions(spark, source, output, model).filter(
        col("prediction") != col("label")
    )
    return mismatches.select("left_product", "right_product", "prediction", "label")


@job
def match_quality_by_brand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: ChatModel = WordOverlapMatcher,
) -> DataFrame:
    """Compute the model's confusion matrix and accuracy for each brand in the left catalog."""
    prediction = col("prediction")
    label = col("label")
    return (
        read_match_predictions(spark, source, output, model)
        .groupBy("left_brand")
        .agg(
            count_if(prediction & label).alias("true_positives"),
            count_if(prediction & ~label).alias("false_positives"),
            count_if(~prediction & label).alias("false_negatives"),
            count_if(~prediction & ~label).alias("true_negatives"),
            avg((prediction == label).cast("int")).alias("accuracy"),
        )
    )


@job
def top_paired_brands(
    spark: SparkSession, source: str, output: str | None = None, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent left-catalog brands among scored pairs, or candidate pairs if not yet scored."""

    def read_candidate_pairs() -> DataFrame:
        return join_products(
            labeled(read_pairs(spark, source)),
            filter_priced(read_products(spark, source)),
            ["brand"],
        )

    counts = value_counts(
        Store(spark, output).read_or_compute(MATCHES, read_candidate_pairs),
        "left_brand",
        "pair_count",
    )
    return top_n_ranked(counts, n, [desc("pair_count"), asc_nulls_last("left_brand")])


def collect_replies(
    store: Store,
    pairs: DataFrame,
    model: ChatModel,
    policy: CallPolicy = CallPolicy(),
    pairs_per_run: int = 1_000_000,
    share: float = 1.0,
    retry_failed: bool = False,
) -> DataFrame:
    """Run inference on the uncached ``pairs`` and return all available results for ``pairs``, which must be distinct.

    The cache key is the pair plus a hash of the model name and prompt, so editing a listing or switching models
    causes a cache miss.

    Results are committed in batches of about ``pairs_per_run``, which limits the paid calls lost in a crash.
    ``share`` is the fraction of pending pairs to process, for staying within a budget. Failed calls are stored with
    their error. Unanswered calls are retried on the next run; rejected calls are retried only with ``retry_failed``.
    """
    schema = StructType.fromDDL(REPLY_SCHEMA)
    completed = store.read_or_empty(REPLIES, schema).filter(
        isnull("error") if retry_failed else ~col("unanswered")
    )
    prompt_hash = sha2(
        concat(lit(f"{model_name(model)}\n{MATCH_INSTRUCTIONS}\n"), _listings_json()),
        256,
    )
    pairs = scratch_table(pairs.withColumn("prompt", prompt_hash))
    pending = keyed_join(pairs, completed, REPLY_KEYS, "left_anti").filter(
        deterministic_uniform(PAIR_KEYS, seed=0) < share
    )
    pending, pending_count = scratch_table_with_count(pending)
    num_batches = math.ceil(pending_count / pairs_per_run)
    pending = pending.withColumn("part", hash_bucket(PAIR_KEYS, max(num_batches, 1)))
    if num_batches > 1:
        pending = scratch_table(rebalance_for_write(pending, "part"), "part")
    for batch_id in range(num_batches):
        predictions = predict_matches(
            spread(pending.filter(col("part") == batch_id)), model, policy
        )
        with store.run() as run:
            run.append(REPLIES, predictions.select(*schema.names))
    results = keyed_join(
        store.read_or_empty(REPLIES, schema),
        pairs.select(*REPLY_KEYS),
        REPLY_KEYS,
        "left_semi",
    )
    return latest_per_key(
        results, PAIR_KEYS, [col("unanswered"), asc_nulls_first("error")]
    )


@job
def product_match_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: ChatModel = ErraticMatcher,
    policy: CallPolicy = CallPolicy(),
    installments: Sequence[float] = (0.5, 1.0),
) -> DataFrame:
    """Predict matches from the titles of each distinct pair, reusing cached results to avoid duplicate paid calls.

    Each value in ``installments`` is the fraction of pending pairs to process in one pass. Each pass resumes from
    the results stored in ``output``, exactly like a restart after a crash.
    """
    titles = filter_priced(read_products(spark, source)).withColumnRenamed(
        "title", "product"
    )
    pairs = join_products(
        read_pairs(spark, source).select(*PAIR_KEYS).distinct(), titles, ["product"]
    )
    location = Store(spark, output).location
    for fraction in installments:
        responses = collect_replies(
            Store(spark, location), pairs, model, policy, share=fraction
        )
    return responses.select(
        *PAIR_KEYS,
        "reply",
        is_affirmative("reply").alias("prediction"),
        isnotnull("error").alias("failed"),
    )


def _listings_json() -> Column:
    listings = struct(col("left_product").alias("a"), col("right_product").alias("b"))
    return to_json(listings, {"ignoreNullFields": "false"})


def _read_enriched_pairs(
    spark: SparkSession, source: str, max_per_label: int | None = None
) -> DataFrame:
    products = serialize_products(
        spread(read_products(spark, source))
    ).withColumnRenamed("serialized_product", "product")
    pairs = spread(labeled(read_pairs(spark, source), max_per_label))
    return join_products(pairs, products, ["product", "brand"])
