"""Tests for set similarity and connected components against brute force, and for model calls in the matching jobs."""

import json
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from tarnworks.models.offline import ErraticMatcher, WordOverlapMatcher
from tarnworks.operators.components import connected_components
from tarnworks.operators.inference import ModelOutageError
from tarnworks.operators.set_similarity import jaccard_join
from tarnworks.plans.products import matching
from tarnworks.plans.products.catalogs import (
    balanced_pair_sample,
    load_product_csvs,
    read_products,
)
from tarnworks.plans.products.classifier import (
    MODEL_TABLE,
    with_similarity_features,
    product_match_classifier,
    score_pairs,
)
from tarnworks.plans.products.linking import cluster_products, resolved_catalog
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Run, Store
from tests.fakes import (
    read_recorded_calls,
    with_call_recording,
    with_outage,
    write_folder,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    table,
    write_tables,
)


def make_word_sets(seed):
    """Generate word sets of every size class by perturbing a few base sets, so many pairs lie near any threshold."""
    base_rng = random.Random(0)
    rng = random.Random(seed)
    word_sets = [[], None]
    for size in (1, 1, 2, 3, 4, 5, 8, 10, 13, 15, 18, 24, 36, 41, 45, 70):
        base_words = base_rng.sample(range(2 * size + 3), size)
        for _ in range(12):
            sampled_words = rng.sample(base_words, rng.randint((size + 1) // 2, size))
            noise_words = rng.sample(range(150), rng.randint(0, size // 4 + 1))
            word_sets.append(
                sorted({f"w{word}" for word in sampled_words + noise_words})
            )
            word_sets.append(sorted([*word_sets[-1], f"only on side {seed}"]))
    return list(enumerate(word_sets))


@pytest.mark.parametrize(
    "threshold, broadcast_limit",
    [("0.6", "10m"), ("0.6", "-1"), ("0.15", "10m"), ("0.8", "10m"), ("1", "10m")],
)
def test_jaccard_join_matches_brute_force(spark, threshold, broadcast_limit):
    left, right = make_word_sets(1), make_word_sets(2)
    scores = {
        (i, j): Fraction(len({*a} & {*b}), len({*a, *b}))
        for i, a in left
        if a
        for j, b in right
        if b
    }
    expected = [
        (*pair, float(score))
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    ]
    assert Fraction(threshold) in scores.values()
    input_dfs = (
        table(spark, rows, "id bigint, words array<string>") for rows in (left, right)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(jaccard_join(*input_dfs, float(threshold)), expected)


def test_salting_skewed_signatures_preserves_join_results(spark):
    input_dfs = [
        table(spark, make_word_sets(seed), "id bigint, words array<string>")
        for seed in (1, 2)
    ]
    assert_same_rows(
        jaccard_join(*input_dfs, 0.3, pairs_per_task=200), jaccard_join(*input_dfs, 0.3)
    )


@pytest.mark.parametrize("links_per_merge", [1, 50])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, links_per_merge
):
    rng = random.Random(5)
    nodes = rng.sample(range(-10_000, 10_000), 520)
    chain = nodes[:200]
    star = nodes[200:500]
    cycle = nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            table(spark, edges + edges[:9], "a bigint, b bigint"), links_per_merge
        )
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


def test_clustering_avoids_id_collisions_between_catalogs(spark):
    max_id, min_id = 2**63 - 1, -(2**63)
    listings = [
        ("left", max_id),
        ("left", 1),
        ("left", min_id),
        ("right", min_id),
        ("right", 1),
        ("right", max_id),
    ]
    matches = [(max_id, min_id), (max_id, min_id), (max_id, 1), (1, 404), (min_id, 404)]
    clusters = cluster_products(
        table(spark, listings, "side string, id bigint"),
        table(spark, matches, "left_id bigint, right_id bigint"),
    )
    clustered = [
        (*listing, "left", max_id, 3)
        for listing in (("left", max_id), ("right", min_id), ("right", 1))
    ]
    singletons = [
        (*listing, *listing, 1)
        for listing in (("left", 1), ("left", min_id), ("right", max_id))
    ]
    assert_same_rows(clusters, clustered + singletons)


def test_pair_sample_is_balanced_subset_of_input(spark, any_source):
    sample = collect_rows(balanced_pair_sample(spark, any_source))
    assert Counter(row[2] for row in sample) == {True: 100, False: 100}
    assert not Counter(sample) - Counter(
        collect_rows(scan(spark, any_source, "matching_products"))
    )


def test_capped_run_calls_model_once_per_pair_and_reports_unclear_replies(
    spark, source, tmp_path, output
):
    model = with_call_recording(
        lambda: lambda prompt: "Hard to say.", tmp_path / "calls"
    )
    matches = matching.product_model_matches(
        spark, source, output, model, max_per_label=5
    ).collect()
    prompts = [
        json.loads(content)
        for ((_, content, _),) in read_recorded_calls(tmp_path / "calls")
    ]
    assert 0 < len(matches) <= 10 and not any(match.prediction for match in matches)
    assert Counter((p["a"], p["b"]) for p in prompts) == Counter(
        (m.left_product, m.right_product) for m in matches
    )
    assert Store(spark, output).resolve().metrics == {
        "unclear_replies": len(matches),
        "failed_calls": 0,
    }


def test_reports_ignore_capped_run_output(spark, small_source, output):
    matching.product_model_matches(spark, small_source, output, max_per_label=2)
    expected = matching.match_quality_by_brand(spark, small_source)
    assert_same_rows(
        matching.match_quality_by_brand(spark, small_source, output), expected
    )


def test_outage_preserves_published_predictions(spark, small_source, output):
    predictions = matching.product_model_matches(spark, small_source, output)
    with pytest.raises(ModelOutageError, match="no route"):
        matching.product_model_matches(
            spark, small_source, output, with_outage(WordOverlapMatcher)
        )
    assert_same_rows(
        Store(spark, output).read(matching.MATCHES).select(predictions.columns),
        predictions,
    )
    with pytest.raises(Exception, match="went unanswered"):
        matching.match_mismatches(
            spark, small_source, model=with_outage(WordOverlapMatcher)
        ).collect()


def test_resume_does_not_repeat_model_calls(spark, small_source, tmp_path, output):
    model = with_call_recording(ErraticMatcher, tmp_path / "calls")
    partial_count = matching.product_match_resume(
        spark, small_source, output, model, installments=[0.5]
    ).count()
    assert len(read_recorded_calls(tmp_path / "calls")) == partial_count
    total_count = matching.product_match_resume(
        spark, small_source, output, model
    ).count()
    assert (
        len(read_recorded_calls(tmp_path / "calls")) == total_count
        and 0.3 < partial_count / total_count < 0.7
    )


def test_crash_loses_at_most_one_batch_and_failed_calls_can_be_retried(
    spark, tmp_path, output, monkeypatch
):
    text_col = col("id").cast("string")
    pairs = spark.range(40).withColumns(
        {"left_id": col("id"), "right_id": lit(0).cast("bigint")}
    )
    pairs = pairs.withColumns(
        {"left_product": text_col, "right_product": when(col("id") > 2, text_col)}
    )
    store = Store(spark, output)
    model = with_call_recording(ErraticMatcher, tmp_path / "calls")
    publish = Run.publish

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Run,
            "publish",
            lambda run: publish(run) if store.log.summary().version < 2 else 1 / 0,
        )
        matching.collect_replies(store, pairs, model, pairs_per_run=10)
    wasted_calls = (
        len(read_recorded_calls(tmp_path / "calls"))
        - store.read(matching.REPLIES).count()
    )
    replies = matching.collect_replies(store, pairs, model, pairs_per_run=10)
    assert (
        0 < wasted_calls < 20
        and len(read_recorded_calls(tmp_path / "calls")) == 40 + wasted_calls
    )
    assert Counter(row.error for row in replies.collect()) == {
        None: 37,
        "Rejected: A product has no text": 3,
    }

    def recovered_model():
        return lambda prompt: "no"

    recovered_model.model_name = model.model_name
    retried = matching.collect_replies(store, pairs, recovered_model, retry_failed=True)
    assert Counter(row.reply for row in retried.collect()) == {
        "Yes, they are.": 37,
        "no": 3,
    }


def test_resume_after_outage_retries_every_pair(spark, small_source, tmp_path, output):
    outage_df = matching.product_match_resume(
        spark, small_source, output, with_outage(ErraticMatcher), installments=[1.0]
    )
    assert {row.failed for row in outage_df.collect()} == {True}
    model = with_call_recording(ErraticMatcher, tmp_path / "calls")
    resumed_df = matching.product_match_resume(spark, small_source, output, model)
    assert_same_rows(
        resumed_df,
        matching.product_match_resume(spark, small_source, installments=[1.0]),
    )
    assert len(read_recorded_calls(tmp_path / "calls")) == outage_df.count()


def test_entity_resolution_rerun_makes_no_model_calls(
    spark, small_source, tmp_path, output
):
    first_result = resolved_catalog(spark, small_source, output)
    model = with_call_recording(WordOverlapMatcher, tmp_path / "calls")
    assert_same_rows(resolved_catalog(spark, small_source, output, model), first_result)
    assert read_recorded_calls(tmp_path / "calls") == []


def test_reused_output_folder_does_not_return_stale_results(spark, tmp_path, output):
    def write_catalogs(name, right_brand):
        rows = [
            (1, "left", "red steel pan", "acme"),
            (1, "right", "red steel pan", right_brand),
        ]
        rows += [
            (2, "left", "blue mug large", "acme"),
            (2, "right", "blue mug large xl", "acme"),
        ]
        products = table(
            spark, rows, "id bigint, side string, title string, brand string"
        )
        pairs = table(
            spark, [(1, 2, None)], "ltable_id bigint, rtable_id bigint, label int"
        )
        products = products.withColumns({"category": lit("home"), "price": lit(5.0)})
        return write_tables(
            tmp_path / name, catalog_products=products, matching_products=pairs
        )

    def get_clustered_ids(source, **options):
        return {
            row.id
            for row in resolved_catalog(spark, source, output, **options).collect()
            if row.cluster_size > 1
        }

    original = write_catalogs("original", "acme")
    edited = write_catalogs("edited", "a b c d e f g h i j k")
    with pytest.raises(ModelOutageError):
        get_clustered_ids(original, model=with_outage(WordOverlapMatcher))
    assert get_clustered_ids(original) == {1, 2}
    assert get_clustered_ids(original, threshold=0.95) == {1}
    assert get_clustered_ids(
        edited, model=with_call_recording(WordOverlapMatcher, tmp_path / "calls")
    ) == {2}
    assert len(read_recorded_calls(tmp_path / "calls")) == 1
    assert collect_rows(matching.product_match_resume(spark, original, output)) == [
        (1, 2, "no", False, False)
    ]


def test_classifier_is_accurate_on_held_out_pairs(spark, source, output):
    result = product_match_classifier(spark, source, output)
    labels_sql = """
        SELECT ltable_id, rtable_id, max(label) = 1 FROM matching_products
        WHERE ltable_id IN (SELECT id FROM catalog_products WHERE side = 'left')
          AND rtable_id IN (SELECT id FROM catalog_products WHERE side = 'right')
        GROUP BY 1, 2
    """
    assert_same_rows(
        result.select("left_id", "right_id", "label"), run_sql(labels_sql, source)
    )
    labeled = [row for row in result.collect() if row.label is not None]
    confusion_matrix = Counter(
        (row.prediction, row.label) for row in labeled if row.held_out
    )
    assert (
        confusion_matrix.total()
        == result.filter("held_out").count()
        == pytest.approx(len(labeled) / 5, rel=0.2)
    )
    tp = confusion_matrix[True, True]
    precision = tp / (tp + confusion_matrix[True, False])
    recall = tp / (tp + confusion_matrix[False, True])
    assert 2 * precision * recall / (precision + recall) > 0.9

    store = Store(spark, output)
    assert store.resolve().metrics == pytest.approx(
        {"precision": precision, "recall": recall}
    )
    features_df = with_similarity_features(
        result.drop("score", "prediction"), read_products(spark, source)
    )
    assert_same_rows(
        score_pairs(features_df, store.read(MODEL_TABLE)).select(result.columns), result
    )


@pytest.mark.parametrize("label, score", [(1, 1.0), (0, 0.0), (None, 0.0)])
def test_classifier_handles_single_class_or_unlabeled_input(
    spark, tmp_path, label, score
):
    schema = "id bigint, side string, title string, category string, price double, brand string"
    products = table(
        spark,
        [{"id": i, "side": side} for i in range(9) for side in ("left", "right")],
        schema,
    )
    pairs = table(
        spark,
        [(i, i, label) for i in range(9)],
        "ltable_id bigint, rtable_id bigint, label int",
    )
    scored = product_match_classifier(
        spark,
        write_tables(tmp_path, catalog_products=products, matching_products=pairs),
    )
    assert [row.score for row in scored.collect()] == [score] * 9


def test_catalogs_load_from_csv(spark, tmp_path, output):
    header = b"ID,Title,Category,Price,Brand\n"
    files = {
        "left_products/a.csv": header + b'1,"12"" pan,\nred",kitchen,9.5,\n',
        "right_products/a.csv": header + b"1,007,,,3\n",
        "matching_products/a.csv": b"LTable Id,RTable Id,Label\n1,1,0\n",
    }
    loaded = load_product_csvs(
        spark, write_folder(tmp_path / "csv", files), output, "loaded_catalogs"
    )
    assert_same_rows(
        loaded,
        [
            ("left", 1, '12" pan,\nred', "kitchen", 9.5, ""),
            ("right", 1, "007", "", None, "3"),
        ],
    )
    assert spark.table("loaded_catalogs.matching_products").columns == [
        "ltable_id",
        "rtable_id",
        "label",
    ]
