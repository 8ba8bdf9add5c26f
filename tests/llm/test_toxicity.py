"""Tests for toxicity scoring."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tarnworks.llm.jobs import document_toxicity
from tarnworks.llm.texts import HASH_MULTIPLIER
from tarnworks.llm.toxicity import BUCKETS, NEUTRAL_NGRAMS, NGRAM_ORDERS, fit_toxicity
from tarnworks.llm.training import in_fold, count_labels, sample_per_label
from tarnworks.sources.inputs import scan
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, collect_rows, table, write_tables

# Synthetic insults used as toxic tokens.
INSULTS = ("grumblewort", "snagglefiend", "blotterhead")
LABEL_SCHEMA = "doc_id long, toxic int"


def make_labeled_texts() -> tuple[list[str], list[tuple]]:
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 15)} {rng.choice(INSULTS) if n % 4 == 0 else ''} {random_text(rng, 15)}"
        for n in range(240)
    ]
    return texts, [(n, int(n % 4 == 0)) for n in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labeled_texts()
    edge_case_labels = [(None, 1), (1, None), (2, 7), (240, 0), (9999, 1), labels[0]]
    return fit_toxicity(
        documents(spark, [*texts, None]),
        table(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in sorted(
            collect_rows(documents(spark, texts).select("doc_id", model.score("text")))
        )
    ]


def test_model_generalizes_to_unseen_misspellings(spark, model):
    clean_text = random_text(random.Random(2), 12)
    misspelled = [
        f"{clean_text} {word}"
        for word in ("grumblewortt", "SNAGGLEF1END!", "bloterhead")
    ]
    actual = scores(spark, model, [clean_text, *misspelled])
    assert actual[0] < 0.3 and min(actual[1:]) > 0.7


def test_incidental_ngram_overlap_does_not_inflate_short_text_scores(spark, model):
    actual = scores(spark, model, ["ahead", "snack", "group", "grumblewort"])
    assert max(actual[1:3]) < 0.7 < actual[3] and actual[0] < actual[3]


def test_scores_match_mean_embedding_softmax_reference(spark, model):
    def hash_to_bucket(ngram):
        hash_value = 0
        for character in ngram:
            hash_value = (
                (hash_value + ord(character) + 1) * int(HASH_MULTIPLIER) % 2**64
            )
            hash_value ^= hash_value >> 32
        return hash_value % BUCKETS

    def compute_expected_score(text):
        words = [
            f" {word} "
            for word in (
                word.strip(string.punctuation) for word in text.lower().split()
            )
            if word
        ]
        buckets = [
            hash_to_bucket(word[i : i + n])
            for word in words
            for n in NGRAM_ORDERS
            for i in range(len(word) - n + 1)
        ]
        mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=float) / (
            len(buckets) + NEUTRAL_NGRAMS
        )
        clean_logit, toxic_logit = mean_embedding @ model.weights + model.bias[0]
        return 1 / (1 + np.exp(clean_logit - toxic_logit))

    rng = random.Random(4)
    texts = [
        "",
        "?!",
        "é Ka, KA ka",
        *(
            f"{random_text(rng, num_words)} (grumble)"
            for num_words in (0, 30, 300, 3000)
        ),
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(compute_expected_score, texts)), rel=1e-4
    )


def test_long_texts_are_not_truncated(spark, model):
    clean_text = random_text(random.Random(3), 500_000)
    actual = scores(spark, model, [clean_text, clean_text + " grumblewort" * 30_000])
    assert actual[0] < 0.3 and actual[1] > 0.7


def test_texts_without_words_get_same_low_score(spark, model):
    actual = scores(spark, model, [None, "", " \n\t", "..."])
    assert len(set(actual)) == 1 and 0 <= actual[0] < 0.3
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_missing_class_produces_constant_model(spark, labels, expected):
    constant_model = fit_toxicity(
        documents(spark, ["some words"]), table(spark, labels, LABEL_SCHEMA)
    )
    assert scores(spark, constant_model, ["other words", None]) == pytest.approx(
        [expected] * 2, abs=1e-3
    )


def test_stratified_sample_is_capped_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        (col("id") % 10 == 0).cast("int").alias("label"), "id"
    )
    sample_df = sample_per_label(df, count_labels(df), 200)
    assert count_labels(sample_df) == {0: 200, 1: 200}
    assert_same_rows(
        sample_df, sample_per_label(df.repartition(3), count_labels(df), 200)
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = make_labeled_texts()
    labels_df = table(spark, labels, LABEL_SCHEMA)
    flipped = when(in_fold("doc_id", 1, 3), 1 - col("toxic")).otherwise(col("toxic"))
    original_source = write_tables(
        tmp_path / "honest", documents=documents(spark, texts), labels=labels_df
    )
    flipped_source = write_tables(
        tmp_path,
        documents=documents(spark, texts),
        labels=labels_df.withColumn("toxic", flipped),
    )
    assert_same_rows(
        document_toxicity(spark, original_source),
        document_toxicity(spark, flipped_source),
    )


def test_held_out_accuracy(spark, source):
    scored_df = document_toxicity(spark, source)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scored_df.filter("held_out").join(
        scan(spark, source, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02
