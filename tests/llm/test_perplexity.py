"""Tests for the Pitman-Yor language model."""

import itertools
import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnworks.llm.definitions import WORD_COUNT_SCORES
from tarnworks.llm.jobs import document_likelihoods
from tarnworks.llm.packets import Packet
from tarnworks.llm.perplexity import Prior, fit_language_model, score_texts
from tarnworks.llm.perplexity.crowds import table_count_log_probs
from tarnworks.llm.perplexity.fitting import _serve_factor_requests
from tarnworks.llm.perplexity.grid import PacketKind
from tarnworks.llm.perplexity.seating import Cell, ParentRestaurant, sample_table_counts
from tarnworks.workspace import scratch_table
from tests.llm.support import documents
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def table_log_chances(customers, rate, discount):
    """Return the log-probability of each table count, using the Chinese restaurant recurrence over customers."""
    log_weights = np.zeros(1)
    for n_seated in range(1, customers):
        log_join_weights = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_join_weights, -np.inf),
            np.insert(log_weights + math.log(discount * rate), 0, -np.inf),
        )
    return log_weights - np.logaddexp.reduce(log_weights)


def exact_predictions(texts, discount, strength):
    """Return the posterior mean of P(word | context) by enumerating all table counts at both levels."""
    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in itertools.pairwise(["", *text.split(), ""])
    )
    vocab = sorted({word for _, word in bigram_counts})

    @cache
    def stirling(c, t):
        if c == 0 or t == 0:
            return float(c == t)
        return stirling(c - 1, t - 1) + (c - 1 - discount * t) * stirling(c - 1, t)

    def compute_seating_weight(customers, tables):
        numerator = math.prod(
            strength + discount * i for i in range(sum(tables.values()))
        )
        denominator = math.prod(strength + i for i in range(sum(customers.values())))
        return (
            numerator
            / denominator
            * math.prod(stirling(customers[word], tables[word]) for word in customers)
        )

    def predict(customers, tables, word, base_prob):
        discounted_count = customers.get(word, 0) - discount * tables.get(word, 0)
        return (
            discounted_count + (strength + discount * sum(tables.values())) * base_prob
        ) / (strength + sum(customers.values()))

    total_weight, weighted_sums, uniform_prob = 0.0, Counter(), 1 / (len(vocab) + 1)
    for table_counts in itertools.product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        bigram_tables = dict(zip(bigram_counts, table_counts))
        restaurants = {
            u: [
                {w: n for (v, w), n in counts.items() if v == u}
                for counts in (bigram_counts, bigram_tables)
            ]
            for u in vocab
        }
        parent_customers = {
            word: sum(n for (_, w), n in bigram_tables.items() if w == word)
            for word in vocab
        }
        child_weight = math.prod(
            compute_seating_weight(*restaurant) for restaurant in restaurants.values()
        )
        for parent_tables in itertools.product(
            *(range(1, count + 1) for count in parent_customers.values())
        ):
            parent = parent_customers, dict(zip(parent_customers, parent_tables))
            joint_weight = (
                child_weight
                * compute_seating_weight(*parent)
                * uniform_prob ** sum(parent_tables)
            )
            total_weight += joint_weight
            for context, next_word in itertools.product(vocab, vocab):
                weighted_sums[context, next_word] += joint_weight * predict(
                    *restaurants[context],
                    next_word,
                    predict(*parent, next_word, uniform_prob),
                )
    return {bigram: value / total_weight for bigram, value in weighted_sums.items()}


@pytest.mark.parametrize("rate", [0.01, 3, 60, 5000])
@pytest.mark.parametrize("customers", [1, 2, 9, 256, 257, 700, 4000])
def test_sampled_table_counts_follow_conditional_distribution(customers, rate):
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, float(rate)),
        0.8,
        np.random.default_rng(0),
    )
    empirical_probs = np.bincount(samples, minlength=customers + 1)[1:] / len(samples)
    assert (
        np.abs(
            np.cumsum(empirical_probs - np.exp(table_log_chances(customers, rate, 0.8)))
        ).max()
        < 0.015
    )


@pytest.mark.parametrize("discount", [0.02, 0.3, 0.5, 0.8, 0.98])
@pytest.mark.parametrize("customers", [257, 3000])
def test_integrated_table_count_log_probs_match_recurrence(customers, discount):
    expected = table_log_chances(customers, 40.0, discount)
    log_weights, slopes = table_count_log_probs(
        np.array(customers), np.arange(1.0, customers + 1), np.array(40.0), discount
    )
    assert log_weights - np.logaddexp.reduce(log_weights) == pytest.approx(
        expected, abs=1e-8, rel=0
    )
    assert slopes[:-1] == pytest.approx(np.diff(expected), abs=1e-8, rel=0)


@pytest.mark.parametrize("rate", [50.0, 1e5, 1e9])
def test_sampled_table_counts_match_closed_form_for_ten_billion_customers(rate):
    """At a discount of 0.5, ``t + 1`` tables are ``2 rate (c - t) / (t (2c - t - 1))`` times as likely as ``t``."""
    customers = 10**10
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, rate), 0.5, np.random.default_rng(0)
    )
    margin = int(8 * samples.std())
    tables = np.arange(
        max(samples.min() - margin, 1), samples.max() + margin, dtype=float
    )
    log_weights = np.append(
        0,
        np.cumsum(
            np.log(
                2
                * rate
                * (customers - tables)
                / (tables * (2 * customers - tables - 1))
            )
        ),
    )
    empirical_probs = np.bincount(
        samples - int(tables[0]), minlength=len(log_weights)
    ) / len(samples)
    assert (
        np.abs(
            np.cumsum(
                empirical_probs - np.exp(log_weights - np.logaddexp.reduce(log_weights))
            )
        ).max()
        < 0.015
    )


def test_sweep_sends_only_requested_factors_and_scoring_reproduces_its_samples():
    word_ids = np.arange(5000)
    prior = Prior()
    parent = ParentRestaurant(1, 1, 0.1, 5000.0, 1)
    id_deltas = np.diff(word_ids, prepend=0)
    contexts = np.array([3, 3, 4000])
    next_words = np.array([7, 4999, 7])
    totals = [
        Packet.of(0, PacketKind.CONTEXT_TOTALS, id_deltas, word_ids),
        Packet.of(0, PacketKind.DISH_TOTALS, id_deltas, word_ids + 2, word_ids),
    ]
    bigram_packet = Packet.of(
        0,
        PacketKind.REPEATED_PAIRS,
        np.diff(contexts * 5001 + next_words, prepend=0),
        np.array([50, 200, 900]),
    )
    requests = [
        Packet.of(0, PacketKind.CONTEXT_NEEDS, np.array([3, 3997])),
        Packet.of(0, PacketKind.DISH_NEEDS, np.array([7, 4992])),
    ]
    factors = list(_serve_factor_requests(prior, 0, parent, 0, iter(totals + requests)))
    assert [len(packet.arrays()[0]) for packet in factors] == [2, 2]
    resampled = Cell(0, 1, prior, [*factors, bigram_packet]).reseat_as_told(0)
    assert (
        np.array_equal(
            resampled, Cell(0, 1, prior, [*totals, bigram_packet]).reseat(0, parent)
        )
        and resampled[2].max() > 1
    )


def test_packets_round_trip_full_int64_range():
    arrays = [
        np.array([], np.int64),
        np.array([0, 255, 256]),
        np.array([-(2**63), -1, 2**63 - 1]),
    ]
    assert [array.tolist() for array in Packet.of(0, 0, *arrays).arrays()] == [
        array.tolist() for array in arrays
    ]


def test_averaged_predictions_approximate_exact_posterior(spark):
    train_texts = ["a a a b", "a b a", "a a b"]
    eval_texts = ["", "a", "b", "a b", "b b", "a a"]
    model = fit_language_model(
        documents(spark, train_texts), Prior(0.5, 4.0), burn_in=1, samples=12
    )
    exact_probs = exact_predictions(train_texts, 0.5, 4.0)
    expected = [
        sum(
            math.log10(exact_probs[bigram])
            for bigram in itertools.pairwise(["", *text.split(), ""])
        )
        for text in eval_texts
    ]
    actual = sorted(
        collect_rows(
            score_texts(documents(spark, eval_texts), model).select("doc_id", "score")
        )
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=0.08)


@pytest.fixture(scope="module")
def chain_texts():
    """Generate texts from a Markov chain in which each word is usually followed by the next word in a cycle."""
    rng = random.Random(1)
    walks = (
        itertools.accumulate(
            rng.choices([1, 1, 1, 1, 3], k=40), initial=rng.randrange(9)
        )
        for _ in range(200)
    )
    return [" ".join(f"w{step % 9}" for step in walk) for walk in walks]


@pytest.fixture(scope="module")
def model(spark, chain_texts):
    return fit_language_model(
        documents(spark, chain_texts), burn_in=1, samples=2, tokens_per_cell=300
    )


def test_scores_are_additive_over_bigrams_and_probabilities_sum_below_one(spark, model):
    words = [f"w{i}" for i in range(9)] + ["unseen"]
    eval_texts = [
        text
        for word in words
        for text in (word, f"{word} {word}", f"{word} {word} {word}")
    ]
    scores = dict(
        collect_rows(
            score_texts(documents(spark, ["", *eval_texts]), model).select(
                "doc_id", "score"
            )
        )
    )
    for doc_id in range(1, len(eval_texts), 3):
        assert scores[doc_id + 2] - scores[doc_id + 1] == pytest.approx(
            scores[doc_id + 1] - scores[doc_id], abs=1e-8
        )
    assert sum(10**score for score in scores.values()) < 1


def test_scoring_depends_on_word_order_and_handles_edge_cases(spark, model):
    ordered_text = "w0 w1 W2\tw3\nw4"
    reversed_text = "w4 w3 w2 w1 w0"
    rows = [
        (1, ordered_text),
        (1, ordered_text),
        (1, reversed_text),
        (None, ordered_text),
        (2, None),
        (3, " "),
        (4, "w0 new"),
    ]
    scored_df = score_texts(documents(spark, rows, partitions=3), model)
    expected_counts = [(1, 6, 6)] * 3 + [(None, 6, 6), (2, 1, 1), (3, 1, 1), (4, 3, 2)]
    assert_same_rows(scored_df.select("doc_id", "n_tokens", "n_known"), expected_counts)
    *ordered_rows, reversed_row = sorted(
        collect_rows(
            scored_df.filter("n_tokens = 6").select("perplexity", "base_score")
        )
    )
    assert len(set(ordered_rows)) == 1 and ordered_rows[0][0] * 5 < reversed_row[0]
    assert ordered_rows[0][1] == pytest.approx(reversed_row[1])
    assert score_texts(documents(spark, []), model).isEmpty()


def test_scores_are_independent_of_partitioning_and_packet_routing(
    spark, model, chain_texts, monkeypatch
):
    baseline_df = scratch_table(score_texts(documents(spark, chain_texts[:5]), model))
    monkeypatch.setattr("tarnworks.llm.packets.MAX_PLACES_PER_HOP", 4)
    repartitioned_df = documents(spark, chain_texts[::-1], partitions=5)
    refitted_model = fit_language_model(
        repartitioned_df, burn_in=1, samples=2, tokens_per_cell=300
    )
    skewed_texts = [*chain_texts[:5], *["w0 w1 " * 100] * 150]
    rescored_df = score_texts(documents(spark, skewed_texts), refitted_model).filter(
        "doc_id < 5"
    )
    assert_same_rows(baseline_df, rescored_df)


def test_model_fitted_on_empty_corpus_scores_very_long_text(spark):
    empty_model = fit_language_model(documents(spark, []), burn_in=0, samples=1)
    scored_df = score_texts(documents(spark, ["word " * 3_000_000]), empty_model)
    assert collect_rows(scored_df) == [(0, 3_000_001, 0, 0.0, 0.0, 1.0)]


def test_job_matches_reference_sql_and_outperforms_unigram_baseline_on_held_out_texts(
    spark, source
):
    scored_df = scratch_table(document_likelihoods(spark, source))
    assert_matches_sql(scored_df.drop("score", "perplexity"), WORD_COUNT_SCORES, source)
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
