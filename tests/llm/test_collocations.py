from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarnworks.llm import definitions, jobs
from tarnworks.llm.collocations import (
    CollocationConfig,
    _with_weakest_split,
    collocations,
)
from tarnworks.llm.suffix_subtrees import Suffixes, plan_partition
from tarnworks.session import ship_package
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, table


def brute_force_collocations(
    rows: list[tuple], config: CollocationConfig
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", clause))
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(words, 1, config.max_words)
            )

    expected = []
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) >= 2 and count >= config.min_count
        }
        covered = {
            subphrase
            for phrase in candidates
            for subphrase in extract_ngrams(phrase, 2, len(phrase) - 1)
            if 100 * counts[phrase] >= config.covered_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates - covered:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, *split_counts = min(
                (2_000_000 * counts[phrase] // (left + right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -counts[phrase], b" ".join(phrase), *split_counts))
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, neg_count, phrase, *split_counts) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            expected.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *split_counts,
                    total_words,
                    -score,
                )
            )
    return expected


def extract_ngrams(words: tuple, min_n: int, max_n: int) -> list[tuple]:
    return [
        words[i : i + n]
        for n in range(min_n, max_n + 1)
        for i in range(len(words) - n + 1)
    ]


def corpus(spark, rows: list[tuple], partitions: int | None = None):
    return with_conflicting_columns(
        table(spark, rows, "text string, lang string", partitions)
    )


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(min_count=4),
        CollocationConfig(min_count=3, top=25, suffixes_per_task=700),
        CollocationConfig(6, 5, 50, suffixes_per_task=3000),
    ],
)
def test_collocations_match_brute_force_ngram_counts(spark, monkeypatch, mining):
    monkeypatch.setattr("tarnworks.llm.collocations.ROWS_PER_RANKING", 1)
    rng = random.Random(mining.top)
    phrases = [
        "New  York\tCity",
        "new york",
        "É É é",
        "a\0b \x1c 😀",
        "￮ z",
        "😀 z",
        "one two three four five six",
    ]
    separators = [*".,;:!?\n\v\f\r", *" " * 10]

    def generate_text() -> str:
        parts = (
            rng.choice(
                [random_text(rng, rng.randint(0, 6), "ka lo"), rng.choice(phrases)]
            )
            for _ in range(12)
        )
        return "".join(part + rng.choice(separators) for part in parts).strip()

    rows = [
        (generate_text(), rng.choice(["en", "two words", "", "und", None]))
        for _ in range(250)
    ]
    rows += [
        (None, "en"),
        ("", "de"),
        ("...", "de"),
        ("alone", "fr"),
        ("ha " * 20_000, "en"),
        *[("so so", "en")] * 9,
    ]
    expected = brute_force_collocations(rows, mining)
    assert len(expected) >= 100
    assert_same_rows(collocations(corpus(spark, rows, partitions=4), mining), expected)


def test_partitioning_extends_frequent_prefixes_to_keep_groups_within_budget(spark):
    rng = random.Random(0)
    texts_df = table(
        spark,
        [("en", f"of the {random_text(rng, 2)}") for _ in range(3000)],
        "corpus string, text string",
    )
    ship_package(spark)
    partition_plan = plan_partition(texts_df, depth=4, budget=500)
    groups, unassigned = partition_plan.route(
        Suffixes.of(texts_df.toArrow().combine_chunks().to_batches()[0], 4)
    )
    assert (len(partition_plan.levels), len(unassigned), len(groups)) == (3, 0, 12_000)
    assert (
        np.bincount(groups).max() <= 500 and partition_plan.groups <= 2 * 12_000 / 500
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 4 * 10**18 + 1
    left_count = 9 * 10**18
    right_count = 7 * 10**18 + 5
    rows = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    phrases_df = table(spark, rows, "lang string, phrase string, words int, count long")
    assert _with_weakest_split(
        phrases_df.filter("words = 2"), phrases_df
    ).first().score == 2_000_000 * phrase_count // (left_count + right_count)


@pytest.mark.parametrize("rows", [[], [(None, None), ("?", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    result_df = collocations(corpus(spark, rows))
    assert (result_df.columns, result_df.count()) == (
        ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
        0,
    )


def test_job_matches_reference_sql(spark, source):
    assert_matches_sql(
        jobs.frequent_phrases(spark, source), definitions.FREQUENT_PHRASES, source
    )
