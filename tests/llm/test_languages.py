"""Tests for language identification."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tarnworks.llm.jobs import document_languages
from tarnworks.llm.languages import (
    NGRAM_ORDERS,
    LanguageFilters,
    fit_language_filters,
    filter_known_languages,
)
from tarnworks.llm.texts import character_ngrams
from tarnworks.sources.inputs import scan
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_rows, table

# Eleven synthetic languages, so that each filter slot needs more than one byte.
SYLLABLES = {
    f"x{consonant}": " ".join(consonant + vowel for vowel in "aeiou")
    for consonant in "bdfgklmnprs"
}
LABELED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    footer = random_text(rng, 4, SYLLABLES["xb"])
    rows = [
        (n, f"{random_text(rng, 60, syllables)} {footer}", lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(6)
    ]
    rows += [rows[0], (None, None, "xb"), (1, "zu zu zu", None), (2, "12345", "digits")]
    return fit_language_filters(
        with_conflicting_columns(table(spark, rows, LABELED_SCHEMA))
    )


def run_language_identification(spark, filters, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", filters.identify("text").alias("found")
    )
    return [
        row[1:]
        for row in sorted(collect_rows(predictions_df.select("doc_id", "found.*")))
    ]


def test_identifies_each_language_despite_shared_footer(spark, filters):
    rng = random.Random(2)
    predictions = run_language_identification(
        spark,
        filters,
        [random_text(rng, 8, syllables).upper() for syllables in SYLLABLES.values()],
    )
    assert [language for language, _ in predictions] == list(SYLLABLES)
    assert min(score for _, score in predictions) > 0.7


def test_texts_without_letters_are_undetermined(spark, filters):
    assert (
        run_language_identification(
            spark, filters, [None, "", " \n", "12 + 30 = 42!", "\N{SNOWMAN}"]
        )
        == [("und", 0.0)] * 5
    )
    assert run_language_identification(spark, filters, []) == []


def test_unseen_script_gets_known_language_with_low_score(spark, filters):
    [(language, score)] = run_language_identification(
        spark, filters, ["совсем другой язык и другие буквы"]
    )
    assert language in SYLLABLES and score < 0.1


def test_prediction_uses_full_text(spark, filters):
    rng = random.Random(3)
    text = f"{random_text(rng, 200_000, SYLLABLES['xd'])} {random_text(rng, 400_000, SYLLABLES['xs'])}"
    assert run_language_identification(spark, filters, [text])[0][0] == "xs"


def test_prediction_corrects_for_false_positives_of_saturated_filter(spark):
    text = random_text(random.Random(4), 400)
    ((_, hashes),) = character_ngrams(pa.array(text.split()), NGRAM_ORDERS)
    matching_hashes = np.unique(hashes)[::2]
    noise_hashes = np.random.default_rng(0).integers(
        2**64, size=14_000, dtype=np.uint64
    )
    saturated_filters = LanguageFilters.holding(
        {"noise": noise_hashes, "own": matching_hashes}, slot_bits=14
    )
    [(language, score)] = run_language_identification(spark, saturated_filters, [text])
    assert language == "own" and score < saturated_filters.false_positive_rates[0]


def test_filter_drops_only_rows_without_known_language(spark, filters):
    docs_df = documents(
        spark,
        [
            (1, "baba bibo"),
            (1, "baba bibo"),
            (None, "dodu da"),
            (2, None),
            (3, "1 2"),
            (4, "язык"),
        ],
    )
    filtered_df = filter_known_languages(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert sorted(text for (text,) in collect_rows(filtered_df.select("text"))) == [
        "baba bibo",
        "baba bibo",
        "dodu da",
    ]


def test_empty_filters_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_filters = fit_language_filters(table(spark, [], LABELED_SCHEMA))
    assert run_language_identification(spark, empty_filters, ["words"]) == [
        ("und", 0.0)
    ]
    assert (
        filter_known_languages(
            documents(spark, ["words", "1", None]), empty_filters
        ).count()
        == 1
    )


def test_scores_match_exact_set_lookups_within_false_positive_tolerance(spark):
    def extract_ngrams(text):
        words = (
            f" {re.sub('[^a-z]+', ' ', word).strip()} " for word in text.lower().split()
        )
        return [
            w[start : start + n]
            for w in words
            if w.strip()
            for n in NGRAM_ORDERS
            for start in range(len(w) - n + 1)
        ]

    rng = random.Random(5)
    syllables_by_lang = {
        "one": "ka lo mi ne",
        "two": "ka lo su ta",
        "three": "ri po de su",
    }
    rows = [
        (0, random_text(rng, 200, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    freqs = {
        lang: Counter(
            {
                g: n / len(extract_ngrams(t))
                for g, n in Counter(extract_ngrams(t)).items()
            }
        )
        for _, t, lang in rows
    }
    profiles = {
        lang: {
            g
            for g in freqs[lang]
            if 4 * freqs[lang][g] >= max(lang_freqs[g] for lang_freqs in freqs.values())
        }
        for lang in freqs
    }
    texts = [
        f"{random_text(rng, 200, a).title()}, 12 {random_text(rng, 60, b)}"
        for a, b in product(syllables_by_lang.values(), repeat=2)
    ]
    for text, (language, score) in zip(
        texts,
        run_language_identification(
            spark, fit_language_filters(table(spark, rows, LABELED_SCHEMA)), texts
        ),
    ):
        hit_rates = {
            lang: np.mean([ngram in profile for ngram in extract_ngrams(text)])
            for lang, profile in profiles.items()
        }
        assert (language, score) == (
            max(hit_rates, key=hit_rates.get),
            pytest.approx(max(hit_rates.values()), abs=0.01),
        )


def test_breaks_ties_by_document_count_then_name(spark):
    rows = [(0, "same words", lang) for lang in ("a", "c", "c", "b", "b")]
    assert (
        run_language_identification(
            spark, fit_language_filters(table(spark, rows, LABELED_SCHEMA)), ["words"]
        )[0][0]
        == "b"
    )


def test_supports_600_languages(spark):
    scripts = {
        f"l{i}": "".join(chr(0x4E00 + 5 * i + offset) for offset in range(5))
        for i in range(600)
    }
    language_filters = fit_language_filters(
        table(
            spark, [(0, text, lang) for lang, text in scripts.items()], LABELED_SCHEMA
        )
    )
    assert [
        language
        for language, _ in run_language_identification(
            spark, language_filters, list(scripts.values())
        )
    ] == list(scripts)


def test_held_out_accuracy(spark, source):
    predictions_df = document_languages(spark, source)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.filter("held_out").join(
        scan(spark, source, "documents"), "doc_id"
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
