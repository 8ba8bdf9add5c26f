"""Collocation mining: find frequent phrases whose parts rarely occur separately, ranked by Dice coefficient."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    split,
    struct,
)

from tarnworks.functions.numbers import hash_bucket, integer_divide
from tarnworks.llm.columns import as_text
from tarnworks.llm.suffix_subtrees import count_phrases
from tarnworks.operators.joins import keyed_join
from tarnworks.workspace import scratch_table_with_count

UNDETERMINED_LANGUAGE = "und"
MAX_SCORE = 1_000_000
ROWS_PER_RANKING = 1 << 16


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining parameters.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped if a longer
    candidate containing it occurs at least ``covered_percent`` percent as often. Up to ``top`` phrases are returned per
    language. ``suffixes_per_task`` sets the approximate task size and does not affect the results.
    """

    max_words: int = 4
    min_count: int = 30
    covered_percent: int = 80
    top: int = 2000
    suffixes_per_task: int = 1 << 21

    def __post_init__(self):
        if (
            self.max_words < 2
            or min(self.min_count, self.top, self.suffixes_per_task) < 1
        ):
            raise ValueError("A phrase needs two words, and counts must be positive")


def collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the top-scoring collocations for each language.

    Output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``a`` is the phrase
    count, including overlapping occurrences, and ``n`` is the language's total word count. For a split of the phrase
    into two parts, ``l`` and ``r`` are the counts of the left and right part. ``score`` is 2a / (l + r) in integer
    millionths at the lowest-scoring split, with ties broken by the earliest split. Phrases are ranked by score
    descending, then count descending, then byte order.

    Text is tokenized on spaces and tabs, and only ASCII letters are lowercased. Phrases never span ``.,;:!?`` or a line
    break. A null language is treated as ``und`` and null text as empty. Duplicate rows are counted separately.
    """
    language = coalesce(
        documents[language_column].cast("string"), lit(UNDETERMINED_LANGUAGE)
    )
    texts = documents.select(
        as_text(language).alias("corpus"), as_text(documents[text_column]).alias("text")
    )
    counts = count_phrases(
        texts, config.max_words, config.min_count, config.suffixes_per_task
    )
    phrases, phrase_count = scratch_table_with_count(
        counts.withColumnRenamed("corpus", "lang")
    )

    scored = _with_weakest_split(
        _drop_subsumed_phrases(phrases.filter("words >= 2"), config), phrases
    )
    word_totals = phrases.filter("words = 0").select("lang", col("count").alias("n"))
    top_phrases = keyed_join(
        _top_k_per_language(scored, phrase_count, config.top), word_totals, ["lang"]
    )
    return top_phrases.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop candidates that are subsumed by a longer candidate.

    Extending a phrase never increases its count, so only candidates that are one word longer need to be checked.
    """
    prefix_and_suffix = array(
        _subphrase(1, col("words") - 1), _subphrase(2, col("words") - 1)
    )
    subphrases = candidates.filter("words >= 3").select(
        "lang", explode(prefix_and_suffix).alias("phrase"), "count"
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = (
        _as_decimal("longer") * 100 >= _as_decimal("count") * config.covered_percent
    )
    return keyed_join(candidates, extension_counts, ["lang", "phrase"], "left").filter(
        isnull("longer") | ~is_subsumed
    )


def _with_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Score each candidate by the split with the lowest Dice coefficient.

    Subphrases are at least as frequent as the candidate itself, so ``phrases`` contains all of them.
    """
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    parts = {
        "l": _subphrase(1, col("cut")),
        "r": _subphrase(col("cut") + 1, col("words")),
    }
    for name, part in parts.items():
        part_counts = phrases.select(
            "lang", col("phrase").alias("part"), col("count").alias(name)
        )
        splits = keyed_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    score = integer_divide(
        _as_decimal("count") * (2 * MAX_SCORE), _as_decimal("l") + _as_decimal("r")
    )
    weakest_split = F.min(struct(score.alias("score"), "cut", "l", "r"))
    scored = splits.groupBy("lang", "phrase", col("count").alias("a")).agg(
        weakest_split.alias("weakest")
    )
    return scored.select("lang", "phrase", "a", "weakest.*")


def _top_k_per_language(scored: DataFrame, max_rows: int, k: int) -> DataFrame:
    """Select the top ``k`` per language in rounds over bounded hash buckets, so no task sorts an entire language."""
    while True:
        num_buckets = max(math.ceil(max_rows / max(ROWS_PER_RANKING, 4 * k)), 1)
        bucket_window = Window.partitionBy("lang", hash_bucket(["phrase"], num_buckets))
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= k)
        if num_buckets == 1:
            return scored
        max_rows = num_buckets * k


def _subphrase(start: Column | int, num_words: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), start, num_words), " ")


def _as_decimal(column: str) -> Column:
    return col(column).cast("decimal(20, 0)")
