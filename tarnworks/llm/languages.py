"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its typical character n-grams. The filters share their hash functions and are
stored side by side, one bit per language in every slot, so a few lookups and an AND give the bitmask of all
languages that contain an n-gram. A text is assigned the language with the most hits, after correcting for each
filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list

from tarnworks.llm.columns import as_text
from tarnworks.llm.texts import (
    HASH_MULTIPLIER,
    EncodedWords,
    bounded_slices,
    character_ngrams,
    map_texts,
)
from tarnworks.llm.training import count_labels, sample_per_label
from tarnworks.session import ship_package
from tarnworks.workspace import scratch_table

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (2, 3, 4)
NUM_HASH_FUNCTIONS = 3
SLOTS_PER_NGRAM = 8
MIN_SLOT_BITS = 12


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Language ``8 * p + b`` uses bit ``b`` of every slot in ``planes[p]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def holding(
        cls, ngrams: Mapping[str, np.ndarray], slot_bits: int | None = None
    ) -> LanguageFilters:
        """Build filters from each language's n-gram hashes. The default size keeps false positives under about 3%."""
        max_ngrams = max(map(len, ngrams.values()), default=0)
        slot_bits = slot_bits or max(
            MIN_SLOT_BITS, (SLOTS_PER_NGRAM * max_ngrams).bit_length()
        )
        planes = np.zeros(((len(ngrams) + 7) // 8, 1 << slot_bits), np.uint8)
        fill_ratios = np.zeros(len(ngrams))
        for index, hashes in enumerate(ngrams.values()):
            slots = np.unique(np.concatenate(_hash_to_slots(hashes, planes.shape[1])))
            planes[index // 8, slots] |= 1 << (index % 8)
            fill_ratios[index] = len(slots) / planes.shape[1]
        return cls(tuple(ngrams), planes, fill_ratios**NUM_HASH_FUNCTIONS)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``language`` and ``score``, the fraction of its n-grams in that language.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained.
        Ties are broken by most training documents, then by name. Text in an unseen script scores near 0.
        """
        return map_texts(text, self._identify, "language string, score double")

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = EncodedWords.of(texts)
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for word_indices, hashes in _hash_ngrams(words):
            ngram_counts += words.sum_ngrams(word_indices)
            for index, is_member in enumerate(self._memberships(hashes)):
                hits[index] += words.sum_ngrams(word_indices, is_member)

        best_score = np.full(len(texts), -np.inf)
        best_language = np.full(len(texts), len(self.languages))
        for index, false_positive_rate in enumerate(self.false_positive_rates):
            score = (
                hits[index] / np.maximum(ngram_counts, 1) - false_positive_rate
            ) / (1 - false_positive_rate)
            is_better = score > best_score
            best_score[is_better], best_language[is_better] = score[is_better], index

        has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_score[has_no_letters], best_language[has_no_letters] = 0, len(
            self.languages
        )
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(best_language)
        return pa.StructArray.from_arrays(
            [names, best_score.clip(0, 1)], ["language", "score"]
        )

    def _memberships(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per language, with a 1 for each n-gram that its filter contains."""
        slots = _hash_to_slots(hashes, self.planes.shape[1])
        for plane_index, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            for bit in range(min(8, len(self.languages) - 8 * plane_index)):
                yield (masks >> bit) & 1


def fit_language_filters(
    documents: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    max_per_language: int = 5_000,
    min_rate: float = 1e-5,
    min_share_of_best: float = 0.25,
) -> LanguageFilters:
    """Build filters from at most ``max_per_language`` distinct, untruncated texts per language.

    An n-gram is kept for a language if its relative frequency is at least ``min_rate``, which limits each filter to
    ``1 / min_rate`` entries. The frequency must also reach ``min_share_of_best`` of the n-gram's highest frequency in
    any language; otherwise quotes and boilerplate would put every language's n-grams into every filter. Rows with no
    language or no letters are ignored, and duplicate rows count once. Any number of languages is supported, at about
    one megabyte per eight languages.
    """
    ship_package(documents.sparkSession)
    labeled = documents.select(
        col(language_column).cast("string").alias("label"),
        as_text(text_column).alias("text"),
    )
    label_counts = count_labels(labeled)
    sample = sample_per_label(labeled, label_counts, max_per_language)
    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, ngram long, uses double"
    )
    ngram_counts = scratch_table(
        partial_counts.groupBy("label", "ngram").agg(F.sum("uses").alias("uses"))
    )

    # The broadcast and each n-gram's window partition are small: both have at most one row per language.
    totals = broadcast(ngram_counts.groupBy("label").agg(F.sum("uses").alias("total")))
    profiles = (
        ngram_counts.join(totals, "label")
        .withColumn("rate", col("uses") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("best", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(col("rate") >= min_share_of_best * col("best"))
        .groupBy("label")
        .agg(collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    ngrams = dict(zip(profiles["label"].to_pylist(), profiles["ngrams"].to_numpy()))
    return LanguageFilters.holding(
        {name: ngrams[name].view(np.uint64) for name in label_counts if name in ngrams}
    )


def filter_known_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    *,
    text_column: str = "text",
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows whose text is in one of the trained languages, with a score of at least ``min_score``.

    If no language was trained, there is nothing to compare against, so only texts without letters are dropped.
    """
    if not filters.languages:
        return documents.filter(documents[text_column].rlike(r"\p{L}"))
    predicted = filters.identify(documents[text_column])
    return documents.filter(
        (predicted["language"] != UNDETERMINED_LANGUAGE)
        & (predicted["score"] >= min_score)
    )


def _hash_ngrams(words: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return bounded chunks of word indices and hashes for the character n-grams of each word's lowercased letters."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
    )
    return character_ngrams(pc.utf8_trim(letters, " "), NGRAM_ORDERS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for row_slice in bounded_slices(texts):
                yield from _ngram_frequencies(
                    language, EncodedWords.of(texts[row_slice])
                )


def _ngram_frequencies(
    language: pa.Scalar, words: EncodedWords
) -> Iterator[pa.RecordBatch]:
    word_counts = np.bincount(words.codes)
    for word_indices, hashes in _hash_ngrams(words):
        ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
        counts = np.bincount(
            ngrams.indices.to_numpy(), word_counts[word_indices]
        ).astype(float)
        yield pa.record_batch(
            {
                "label": pa.repeat(language, len(counts)),
                "ngram": ngrams.dictionary,
                "uses": counts,
            }
        )


def _hash_to_slots(hashes: np.ndarray, slot_count: int) -> list[np.ndarray]:
    """Return the slot indices for each hash function, using double hashing. ``slot_count`` must be a power of two."""
    stride = ((hashes * HASH_MULTIPLIER) >> 32) | 1
    return [
        ((hashes + i * stride) & (slot_count - 1)).view(np.int64)
        for i in range(NUM_HASH_FUNCTIONS)
    ]
