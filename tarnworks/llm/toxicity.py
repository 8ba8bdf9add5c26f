"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Every character n-gram of a word has an embedding. A text is represented by the mean of its n-gram embeddings, and a
linear softmax layer maps that mean to class probabilities. The embeddings and the softmax layer are trained jointly.
A misspelling not seen in training still shares n-grams, and therefore embeddings, with the original word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tarnworks.llm.columns import as_text
from tarnworks.llm.texts import (
    EncodedWords,
    bounded_slices,
    character_ngrams,
    map_texts,
)
from tarnworks.llm.training import count_labels, sample_per_label

CLEAN, TOXIC = CLASSES = (0, 1)
NGRAM_ORDERS = (3, 4, 5, 6)
BUCKETS = 1 << 20
EMBEDDING_DIM = 8
# Every mean is padded with this many zero vectors, equivalent to about twenty words. Otherwise a single hash
# collision between a benign n-gram and a toxic one would dominate the score of a very short text.
NEUTRAL_NGRAMS = 300

BATCH_SIZE = 32
EMBEDDING_LEARNING_RATE = 30.0
SOFTMAX_LEARNING_RATE = 0.3
# Additive smoothing: the pseudocount added to both classes when computing an n-gram's log-count ratio.
SMOOTHING_COUNT = 10
SATURATION_LOG_RATIO = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has one row per n-gram hash bucket; ``weights`` and ``bias`` have one column per class."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Identical texts get identical scores.

        Null, empty and wordless texts are scored by the bias alone, which gives a low score after training on
        clean texts.
        """
        # Averaging and the linear layer commute, so tasks only need the two logits per bucket: 8 MB in total.
        return map_texts(
            text,
            partial(_predict_toxicity, self.embeddings @ self.weights, self.bias),
            "double",
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_per_class: int = 4_000,
    max_bytes_per_class: int = 16 << 20,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``documents`` that ``labels`` marks as 1 (toxic) or 0. Both classes are weighted equally.

    Training uses at most ``max_per_class`` distinct, untruncated texts per class, and stops adding texts once they
    reach ``max_bytes_per_class``. Null ids and other labels are ignored, and an id with both labels counts for both.
    With no toxic texts the model scores everything near 0; with only toxic texts, near 1.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(col("label").isin(*CLASSES))
    valid_labels = valid_labels.join(
        documents.select(col(id_column).alias("id")), "id", "left_semi"
    )
    sampled_labels = sample_per_label(
        valid_labels, count_labels(valid_labels), max_per_class, seed
    )

    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    labeled = (
        texts.join(broadcast(sampled_labels), "id")
        .select("label", as_text("text").alias("text"))
        .distinct()
    )
    text_bytes = octet_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("label").orderBy(xxhash64("text")))
        - text_bytes
    )
    sample = (
        labeled.withColumn("filled", preceding_bytes)
        .filter(col("filled") < max_bytes_per_class)
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    return _train_model(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        steps,
        np.random.default_rng(seed),
    )


def _ngram_buckets(words: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's word index and hash bucket in bounded batches, ignoring case and surrounding punctuation."""
    normalized_words = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    for word_indices, hashes in character_ngrams(normalized_words, NGRAM_ORDERS):
        yield word_indices, (hashes % BUCKETS).astype(np.int64)


class _NgramBags:
    """A sparse matrix of n-gram bucket frequencies per text, factored as (texts x words) times (words x n-grams)."""

    def __init__(self, texts: pa.Array):
        self.words = EncodedWords.of(texts)
        self.word_of_ngram, self.buckets = map(
            np.concatenate, zip(*_ngram_buckets(self.words))
        )
        self.sizes = self.words.sum_ngrams(self.word_of_ngram) + NEUTRAL_NGRAMS

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool ``bucket_values``, which has one row per bucket, over each text's n-grams."""
        sums = [
            self.words.sum_ngrams(self.word_of_ngram, column[self.buckets])
            for column in bucket_values.T
        ]
        return np.column_stack(sums) / self.sizes[:, None]

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`means` to backpropagate a gradient from texts to buckets."""
        word_sums = [
            self.words.sum_by_word(column / self.sizes) for column in text_values.T
        ]
        return np.column_stack(
            [
                np.bincount(self.buckets, values[self.word_of_ngram])
                for values in word_sums
            ]
        )

    def sightings(self) -> np.ndarray:
        """Count the occurrences of each bucket, counting a word once per text."""
        vocab_size = len(self.words.vocabulary)
        text_word_pairs = pc.unique(
            self.words.owners() * vocab_size + self.words.codes
        ).to_numpy()
        return np.bincount(
            self.buckets,
            np.bincount(text_word_pairs % max(vocab_size, 1))[self.word_of_ngram],
            BUCKETS,
        )

    def renumber(self) -> np.ndarray:
        """Reindex the buckets in use from 0 and return their original indices."""
        encoded = pa.array(self.buckets).dictionary_encode()
        self.buckets = encoded.indices.to_numpy().astype(np.int64)
        return encoded.dictionary.to_numpy()


class _Adagrad:
    """Row-wise Adagrad optimizer: each row's step size shrinks as its squared gradients accumulate."""

    def __init__(self, values: np.ndarray, learning_rates: np.ndarray | float):
        self.values = values
        self._rates = np.broadcast_to(learning_rates, len(values))
        self._squares = np.full(len(values), 1e-20)

    def descend(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += np.einsum("ij,ij->i", gradient, gradient)
        self.values[rows] -= (
            gradient * (self._rates[rows] / np.sqrt(self._squares[rows]))[:, None]
        )


def _train_model(
    texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> ToxicityModel:
    initial_embeddings = np.zeros((BUCKETS, EMBEDDING_DIM), np.float32)
    weights = _Adagrad(
        rng.normal(size=(EMBEDDING_DIM, len(CLASSES))).astype(np.float32),
        SOFTMAX_LEARNING_RATE,
    )
    bias = _Adagrad(np.zeros((1, len(CLASSES))), SOFTMAX_LEARNING_RATE)
    rows_by_class = [np.flatnonzero(labels == label) for label in CLASSES]
    if not all(map(len, rows_by_class)):
        bias.values[0, TOXIC if len(rows_by_class[TOXIC]) else CLEAN] = 10
        return ToxicityModel(initial_embeddings, weights.values, bias.values)

    embeddings = _Adagrad(
        initial_embeddings,
        EMBEDDING_LEARNING_RATE
        * _learning_rate_factors(*(texts.take(rows) for rows in rows_by_class)),
    )
    for _ in range(steps):
        batch = np.concatenate(
            [rng.choice(rows, BATCH_SIZE // len(CLASSES)) for rows in rows_by_class]
        )
        batch, sample_counts = np.unique(batch, return_counts=True)
        for chunk in bounded_slices(texts.take(batch)):
            bags = _NgramBags(texts.take(batch[chunk]))
            active_buckets = bags.renumber()
            vectors = embeddings.values[active_buckets]
            probabilities = _softmax(bags.means(vectors @ weights.values) + bias.values)
            errors = (
                probabilities - np.eye(len(CLASSES))[labels[batch[chunk]]]
            ) * sample_counts[chunk, None]
            bucket_errors = bags.spread(errors).astype(np.float32)
            embeddings.descend(bucket_errors @ weights.values.T, active_buckets)
            weights.descend(vectors.T @ bucket_errors)
            bias.descend(errors.sum(axis=0, keepdims=True))
    return ToxicityModel(embeddings.values, weights.values, bias.values)


def _learning_rate_factors(clean: pa.Array, toxic: pa.Array) -> np.ndarray:
    """Return a learning rate multiplier from 0 to 1 per bucket, increasing with its toxic-to-clean log-count ratio.

    Only a few percent of its words make a text toxic, so their embeddings must grow much larger than the rest. With
    a uniform rate the model would overfit to each training text's rare words instead (cf. Wang and Manning, 2012).
    """
    counts = np.array(
        [
            sum(_NgramBags(texts[rows]).sightings() for rows in bounded_slices(texts))
            for texts in (clean, toxic)
        ]
    )
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (
        counts.sum() + len(CLASSES)
    )
    clean_counts, toxic_counts = counts / class_proportions + SMOOTHING_COUNT
    return (
        np.clip(np.log(toxic_counts / clean_counts) / SATURATION_LOG_RATIO, 0.1, 1) ** 4
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _predict_toxicity(
    bucket_logits: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> pa.Array:
    words = EncodedWords.of(texts)
    logit_sums = np.zeros((len(texts), len(CLASSES)))
    ngram_counts = np.full(len(texts), float(NEUTRAL_NGRAMS))
    for word_indices, buckets in _ngram_buckets(words):
        logit_sums += np.column_stack(
            [
                words.sum_ngrams(word_indices, logits[buckets])
                for logits in bucket_logits.T
            ]
        )
        ngram_counts += words.sum_ngrams(word_indices)
    return pa.array(_softmax(logit_sums / ngram_counts[:, None] + bias)[:, TOXIC])
