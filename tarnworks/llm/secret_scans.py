"""Secret detection and redaction: high-recall patterns find candidates, and a random forest removes false positives.

Features include a candidate's length, character class transitions, dictionary coverage, file path and surrounding
words. Candidates are scored within their row using DataFrame expressions, so the text itself is never
shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substr,
    transform,
    when,
)

from tarnworks.llm.columns import as_text, document_key, let
from tarnworks.llm.secret_candidates import (
    CANDIDATE,
    PREFIX_GROUPS,
    candidate_features,
    secret_kind,
    build_word_hash_table,
)
from tarnworks.llm.starter_findings import BUILT_IN_WORDS
from tarnworks.llm.training import count_labels, sample_per_label
from tarnworks.llm.trees import TreeEnsemble, fit_trees

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if the probability predicted by the ``forest`` is at least ``threshold``."""

    forest: TreeEnsemble
    dictionary: frozenset[str]
    threshold: float = 0.5

    def redact(
        self, text: Column, path: Column | None = None, replacement: str = REDACTED
    ) -> Column:
        """Replace every secret with ``replacement``, leaving the rest of the text unchanged. Nulls are preserved."""

        def redact_segment(segment: Column) -> Column:
            value = when(segment["score"] >= self.threshold, replacement).otherwise(
                segment["value"]
            )
            return concat(segment["gap"], value)

        redacted = array_join(transform(self._pieces(text, path), redact_segment), "")
        return when(text.rlike(CANDIDATE), redacted).otherwise(text)

    def findings(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        path_column: str | None = None,
    ) -> DataFrame:
        """Return one row per candidate: the id, ``start`` (1-based), ``length``, ``kind``, ``score`` and ``is_secret``.

        The matched values are omitted, so the result is safe to share. Null and empty texts have no candidates.
        Rows with the same id and text are deduplicated, keeping the highest score. A value that follows a secret's
        name or appears in a URL may have any length; a standalone token needs at least 20 characters.
        """
        text = documents[text_column]
        path = documents[path_column] if path_column else None
        segments_df = documents.filter(text.rlike(CANDIDATE)).select(
            document_key(documents, id_column, text_column).alias("key"),
            posexplode(self._pieces(text, path)).alias("number", "piece"),
        )
        deduplicated_df = segments_df.groupBy(
            "key",
            "number",
            length("piece.gap").alias("gap"),
            length("piece.value").alias("length"),
            secret_kind(col("piece.value")).alias("kind"),
        ).agg(F.max("piece.score").alias("score"))
        end_offset = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("key").orderBy("number")
        )
        return deduplicated_df.filter(col("length") > 0).select(
            col("key.id").alias(id_column),
            (end_offset - col("length") + 1).alias("start"),
            "length",
            "kind",
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def _pieces(self, text: Column, path: Column | None) -> Column:
        """Split the text into segments: a non-candidate ``gap``, the next ``value`` (if any) and its ``score``."""
        path = lit("") if path is None else as_text(path.cast("string"))
        dictionary = build_word_hash_table(self.dictionary)

        def move_prefixes_to_gaps(parts: Column) -> Column:
            gaps, matches = parts[0], parts[1]

            def build_segment(gap: Column, idx: Column) -> Column:
                prefix = concat_ws(
                    "",
                    *(
                        get(parts[part_idx], idx)
                        for part_idx in range(2, 2 + len(PREFIX_GROUPS))
                    ),
                )
                return array(
                    concat(gap, prefix), substr(get(matches, idx), length(prefix) + 1)
                )

            return transform(gaps, build_segment)

        def score_segments(segments: Column) -> Column:
            def score_segment(segment: Column, idx: Column) -> Column:
                # A long identifier is itself a candidate, so include the previous candidate in this value's context.
                gap = segment[0]
                value = segment[1]
                before = concat_ws("", get(segments, idx - 1)[1], segment[0])
                features = candidate_features(
                    value, before, get(segments, idx + 1)[0], path, dictionary
                )
                score = when(value.isNotNull(), self.forest.chance(features))
                return struct(
                    gap.alias("gap"),
                    coalesce(value, lit("")).alias("value"),
                    score.alias("score"),
                )

            return transform(segments, score_segment)

        groups = (
            regexp_extract_all(text, lit(CANDIDATE), group)
            for group in (0, *PREFIX_GROUPS)
        )
        return let(
            let(array(split(text, CANDIDATE), *groups), move_prefixes_to_gaps),
            score_segments,
        )


def get_common_words(
    documents: DataFrame, count: int, *, text_column: str = "text"
) -> DataFrame:
    """Return the ``count`` most frequent words of 3 to 16 ASCII letters as ``word``, for a corpus-specific dictionary."""
    words = regexp_extract_all(
        documents[text_column], lit(r"(?<!\S)[A-Za-z][a-z]{2,15}+(?![^\s.,;:!?])"), 0
    )
    word_counts_df = (
        documents.select(explode(words).alias("word"))
        .groupBy(lower("word").alias("word"))
        .count()
    )
    return word_counts_df.orderBy(desc("count"), "word").limit(count).select("word")


def fit_secret_scanner(
    findings: DataFrame,
    dictionary: Collection[str] = (),
    *,
    max_per_label: int = 20_000,
    trees: int = 25,
    depth: int = 14,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on labeled findings: a ``value``, the text ``before`` and ``after``, ``path`` and ``is_secret``.

    The forest is fitted on at most ``max_per_label`` distinct findings per label. Unlabeled findings are ignored, and
    other nulls are treated as empty strings. Common programming and English words are added to the ``dictionary``.
    """
    words = frozenset(word.lower() for word in [*dictionary, *BUILT_IN_WORDS])
    input_columns = ["value", "before", "after", "path"]
    label = col("is_secret").cast("int")
    labeled_df = findings.select(
        *(as_text(name).alias(name) for name in input_columns), label.alias("label")
    )
    train_df = sample_per_label(
        labeled_df, count_labels(labeled_df), max_per_label, seed
    )
    train_df = train_df.repartition(
        findings.sparkSession.sparkContext.defaultParallelism
    )
    train_df = train_df.withColumn(
        "features",
        candidate_features(*map(col, input_columns), build_word_hash_table(words)),
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretScanner(fit_trees(train_df, classifier), words)
