"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A passage that meets
the containment threshold must contain one of the window's first few shingles, so only this prefix is joined with the
documents. Each hit determines the window's position, which prunes windows that would fall outside the document. Only
documents with remaining candidates are tokenized again for verification. All steps are DataFrame expressions.

Candidates are deduplicated by document span, regardless of which windows produced them. A shingle shared by thousands
of windows, as in numeric tables, therefore yields at most one candidate per word position and window length.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tarnworks.llm.columns import as_text, ascii_lower, document_key, let
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.workspace import scratch_table

# Matches runs of ASCII digits, ASCII letters and non-ASCII characters. Java uses a lookup table for individually
# listed characters, which is several times faster than testing ranges.
WORD_PATTERN = rf"[{digits}{ascii_letters}\x{{80}}-\x{{10FFFF}}]++"
# The shingle hash, its offset within the window, and the window length.
SHINGLE_POSITION_COLUMNS = ("shingle", "offset", "length")


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching benchmark windows against documents.

    A window is ``window_words`` consecutive words of an item; a shorter, non-empty item forms a single window. It
    matches a passage of the same length that has at least a ``containment`` fraction of its shingles at the same
    offsets. A containment of 1 requires an exact match, in which case ``shingle_words`` only affects performance.
    Matching is case-insensitive for ASCII letters.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and the containment must be above 0 and at most 1"
            )

    def shingle_width(self, window: Column) -> Column:
        return least(size(window), lit(self.shingle_words))

    def shingles(self, window: Column) -> Column:
        return size(window) - self.shingle_width(window) + 1

    def required(self, window: Column) -> Column:
        """Return the minimum number of the window's shingles that a passage must contain to match."""
        return greatest(ceil(self.shingles(window) * self.containment - 1e-9), lit(1))


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure the overlap between each row of ``documents`` and the items in ``benchmark`` (``item_id``, ``text``).

    Output columns are the id, ``n_words``, ``n_hit`` (words covered by any match), ``n_items``, ``items_sha256`` (hash
    of the comma-joined ``item_ids``), ``contaminated`` and ``item_ids`` (distinct and sorted as strings). Null text has
    zero words. Duplicate rows are preserved. Items with a null id count toward ``n_hit`` but are not listed.
    """
    texts = _select_keyed_texts(documents, id_column, text_column)
    windows = _build_benchmark_windows(benchmark, matching)
    occurrences = scratch_table(_find_occurrences(texts, windows, matching))

    # The collected sets are bounded per document: one span per word position and window length, and one id per item.
    span = struct("start", size("window").alias("length"))
    matched_spans = occurrences.groupBy("key").agg(collect_set(span).alias("spans"))
    matched_items = keyed_join(
        occurrences.select("key", "window").distinct(), windows, ["window"]
    )
    matched_items = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = matched_spans.select(
        "key", _count_covered_words(col("spans")).alias("n_hit")
    ).join(matched_items, "key")

    word_counts = texts.select(
        "key", regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    item_ids = coalesce("item_ids", array().cast("array<string>"))
    return keyed_join(word_counts, hits, ["key"], "left").select(
        col("key.id").alias(id_column),
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        col("n_hit").isNotNull().alias("contaminated"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that match any ``benchmark`` window, preserving all columns, null texts and duplicate rows."""
    occurrences = _find_occurrences(
        _select_keyed_texts(documents, id_column, text_column),
        _build_benchmark_windows(benchmark, matching),
        matching,
    )
    contaminated_keys = materialize_for_join(occurrences.select("key").distinct())
    return documents.join(
        contaminated_keys,
        document_key(documents, id_column, text_column) == contaminated_keys["key"],
        "left_anti",
    )


def _select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    key = document_key(documents, id_column, text_column)
    return documents.select(
        key.alias("key"), as_text(documents[text_column]).alias("text")
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _ngram_starts(words: Column, width: Column | int) -> Column:
    """Return the 0-based start position of every n-gram of ``width`` words."""
    last_start = size(words) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def _word_ngrams(words: Column, width: Column) -> Column:
    return transform(
        _ngram_starts(words, width), lambda start: F.slice(words, start + 1, width)
    )


def _ngram_hashes(words: Column, width: int) -> Column:
    """Hash each n-gram of :func:`_word_ngrams` without materializing it.

    This relies on ``xxhash64`` returning the same hash for an array as for its elements passed in order.
    """
    return transform(
        _ngram_starts(words, width),
        lambda start: xxhash64(*(words[start + i] for i in range(width))),
    )


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the distinct pairs of ``item_id`` (cast to string) and ``window`` (an array of words)."""
    items = benchmark.select(
        col("item_id").cast("string"), _words(as_text("text")).alias("words")
    )
    windows = explode(
        _word_ngrams(col("words"), least(size("words"), lit(matching.window_words)))
    )
    return scratch_table(
        items.filter(size("words") > 0)
        .select("item_id", windows.alias("window"))
        .distinct()
    )


def _find_occurrences(
    texts: DataFrame, windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the document ``key``, 0-based ``start`` word position and ``window`` of every match."""
    window = col("window")
    shingles = _explode_shingles(
        windows.select("window").distinct(), "window", matching
    )
    widths = [
        width
        for (width,) in windows.select(matching.shingle_width(window))
        .distinct()
        .collect()
    ]
    shingle_hits = scratch_table(
        _find_shingle_hits(
            texts,
            materialize_for_join(shingles.select("shingle").distinct()),
            widths or [1],
        )
    )
    prefixes = scratch_table(_select_prefix_shingles(shingles, shingle_hits, matching))
    return _verified(
        _extract_passages(texts, _find_candidate_spans(shingle_hits, prefixes)),
        prefixes,
        matching,
    )


def _explode_shingles(rows: DataFrame, column: str, matching: MatchConfig) -> DataFrame:
    """Explode word arrays in ``column`` to one row per hashed ``shingle``, with its ``offset`` and array ``length``."""
    words = col(column)
    ngrams = posexplode(_word_ngrams(words, matching.shingle_width(words))).alias(
        "offset", "shingle"
    )
    return rows.select(column, size(words).alias("length"), ngrams).withColumn(
        "shingle", xxhash64("shingle")
    )


def _find_shingle_hits(
    texts: DataFrame, benchmark_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each ``position`` at which a text contains a benchmark ``shingle``, along with the text's ``n_words``."""

    def hash_shingles(words: Column) -> Column:
        hashes_per_width = (_ngram_hashes(words, width) for width in widths)
        return array(
            *(
                struct(size(words).alias("n_words"), hashes.alias("hashes"))
                for hashes in hashes_per_width
            )
        )

    hashed_texts = texts.select("key", inline(let(_words("text"), hash_shingles)))
    document_shingles = hashed_texts.select(
        "key", "n_words", posexplode("hashes").alias("position", "shingle")
    )
    return document_shingles.join(benchmark_shingles, "shingle", "left_semi")


def _select_prefix_shingles(
    shingles: DataFrame, shingle_hits: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, taking one more than the number of mismatches allowed.

    Prefix shingles that occur in no document are then dropped.
    """
    window = col("window")
    shingle_counts = keyed_join(
        shingles, shingle_hits.groupBy("shingle").count(), ["shingle"], "left"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "shingle", "offset"
        )
    )
    in_prefix = (
        col("rarity") <= matching.shingles(window) - matching.required(window) + 1
    )
    return (
        shingle_counts.withColumn("rarity", rarity_rank)
        .filter(in_prefix & (col("count") > 0))
        .select(*shingles.columns)
    )


def _find_candidate_spans(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's in-bounds candidate ``spans`` (``start``, ``length``) from its prefix shingle hits."""
    prefix_hits = keyed_join(
        shingle_hits,
        materialize_for_join(prefixes.select(*SHINGLE_POSITION_COLUMNS).distinct()),
        ["shingle"],
    )
    start = col("position") - col("offset")
    long_enough = col("n_words") >= col("length")
    in_bounds = start.between(0, col("n_words") - col("length"))
    spans = collect_set(struct(start.alias("start"), "length"))
    return (
        prefix_hits.filter(long_enough & in_bounds)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``key``, ``start`` and ``passage`` (an array of words) of each candidate span."""

    def slice_passages(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "passage", F.slice(words, span["start"] + 1, span["length"])
            ),
        )

    candidate_texts = keyed_join(texts, materialize_for_join(candidates), ["key"])
    return candidate_texts.select(
        "key", inline(let(_words("text"), slice_passages))
    ).drop("length")


def _verified(
    passages: DataFrame, prefixes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Verify candidates by comparing words rather than hashes, and return each location with its matching ``window``.

    Full containment reduces to an equi-join. For lower thresholds, passages are deduplicated before comparison.
    """
    if matching.containment == 1:
        windows = materialize_for_join(prefixes.select("window"))
        return keyed_join(
            passages.withColumnRenamed("passage", "window"),
            windows,
            ["window"],
            "left_semi",
        )
    passages = scratch_table(passages)
    shingles = _explode_shingles(
        passages.select("passage").distinct(), "passage", matching
    )
    window = col("window")
    width = matching.shingle_width(col("window"))
    shingle_matches = zip_with(
        _word_ngrams(window, width),
        _word_ngrams(col("passage"), width),
        lambda left, right: left == right,
    )
    is_contained = size(array_remove(shingle_matches, False)) >= matching.required(
        window
    )
    pairs = (
        keyed_join(shingles, materialize_for_join(prefixes), SHINGLE_POSITION_COLUMNS)
        .filter(is_contained)
        .select("passage", "window")
    )
    return keyed_join(passages, pairs.distinct(), ["passage"]).drop("passage")


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, each a struct of ``start`` and ``length``."""

    def add_span(acc: Column, span: Column) -> Column:
        prev_end, covered = acc[0], acc[1]
        end = greatest(prev_end, span["start"] + span["length"])
        return array(end, covered + end - greatest(prev_end, span["start"]))

    return aggregate(sort_array(spans), lit([0, 0]).cast("array<int>"), add_span)[1]
