"""Training data jobs. Each applies one operator, with production settings, to a full source table.

Jobs that train on the corpus hold out one fold of ids so that their results can be evaluated on unseen rows.
Rows with a null id are scored but excluded from training, and their ``held_out`` is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from tarnworks.concurrency import spread
from tarnworks.jobs import job
from tarnworks.llm.bpe import ID_BYTES, Tokenizer
from tarnworks.llm.collision_search import SearchPlan, find_nearest_neighbors
from tarnworks.llm.collocations import CollocationConfig, collocations
from tarnworks.llm.decontamination import MatchConfig, measure_contamination
from tarnworks.llm.jaccard import JaccardJoin
from tarnworks.llm.languages import fit_language_filters
from tarnworks.llm.lexical_search import Bm25, LexicalIndex
from tarnworks.llm.perplexity import fit_language_model, score_texts
from tarnworks.llm.prefix_filters import SimilarityConfig
from tarnworks.llm.secret_scans import get_common_words, fit_secret_scanner
from tarnworks.llm.simhash import SimHashConfig, find_near_duplicates
from tarnworks.llm.starter_findings import generate_synthetic_findings
from tarnworks.llm.tool_calls import MESSAGES_PER_PART, format_chats
from tarnworks.llm.toxicity import fit_toxicity
from tarnworks.llm.training import in_fold
from tarnworks.llm.urls import (
    ALLOW,
    SUFFIX_KINDS,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_classifier,
)
from tarnworks.sources.inputs import scan
from tarnworks.workspace import scratch_table

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
TOKENIZER = "word_bpe_49k.json"


@job
def document_toxicity(
    spark: SparkSession, source: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, training on ``labels`` with a third of the ids held out.

    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``, else 0).
    """
    documents = scan(spark, source, "documents", ["doc_id", "text"])
    held_out = in_fold("doc_id", 1, 3)
    model = fit_toxicity(
        documents, scan(spark, source, "labels", ["doc_id", "toxic"], where=~held_out)
    )
    scored = spread(documents).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@job
def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify every document's language, training on the ``lang`` column with a quarter of the ids held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` (``und`` if the text has no letters) and ``score`` from 0 to 1.
    """
    documents = scan(spark, source, "documents", ["doc_id", "text", "lang"])
    held_out = in_fold("doc_id", 2, 4)
    predicted = fit_language_filters(documents.filter(~held_out)).identify("text")
    return spread(documents.drop("lang")).select(
        "doc_id",
        held_out.alias("held_out"),
        predicted["language"].alias("lang_pred"),
        predicted["score"].alias("score"),
    )


@job
def page_verdicts(
    spark: SparkSession,
    source: str,
    rules: Sequence[str] = URL_RULES,
    labeled_table: str | None = None,
) -> DataFrame:
    """Allow or block every page by URL, using the longest matching rule and falling back to gradient-boosted trees.

    The model is trained on the pages that match a rule and on the ``url`` and ``verdict`` of ``labeled_table``.
    Without that table, unmatched pages are labeled as allowed and the first path segment is dropped from the features.
    Otherwise the model would generalize a rule for one site's section and block that section on every site.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.
    """
    parsed_rules = [Rule.parse(rule) for rule in rules]
    pages = scratch_table(
        apply_rules(
            scan(spark, source, "pages", ["page_id", "url"]), parsed_rules
        ).drop("host", "path")
    )
    labeled, suffix_kinds = pages.select("url", "verdict"), SUFFIX_KINDS
    if labeled_table:
        labeled = labeled.union(scan(spark, source, labeled_table, ["url", "verdict"]))
    else:
        labeled, suffix_kinds = labeled.fillna({"verdict": ALLOW}), [
            kind for kind in suffix_kinds if kind != "section"
        ]
    return filter_urls(
        spread(pages),
        parsed_rules,
        fit_url_classifier(labeled, suffix_kinds=suffix_kinds),
    )


@job
def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on the corpus with a seventh of the ids held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, the log10 probabilities
    ``base_score`` (from unigram counts only) and ``score``, and ``perplexity``.
    """
    documents = spread(scan(spark, source, "documents", ["doc_id", "text"]))
    held_out = in_fold("doc_id", 2, 7)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = lit(model.summary.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


@job
def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents connected by a SimHash Hamming distance of at most ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group.
    """
    documents = spread(scan(spark, source, "documents", ["doc_id", "text"]))
    return find_near_duplicates(documents, SimHashConfig(shingle_words, max_distance))


@job
def chat_transcripts(
    spark: SparkSession,
    source: str,
    tools: Mapping[str, Mapping] | None = None,
    max_messages: int | None = MESSAGES_PER_PART,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Serialize each conversation as canonical JSON, with its tool calls linked, ordered and validated.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Each row holds up to ``max_messages`` messages;
    0 means no limit. If given, ``messages`` is used instead of the ``conversations`` table.
    """
    messages = scan(spark, source, "conversations") if messages is None else messages
    return format_chats(messages, tools or {}, max_messages or None)


@job
def embedding_neighbors(
    spark: SparkSession,
    source: str,
    k: int = 5,
    query_every: int = 50,
    recall: float = 0.95,
) -> DataFrame:
    """Find the ``k`` nearest neighbors by cosine similarity for each row whose id is divisible by ``query_every``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    vectors = scan(spark, source, "embeddings", ["vec_id", "embedding"])
    return find_nearest_neighbors(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k, SearchPlan(recall)
    )


@job
def benchmark_overlap(
    spark: SparkSession, source: str, window_words: int = 10
) -> DataFrame:
    """Count each document's words that are covered by an n-gram of ``window_words`` words from a ``benchmark`` item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.
    """
    documents = scan(spark, source, "documents", ["doc_id", "text"])
    return measure_contamination(
        documents, scan(spark, source, "benchmark"), MatchConfig(window_words)
    ).drop("item_ids")


@job
def secret_findings(
    spark: SparkSession,
    source: str,
    reviewed_table: str | None = None,
    dictionary_table: str | None = None,
) -> DataFrame:
    """Find candidate credentials in the documents and classify them with a random forest.

    The model is trained on the findings in ``reviewed_table``, or on synthetic findings by default. The ``word`` column
    of ``dictionary_table`` extends the built-in dictionary. Predictions therefore never depend on the other documents.
    A document's ``source`` column is used as its path.
    Returns ``doc_id``, ``start``, ``length``, ``kind``, ``score`` and ``is_secret``.
    """
    rows = (
        scan(spark, source, dictionary_table, ["word"]).dropna().distinct().collect()
        if dictionary_table
        else []
    )
    words = [word for (word,) in rows]
    findings = (
        scan(spark, source, reviewed_table)
        if reviewed_table
        else generate_synthetic_findings(spark, words)
    )
    documents = scan(spark, source, "documents", ["doc_id", "text", "source"])
    return fit_secret_scanner(findings, words).findings(documents, path_column="source")


@job
def corpus_dictionary(
    spark: SparkSession, source: str, count: int = 5_000
) -> DataFrame:
    """Return the ``count`` most frequent words, for use as a secret scanning dictionary for the corpus's languages."""
    return get_common_words(scan(spark, source, "documents", ["text"]), count)


@job
def document_tokens(
    spark: SparkSession, source: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode every document with a BPE ``tokenizer`` file and decode it again.

    Returns ``doc_id``, ``n_tokens``, and the digests ``ids_sha256`` and ``decoded_sha256``.
    """
    documents = spread(scan(spark, source, "documents", ["doc_id", "text"]))
    return tokenized(documents, Tokenizer.read(spark, tokenizer)).drop("packed_ids")


@job
def similar_document_groups(
    spark: SparkSession, source: str, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Group documents connected by a word-shingle Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``class_id`` (the smallest
    id with an identical shingle set).
    """
    documents = spread(scan(spark, source, "documents", ["doc_id", "text"]))
    return JaccardJoin(documents, SimilarityConfig(shingle_words, percent)).groups()


@job
def benchmark_search(
    spark: SparkSession, source: str, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Rank all documents by BM25 for each ``benchmark`` item, which also detects paraphrased leaks.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents per item.
    """
    index = LexicalIndex.build(
        spread(scan(spark, source, "documents", ["doc_id", "text"]))
    )
    return index.search(
        scan(spark, source, "benchmark", ["item_id", "text"]), k, scoring
    )


@job
def frequent_phrases(
    spark: SparkSession, source: str, mining: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Find the strongest collocations in each language, such as names, idioms and boilerplate.

    Returns ``lang``, ``rank``, ``phrase``, the phrase count ``a``, the left and right part counts ``l`` and ``r``,
    ``n`` and ``score``.
    """
    return collocations(
        spread(scan(spark, source, "documents", ["text", "lang"])), mining
    )


def tokenized(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``packed_ids``."""
    return documents.select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        (octet_length("trip.packed_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("trip.packed_ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.packed_ids",
    )
