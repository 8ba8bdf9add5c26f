from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnworks.llm import definitions, jobs
from tarnworks.llm.lexical_search import Bm25, LexicalIndex, Postings, accumulate_scores
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, table


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    rows: list[tuple], items: list[tuple], k: int, scoring: Bm25
) -> list[tuple]:
    doc_terms = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(terms(text))

    def compute_bm25(query: set, term_freqs: Counter) -> int:
        length_norm = (
            100
            - scoring.length_weight
            + scoring.length_weight
            * term_freqs.total()
            * len(doc_terms)
            // total_length
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + scoring.saturation * length_norm)
            )
            for term in query & term_freqs.keys()
        )

    expected = []
    for item_id, query in queries.items():
        ranked = sorted(
            (-compute_bm25(query, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_terms
        )
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return expected


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(table(spark, items, "item_id string, text string"))


@pytest.mark.parametrize(
    "shard_bytes, k, scoring", [(1 << 24, 10, Bm25()), (2000, 3, Bm25(12, 75))]
)
def test_rankings_match_brute_force(spark, monkeypatch, shard_bytes, k, scoring):
    monkeypatch.setattr("tarnworks.llm.lexical_search.QUERY_TERMS_PER_BLOCK", 100)
    rng = random.Random(k)
    texts = [random_text(rng, rng.randint(1, 80)) + " all" for _ in range(300)] + [
        "Copied_text, all!"
    ] * 40
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (400, None),
        (401, ""),
        (402, "?!"),
        (403, "Ünï ünï ALL"),
        (404, "long all " * 70_000),
    ]
    rows += [(405, "again all"), (405, "again all"), (None, "again all")]
    items = [(str(i), random_text(rng, rng.randint(1, 25))) for i in range(30)]
    items += [
        ("tie", "copied TEXT text"),
        ("case", "ünï"),
        ("both", "long"),
        ("both", "again"),
        (None, "again"),
    ]
    items += [("none", None), ("blank", "--"), ("unknown", "zzz"), ("common", "all")]
    index = LexicalIndex.build(documents(spark, rows, partitions=3), shard_bytes)
    assert_same_rows(
        index.search(benchmark(spark, items), k, scoring),
        brute_force_search(rows, items, k, scoring),
    )


def test_saved_index_with_string_ids_is_searchable_after_reload(spark, tmp_path):
    pages_df = table(
        spark,
        [("b", "red fox"), ("a", "red fox"), ("c", "owl")],
        "url string, body string",
    )
    LexicalIndex.build(
        pages_df, id_column="url", text_column="body"
    ).rows.write.parquet(str(tmp_path / "index"))
    results_df = LexicalIndex(spark.read.parquet(str(tmp_path / "index"))).search(
        benchmark(spark, [("q", "fox")])
    )
    assert_same_rows(results_df.drop("score"), [("q", 1, "a"), ("q", 2, "b")])


@pytest.mark.parametrize(
    "texts, items", [([], [("q", "ka")]), (["ka"], []), ([None, "."], [("q", "ka")])]
)
def test_returns_no_results_without_documents_or_queries(spark, texts, items):
    results_df = LexicalIndex.build(documents(spark, texts)).search(
        benchmark(spark, items)
    )
    assert (results_df.columns, results_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def postings(scores_by_doc: dict[int, int]) -> Postings:
    doc_indices = sorted(scores_by_doc)
    return Postings(
        np.array(doc_indices),
        np.array([scores_by_doc[doc_index] for doc_index in doc_indices]),
        max(scores_by_doc.values()),
    )


@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(1, 4), min_size=1), max_size=6
    ),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_top_k_and_ties(term_scores, k):
    exact_scores = sum(map(Counter, term_scores), Counter())
    actual_scores = dict(
        zip(
            *accumulate_scores(
                [postings(scores_by_doc) for scores_by_doc in term_scores], 12, k
            )
        )
    )
    kth_best = min((score for _, score in exact_scores.most_common(k)), default=0)
    assert actual_scores.items() <= exact_scores.items()
    assert actual_scores.keys() >= {
        doc_index for doc_index, score in exact_scores.items() if score >= kth_best
    }


def test_common_terms_do_not_create_accumulators():
    posting_lists = [postings({3: 50, 7: 40}), postings(dict.fromkeys(range(1000), 2))]
    assert [array.tolist() for array in accumulate_scores(posting_lists, 1000, 2)] == [
        [3, 7],
        [52, 42],
    ]


def test_job_matches_reference_sql(spark, source):
    assert_matches_sql(
        jobs.benchmark_search(spark, source), definitions.BENCHMARK_SEARCH, source
    )
