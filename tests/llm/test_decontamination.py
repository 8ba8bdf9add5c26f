"""Test benchmark decontamination against a brute-force reference implementation."""

import hashlib
import random
import re

import pytest

from tarnworks.llm import decontamination
from tarnworks.llm.decontamination import (
    MatchConfig,
    measure_contamination,
    drop_contaminated,
)
from tarnworks.llm.definitions import BENCHMARK_OVERLAP
from tarnworks.llm.jobs import benchmark_overlap
from tests.llm.support import (
    assert_no_python_or_cross_join,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, table

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


def reference_tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_decontaminate(rows, items, window_size):
    item_ids_by_window = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                words[start : start + window_size], set()
            ).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = reference_tokenize(text), set(), set()
        for length in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - length + 1):
                if window_item_ids := item_ids_by_window.get(
                    words[start : start + length]
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= window_item_ids
        ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(matched_positions), len(ids), hashlib.sha256(
            ",".join(ids).encode()
        ).hexdigest(), bool(matched_positions), ids


def test_edge_case_documents_and_items_match_reference(spark):
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM.upper()),
        (9, BENCHMARK_ITEM),
        (2, "Short_item!"),
    ]
    items += [(3, "É"), (4, "..."), (5, None), (None, "zz")]
    texts = [
        None,
        "",
        BENCHMARK_ITEM,
        BENCHMARK_ITEM[4:],
        BENCHMARK_ITEM[14:],
        f"{BENCHMARK_ITEM[8:]}, {BENCHMARK_ITEM.replace(' ', '-')}",
        "SHORT\nitem",
        "é",
        "É zz",
    ]
    long_text = f"{random_text(random.Random(1), 300_000)} {BENCHMARK_ITEM}"
    rows = [
        *enumerate(texts),
        (2, BENCHMARK_ITEM),
        (2, "clean"),
        (None, BENCHMARK_ITEM),
        (20, long_text),
    ]
    result_df = measure_contamination(
        documents(spark, rows, partitions=3), benchmark(spark, items)
    )
    assert_no_python_or_cross_join(result_df)
    assert_same_rows(result_df, list(reference_decontaminate(rows, items, 10)))


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [(MatchConfig(6, 2), 64 << 20), (MatchConfig(7, 9), -1)],
)
def test_small_vocabulary_matches_reference(
    spark, monkeypatch, matching, broadcast_bytes
):
    monkeypatch.setattr(
        "tarnworks.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(2)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(5, 12))))
        for item_id in range(12)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    result_df = measure_contamination(
        documents(spark, rows), benchmark(spark, items), matching
    )
    assert_same_rows(
        result_df, list(reference_decontaminate(rows, items, matching.window_words))
    )


def test_numeric_text_produces_at_most_one_candidate_per_word(spark, monkeypatch):
    rng = random.Random(3)
    original_verify = decontamination._verified
    candidate_counts = []

    def count_and_verify(passages, *args):
        candidate_counts.append(passages.count())
        return original_verify(passages, *args)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    items = [(item_id, " ".join(rng.choices("01", k=30))) for item_id in range(100)]
    rows = [(doc_id, " ".join(rng.choices("01", k=2000))) for doc_id in range(10)]
    result_df = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result_df, list(reference_decontaminate(rows, items, 10)))
    assert 0 < candidate_counts[0] <= 20_000


def test_lower_containment_threshold_matches_brute_force(spark):
    rng = random.Random(4)
    items = [rng.choices("abc", k=8) for _ in range(15)]
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(60)]

    def compute_expected_overlap(words):
        matches = [
            (start, str(item_id))
            for start in range(len(words) - 7)
            for item_id, item in enumerate(items)
            if sum(
                words[start + offset : start + offset + 2] == item[offset : offset + 2]
                for offset in range(7)
            )
            >= 5
        ]
        return len(
            {start + offset for start, _ in matches for offset in range(8)}
        ), sorted({item_id for _, item_id in matches})

    documents_df = documents(spark, [" ".join(words) for words in texts])
    result_df = measure_contamination(
        documents_df,
        benchmark(spark, list(enumerate(map(" ".join, items)))),
        MatchConfig(8, 2, 0.7),
    )
    expected = [
        (doc_id, *compute_expected_overlap(words)) for doc_id, words in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_lower_containment_threshold_detects_edited_passages(spark):
    documents_df = documents(
        spark,
        [
            BENCHMARK_ITEM.replace("six", "6"),
            BENCHMARK_ITEM.replace("six", "6").replace("nine", "9"),
            "one two",
        ],
    )
    result_df = measure_contamination(
        documents_df,
        benchmark(spark, [(1, BENCHMARK_ITEM)]),
        MatchConfig(12, 2, containment=0.8),
    )
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(0, 12), (1, 0), (2, 0)])


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (2, None), (None, BENCHMARK_ITEM[14:])]
    documents_df = documents(
        spark, [*clean_rows, (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    )
    result_df = drop_contaminated(documents_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert result_df.columns == documents_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    assert measure_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        not measure_contamination(
            documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_job_matches_reference_sql(spark, source):
    assert_matches_sql(benchmark_overlap(spark, source), BENCHMARK_OVERLAP, source)
