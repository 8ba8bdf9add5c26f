from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tarnworks.llm import definitions, jobs, prefix_filters
from tarnworks.llm.jaccard import JaccardJoin
from tarnworks.llm.prefix_filters import (
    PrefixFilters,
    ShingleSet,
    SimilarityConfig,
    find_similar_pairs,
)
from tests.llm.support import documents, random_text
from tests.support import assert_matches_sql, assert_same_rows


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    )


def brute_force_groups_and_links(
    texts: list, config: SimilarityConfig
) -> tuple[list[tuple], list[tuple]]:
    """Return the connected components and the edges between distinct shingle sets, using an all-pairs comparison."""
    shingle_sets = [shingles(text, config.shingle_words) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    component_ids, edges = list(class_ids), []
    for a, b in combinations(sorted(set(class_ids)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if intersection_size and 100 * intersection_size >= config.percent * union_size:
            edges.append((a, b, intersection_size, intersection_size / union_size))
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return (
        list(zip(range(len(texts)), map(len, shingle_sets), component_ids, class_ids)),
        edges,
    )


def make_near_duplicate_corpus(seed: int, syllables: str) -> list:
    """Generate chains and clusters of synthetic near-duplicates with similarities above and below any threshold."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "Ka", "ka", "ka lo", "KA\tlo\n", "É ka lo", "é ka lo"]
    for length in (3, 8, 20, 45, 90, 200):
        variants = [random_text(rng, length, syllables).split()]
        for _ in range(40):
            words = list(rng.choice([variants[0], rng.choice(variants)]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 2)] = random_text(
                    rng, rng.randint(0, 2), syllables
                ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants[seed % 2 :]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "seed, syllables, similarity",
    [
        (0, "ka lo mi ne su ta", SimilarityConfig(3, 90)),
        (1, "ka lo mi ne su ta", SimilarityConfig(5, 80, block_shingles=400)),
        (3, "ka lo", SimilarityConfig(2, 60, orders=5, block_shingles=150)),
    ],
)
def test_groups_and_pairs_match_brute_force(spark, seed, syllables, similarity):
    texts = make_near_duplicate_corpus(seed, syllables)
    expected_groups, expected_pairs = brute_force_groups_and_links(texts, similarity)
    assert (
        len(expected_pairs) > 100
        and len({component_id for _, _, component_id, _ in expected_groups}) > 10
    )
    join = JaccardJoin(documents(spark, texts, partitions=5), similarity)
    assert_same_rows(join.groups(), expected_groups)
    assert_same_rows(join.pairs(), expected_pairs)


def test_grouping_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words = [f"w{i}" for i in range(30_000)]
    rows = [
        *(
            (1, " ".join(words[:12])),
            (2, " ".join(words[:11])),
            (3, " ".join(words[:9])),
        ),
        *(
            (4, "twice over"),
            (4, "twice over"),
            (None, "Twice  over"),
            (None, "alone"),
            (5, None),
            (6, None),
        ),
        *(
            (7, " ".join(words)),
            (8, " ".join(words[1500:])),
            (9, " ".join(words[:20_000])),
        ),
    ]
    expected = [
        *((1, 10, 1, 1), (2, 9, 1, 2), (3, 7, 3, 3)),
        *(
            (4, 1, 4, 4),
            (4, 1, 4, 4),
            (None, 1, 4, 4),
            (None, 1, None, None),
            (5, 0, 5, 5),
            (6, 0, 6, 6),
        ),
        *((7, 29_998, 7, 7), (8, 28_498, 7, 8), (9, 19_998, 9, 9)),
    ]
    assert_same_rows(
        JaccardJoin(documents(spark, rows), SimilarityConfig(3, 90)).groups(), expected
    )


def test_empty_input_returns_no_groups(spark):
    groups_df = JaccardJoin(documents(spark, [])).groups()
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "class_id"],
        0,
    )


def test_additional_prefix_orderings_prune_more_candidates():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.array([1, *rng.integers(2, 1 << 60, 49)], np.uint64) for _ in range(100)
    ]

    def count_candidates(num_orderings: int) -> int:
        filters = PrefixFilters(
            [50] * len(shingle_sets), SimilarityConfig(percent=90, orders=num_orderings)
        )
        return sum(
            filters.admit(index, shingle_set).bit_count()
            for index, shingle_set in enumerate(shingle_sets)
        )

    assert count_candidates(1) == 100 * 99 // 2
    assert count_candidates(3) < 50


def test_near_duplicates_require_one_verification_each(monkeypatch):
    calls, original_intersect = [], np.intersect1d
    monkeypatch.setattr(
        prefix_filters.np,
        "intersect1d",
        lambda *args, **kwargs: calls.append(1) or original_intersect(*args, **kwargs),
    )
    near_duplicates = [
        ShingleSet(i, 103, i, None, np.arange(100, dtype=np.uint64)) for i in range(500)
    ]
    assert (
        len(
            list(
                find_similar_pairs(
                    near_duplicates, SimilarityConfig(3, 90), every_link=False
                )
            )
        )
        == len(calls)
        == 499
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_job_matches_reference_sql(spark, source):
    assert_matches_sql(
        jobs.similar_document_groups(spark, source),
        definitions.SIMILAR_DOCUMENT_GROUPS,
        source,
    )
