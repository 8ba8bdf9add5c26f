"""Tests for keeping a vector index in sync with its corpus."""

import random
from functools import partial

import numpy as np
import pytest

from tarnworks.models import PASSAGE, QUERY, NamedModel, UnnamedModel
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.operators import indexes
from tarnworks.operators.indexes import (
    ModelMismatchError,
    prepare_for_search,
    search_index,
    sync_index,
)
from tarnworks.operators.inference import embed
from tarnworks.plans.products.index import build_listing_records
from tarnworks.plans.texts.search import search_text_index, upsert_text_index
from tarnworks.sources.store import Store
from tests.fakes import read_recorded_calls, with_call_recording
from tests.support import assert_same_rows, collect_rows, table, write_tables

CORPUS_SCHEMA = "id string, chunk_text string"


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


def run_index_sync(store, corpus, model=HashedWordEmbedder):
    with store.run() as run:
        return dict(
            collect_rows(
                sync_index(
                    run,
                    "index",
                    table(store.spark, list(corpus.items()), CORPUS_SCHEMA),
                    model,
                )
            )
        )


def test_sync_embeds_only_changes_and_removes_stale_records(
    spark, store, tmp_path, tiny_partitions
):
    unchanged = {f"doc/{i}": "same" for i in range(20)}
    run_index_sync(store, unchanged | {"": "old", "é" * 5000: "gone"})
    corpus = unchanged | {"": "edited", "a=b%": "new"}
    model = with_call_recording(HashedWordEmbedder, tmp_path / "calls")
    changes = {"": "replaced", "é" * 5000: "deleted", "a=b%": "inserted"}
    assert (
        run_index_sync(store, corpus, model)
        == dict.fromkeys(unchanged, "unchanged") | changes
    )
    assert store.resolve().metrics == {
        "inserted": 1,
        "replaced": 1,
        "deleted": 1,
        "unchanged": 20,
    }

    assert (
        set(run_index_sync(store, corpus, model).values()) == {"unchanged"}
        and store.resolve().version == 2
    )
    assert sorted(
        text for texts, _ in read_recorded_calls(tmp_path / "calls") for text in texts
    ) == ["edited", "new"]
    fresh_store = Store(spark)
    run_index_sync(fresh_store, corpus)
    assert_same_rows(store.read("index"), fresh_store.read("index"))


def test_model_change_replaces_all_vectors(store):
    run_index_sync(store, {"a": "text"})

    def make_constant_model(value):
        return lambda: lambda texts, role: [[value]] * len(texts)

    with pytest.raises(UnnamedModel):
        run_index_sync(store, {"a": "text"}, make_constant_model(1.0))
    for value in (1.0, 2.0):
        assert run_index_sync(
            store, {"a": "text"}, NamedModel(str(value), make_constant_model(value))
        ) == {"a": "replaced"}
        assert store.read("index").first().vector == [value]


@pytest.mark.parametrize(
    "corpus, queries", [({}, [(1, [1.0] * 64)]), ({"a": "text"}, [])]
)
def test_search_returns_no_rows_for_empty_index_or_queries(
    spark, store, corpus, queries
):
    run_index_sync(store, corpus)
    with store.run() as run:
        prepare_for_search(run, "index")
    assert search_index(
        store,
        "index",
        table(spark, queries, "query_id int, vector array<double>"),
        3,
        0.9,
    ).isEmpty()


def prepared(store, texts):
    run_index_sync(store, {str(i): text for i, text in enumerate(texts)})
    with store.run() as run:
        prepare_for_search(run, "index")


def embed_as_queries(spark, texts):
    return embed(
        table(spark, list(enumerate(texts)), "query_id int, text string"),
        "text",
        HashedWordEmbedder,
        QUERY,
    )


def make_topic_texts(rng, count, topics):
    """Generate synthetic texts, each sampled from one topic's small vocabulary plus one noise token."""
    sampled_topics = (rng.choice(topics) for _ in range(count))
    return [
        " ".join(
            [*(f"t{topic}w{rng.randrange(7)}" for _ in range(9)), f"x{rng.random()}"]
        )
        for topic in sampled_topics
    ]


def run_upsert(store, records, removed=(), model=HashedWordEmbedder):
    spark = store.spark
    with store.run() as run:
        removed_df = table(spark, [(key,) for key in removed], "id string")
        indexes.upsert_index(
            run,
            "index",
            table(spark, list(records.items()), CORPUS_SCHEMA),
            model,
            removed=removed_df,
        )
    return run


def compute_recall(store, corpus, questions, target_recall):
    scores = (
        HashedWordEmbedder()(questions, QUERY)
        @ HashedWordEmbedder()(list(corpus.values()), PASSAGE).T
    )
    results = search_index(
        store, "index", embed_as_queries(store.spark, questions), 10, target_recall
    ).collect()
    assert (
        len({(row.query_id, row.id) for row in results})
        == len(results)
        == 10 * len(questions)
    )
    assert all(row.chunk_text == corpus[row.id] for row in results)
    return np.mean(
        [row.score >= np.sort(scores[row.query_id])[-10] - 1e-6 for row in results]
    )


def fail_on_full_scan(*_):
    raise AssertionError("This step takes a pass over all vectors")


def test_index_stays_searchable_after_many_duplicates_and_full_delete(spark, store):
    corpus = {
        str(i): text
        for i, text in enumerate(make_topic_texts(random.Random(3), 60, range(3)))
    }
    run_upsert(store, corpus)
    duplicates = {f"copy {i}": "same text" if i % 2 else "" for i in range(300)}
    run_upsert(store, duplicates)
    assert compute_recall(store, corpus | duplicates, ["same"], 0.9) == 1
    run_upsert(store, {}, removed=corpus | duplicates)
    assert search_index(
        store, "index", embed_as_queries(spark, ["same"]), 10, 0.9
    ).isEmpty()


def test_upsert_keeps_latest_versions_and_search_rejects_model_mismatch(
    spark, tmp_path, output
):
    def upsert(name, rows, model=HashedWordEmbedder):
        source = write_tables(
            tmp_path / name,
            notes=table(spark, rows, "id int, text string, edition int"),
        )
        options = {"keep": ["edition"], "version": "edition", "model": model}
        return dict(
            collect_rows(
                upsert_text_index(spark, source, output, "i", "notes", **options)
            )
        )

    def search(model):
        results_df = search_text_index(
            spark, str(tmp_path / "a"), output, "i", "asked", model=model, k=5
        )
        return collect_rows(
            results_df.orderBy("rank").select("id", "chunk_text", "edition")
        )

    upsert(
        "a",
        [
            (1, "red fox", 5),
            (2, "owl", 1),
            (2, "old owl", 0),
            (None, "no id", 1),
            (3, None, 1),
        ],
    )
    write_tables(
        tmp_path / "a",
        asked=table(spark, [(1, "fox"), (2, None)], "id int, question string"),
    )
    assert upsert("b", [(1, "stale", 4), (2, "grey owl", 2)]) == {
        "1": "unchanged",
        "2": "replaced",
    }
    other_model = partial(HashedWordEmbedder, 61)
    with pytest.raises(ModelMismatchError):
        search(other_model)
    assert upsert("c", [], other_model) == {"1": "replaced", "2": "replaced"}
    assert search(other_model) == [("1", "red fox", 5), ("2", "grey owl", 2)]
    assert {
        len(row.vector) for row in Store(spark, output).read("i_vectors").collect()
    } == {61}
    with pytest.raises(ModelMismatchError):
        search(HashedWordEmbedder)


def test_search_prunes_partitions_without_matches(spark, store, tiny_partitions):
    texts = ["yes " * i + "no" for i in range(60)]
    prepared(store, texts)
    results_df = search_index(
        store, "index", embed_as_queries(spark, [texts[7]]), 1, None
    )
    assert collect_rows(results_df.select("id", "chunk_text")) == [("7", texts[7])]
    files = set(store.read("index").inputFiles())
    assert len(files) == 8 and len(files & set(results_df.inputFiles())) == 1


def test_listings_are_deduplicated_by_title(spark):
    rows = [
        (9, "left", "Mug", "a", "x"),
        (1, "right", "Mug", None, "y"),
        (0, "right", "Mug", "c", "z"),
    ]
    schema = "id bigint, side string, title string, category string, brand string"
    assert collect_rows(
        build_listing_records(
            table(spark, [*rows, (2, "left", None, "d", "w")], schema)
        )
    ) == [("Mug", "Mug y")]
