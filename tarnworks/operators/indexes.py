"""Build, sync, upsert into and search persisted vector indexes of text.

An index is a keyed table with an ``id`` (any string), a ``chunk_text``, any other columns, a ``digest`` of those
columns and the model name, and the text's ``vector``. It is tied to one embedding model, whose name is stored with it.
Once an index is partitioned into cells, every change also updates the cells, so every version is searchable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from tarnworks.concurrency import spread
from tarnworks.models import PASSAGE, QUERY, EmbeddingModel, model_name
from tarnworks.operators.cell_upkeep import CellStore
from tarnworks.operators.inference import CallPolicy, embed
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.operators.upserts import KeyedTable, latest_per_key
from tarnworks.sources.store import Run, Store
from tarnworks.sources.tables import create_summary_table
from tarnworks.workspace import scratch_table

INSERTED, REPLACED, DELETED, UNCHANGED = ACTIONS = (
    "inserted",
    "replaced",
    "deleted",
    "unchanged",
)


class ModelMismatchError(ValueError):
    """Raised when the query model differs from the index's model, since their vectors are not comparable."""


def sync_index(
    run: Run,
    index: str,
    corpus: DataFrame,
    model: EmbeddingModel,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Stage the changes that make ``index`` match a full rebuild from ``corpus``. Return the ``action`` for each id.

    ``corpus`` must have a unique, non-null ``id`` and a non-null ``chunk_text``. Only new and changed records are
    embedded, and none if they already have a ``vector`` from :func:`with_vectors`. Nothing is staged if nothing changed.
    """
    return _stage_index_changes(
        run,
        index,
        corpus,
        run.store.read(index) if run.store.exists(index) else None,
        model,
        policy,
    )


def upsert_index(
    run: Run,
    index: str,
    records: DataFrame,
    model: EmbeddingModel,
    policy: CallPolicy = CallPolicy(),
    version: str | None = None,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Stage an upsert of ``records`` into a searchable ``index``, and a delete of each ``id`` in ``removed``.

    Returns the ``action`` for each id. Incoming and existing records are deduplicated by id, keeping the highest value
    in the ``version`` column and preferring incoming records on ties. Records with a null ``id`` or ``chunk_text`` are
    skipped. Only the affected partitions are read and only changed records are embedded, unless ``model`` differs from
    the index's model, in which case all records are re-embedded.
    """
    store, columns = run.store, records.columns
    candidates = records.dropna(subset=["id", "chunk_text"]).withColumn(
        "_is_new", lit(True)
    )
    removed = (records.limit(0) if removed is None else removed).select("id")
    existing = None
    if store.exists(index):
        candidates = scratch_table(candidates)
        ids = materialize_for_join(candidates.select("id").union(removed).distinct())
        affected = keyed_join(
            KeyedTable(index, ["id"]).around(store, ids), ids, ["id"], "left_semi"
        )
        existing = (
            affected
            if get_index_model_name(store, index) == model_name(model)
            else store.read(index)
        )
        candidates = candidates.union(existing.select(*columns, lit(False)))
    order = [
        *([desc_nulls_last(version)] if version else []),
        desc("_is_new"),
        xxhash64(*columns),
    ]
    latest = keyed_join(
        latest_per_key(candidates, ["id"], order), removed, ["id"], "left_anti"
    ).select(*columns)
    actions = _stage_index_changes(run, index, latest, existing, model, policy)
    prepare_for_search(run, index)
    return actions


def with_vectors(
    store: Store,
    index: str,
    corpus: DataFrame,
    model: EmbeddingModel,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Add a ``vector`` for each ``chunk_text``, reusing the one in ``index`` if still valid and embedding the rest.

    ``corpus`` may have more columns than the index.
    """
    if not store.exists(index):
        return embed(corpus, "chunk_text", model, PASSAGE, policy)
    existing = store.read(index)
    hashed = _with_digest(corpus, model, existing.columns)
    joined = scratch_table(
        hashed.join(existing.select("id", "digest", "vector"), ["id", "digest"], "left")
    )
    embedded = embed(
        joined.filter(isnull("vector")).drop("vector"),
        "chunk_text",
        model,
        PASSAGE,
        policy,
    )
    return (
        joined.filter(isnotnull("vector"))
        .unionByName(embedded)
        .select(*corpus.columns, "vector")
    )


def prepare_for_search(run: Run, index: str) -> None:
    """Stage the cells of ``index``, including this run's changes, unless they are up to date or already staged."""
    cells = CellStore(index)
    if not cells.are_current(run.store) and not any(
        write.table == cells.cells for write in run.writes
    ):
        cells.lay_out(run)


def get_index_model_name(store: Store, index: str) -> str | None:
    """Return the name of the model that produced the index's vectors, or None if none is stored."""
    return (
        store.read(f"{index}_model").first().name
        if store.exists(f"{index}_model")
        else None
    )


def embed_queries(
    store: Store,
    index: str,
    queries: DataFrame,
    text_col: str,
    model: EmbeddingModel,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Embed ``text_col`` as a query ``vector`` for searching ``index``.

    Raises :class:`ModelMismatchError` before any model call if the index was built with a different model.
    """
    expected = get_index_model_name(store, index)
    if store.exists(index) and expected != model_name(model):
        raise ModelMismatchError(
            f"{index} holds vectors of {expected}, so it can't be searched with {model_name(model)}"
        )
    return embed(queries, text_col, model, QUERY, policy)


def calibrate_search(
    store: Store, index: str, queries: DataFrame, k: int, recall: float
) -> DataFrame:
    """Measure the fraction of cells a search must probe on representative ``queries``, and publish it for later use.

    Returns the ``k``, ``recall`` and ``reach`` of all calibrations. They stay valid until much of the index changes.
    """
    return CellStore(index).calibrate(store, queries, k, recall)


def search_index(
    store: Store, index: str, queries: DataFrame, k: int, recall: float | None
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``score`` and the record for the top ``k`` matches of each query.

    ``queries`` has a ``query_id`` and a ``vector``. The search is exact unless a target ``recall`` is given. Approximate
    search uses an earlier calibration, so no query is scored against all vectors. Only ids and vectors are shuffled,
    and text is read only from the partitions that contain matches.
    """
    matches = materialize_for_join(CellStore(index).search(store, queries, k, recall))
    return keyed_join(
        KeyedTable(index, ["id"]).around(store, matches).drop("digest", "vector"),
        matches,
        ["id"],
    )


def _stage_index_changes(
    run: Run,
    index: str,
    corpus: DataFrame,
    existing: DataFrame | None,
    model: EmbeddingModel,
    policy: CallPolicy,
) -> DataFrame:
    """Stage the changes that replace the ``existing`` rows of an index with ``corpus``."""
    store = run.store
    table = KeyedTable(index, ["id"])
    cells = CellStore(index)
    records = _with_digest(corpus, model)
    same_model = get_index_model_name(store, index) == model_name(model)

    def ensure_vectors(df: DataFrame) -> DataFrame:
        df = (
            df
            if "vector" in corpus.columns
            else embed(df, "chunk_text", model, PASSAGE, policy)
        )
        return df.select(
            *(column for column in records.columns if column != "vector"), "vector"
        )

    if not same_model:
        run.replace(
            f"{index}_model",
            create_summary_table(store.spark, [(model_name(model),)], "name string"),
        )
    if existing is None:
        table.replace(run, ensure_vectors(records))
        diff = run.read(index).withColumn("action", lit(INSERTED))
        counts = {INSERTED: run.rows_written(index)}
    else:
        digests = existing.select("id", col("digest").alias("stored_digest"))
        action = when(isnull("stored_digest"), INSERTED).when(isnull("digest"), DELETED)
        action = action.when(col("digest") != col("stored_digest"), REPLACED).otherwise(
            UNCHANGED
        )
        diff = scratch_table(
            records.join(digests, "id", "full").withColumn("action", action), "action"
        )
        counts = dict(diff.groupBy("action").count().collect())
        if counts.keys() - {UNCHANGED}:
            upserts = scratch_table(
                ensure_vectors(
                    spread(diff.filter(col("action").isin(INSERTED, REPLACED)))
                )
            )
            stale_ids = diff.filter(col("action").isin(REPLACED, DELETED)).select("id")
            table.upsert(run, upserts, removed=stale_ids)
            if cells.are_current(store) and same_model:
                cells.revise(
                    run, upserts, keyed_join(existing, stale_ids, ["id"], "left_semi")
                )
            elif cells.are_current(store):
                cells.lay_out(run)
    run.report(**{action: counts.get(action, 0) for action in ACTIONS})
    return diff.select("id", "action")


def _with_digest(
    corpus: DataFrame, model: EmbeddingModel, columns: list[str] | None = None
) -> DataFrame:
    record_json = to_json(
        struct(*sorted(set(columns or corpus.columns) - {"digest", "vector"}))
    )
    return corpus.withColumn("digest", md5(concat(lit(model_name(model)), record_json)))
