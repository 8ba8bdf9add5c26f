"""Tests for Store publishing, failure handling, versioning and upserts."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tarnworks.operators.quality import QualityError, enforce_checks, no_nulls
from tarnworks.operators.upserts import KeyedTable
from tarnworks.sources.history import publish_version, list_published_runs
from tarnworks.sources.store import NotPublished, Store
from tarnworks.sources.tables import SchemaMismatch
from tests.support import assert_same_rows, collect_rows, table

TOTALS_SCHEMA = "key string, total bigint"


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_run_publishes_tables_atomically(spark, store):
    reader = Store(spark, store.location)
    with store.run() as run:
        assert ids(run.replace("a", spark.range(2))) == [0, 1]
        run.replace("b", spark.range(3))
        assert not reader.exists("a")
    assert (ids(reader.read("a")), ids(reader.read("b"))) == ([0, 1], [0, 1, 2])


def test_failed_run_publishes_nothing_and_can_be_inspected(spark, store):
    store.replace("a", spark.range(2))
    with pytest.raises(Exception, match="broken row"), store.run(
        job_id="nightly"
    ) as run:
        run.replace("a", spark.range(5))
        run.replace(
            "b",
            spark.range(1).select(raise_error("broken row").cast("int").alias("id")),
        )
    failed_run = store.log.latest()
    assert (failed_run.status, failed_run.version, store.find(job_id="nightly")) == (
        "failed",
        None,
        None,
    )
    assert ids(store.read("a")) == [0, 1] and not store.exists("b")
    assert ids(store.inspect(failed_run, "a")) == [0, 1, 2, 3, 4]


def test_materialization_strategies(spark, store):
    for start in (0, 10):
        with store.run() as run:
            for name, strategy in (
                ("replaced", "replace"),
                ("appended", "append"),
                ("transient", None),
            ):
                assert ids(
                    run.materialize(name, spark.range(start, start + 1), strategy)
                ) == [start]
    assert (ids(store.read("replaced")), ids(store.read("appended"))) == ([10], [0, 10])
    assert not (Path(store.location) / "transient").exists()
    with pytest.raises(ValueError, match="Unknown strategy"):
        store.run().materialize("other", spark.range(1), "merge")


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(SchemaMismatch, match="id is string, expected bigint"):
        store.run().append("a", table(spark, [("x",)], "id string"))


def test_version_history_with_labels_failed_audit_and_restore(spark, store):
    def read_run_ids(version=None):
        return {row.run_id for row in store.read("t", version).collect()}

    first_run = publish_version(store, "t", spark.range(1), run_id=1, author="ann")
    publish_version(store, "t", spark.range(2), run_id=2, author="bo")
    store.label("compliant", first_run.version)
    assert read_run_ids() == {2}
    assert (
        read_run_ids(store.resolve(job_id=first_run.job_id).version)
        == read_run_ids(store.resolve(label="compliant").version)
        == {1}
    )

    with pytest.raises(QualityError):
        audits = [lambda df: enforce_checks(df, [no_nulls("id")])]
        publish_version(
            store, "t", table(spark, [(None,)], "id bigint"), run_id=5, audits=audits
        )
    assert read_run_ids() == {2} and store.find(run_id=5) is None

    files_before = set(Path(store.location).rglob("*.parquet"))
    restore_run = store.restore(
        "t", first_run.version, "Back to compliant", author="ann"
    )
    assert (
        restore_run.version,
        restore_run.message,
        read_run_ids(),
        read_run_ids(2),
    ) == (3, "Back to compliant", {1}, {2})
    assert set(Path(store.location).rglob("*.parquet")) == files_before

    ann_runs_df = list_published_runs(store, "t", author="ann").select(
        "rank", "version", "run_id", "row_count"
    )
    assert collect_rows(ann_runs_df) == [(1, 3, 1, 1), (2, 1, 1, 1)]
    assert list_published_runs(store, "t", job_id=first_run.job_id).count() == 1
    assert list_published_runs(store, "other").count() == 0


def test_unknown_table_version_or_label_raises(spark, store):
    store.replace("t", spark.range(1))
    for lookup in (
        lambda: store.read("other"),
        lambda: store.read("t", 2),
        lambda: store.resolve(label="none"),
    ):
        with pytest.raises(NotPublished):
            lookup()


def test_query_reads_latest_or_requested_version(spark, store):
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(9))
    statement = "SELECT count(*) FROM {t} WHERE id >= :least"
    assert collect_rows(store.query(statement, parameters={"least": 1})) == [(8,)]
    assert collect_rows(store.query(statement, version=1, parameters={"least": 1})) == [
        (2,)
    ]


def test_existing_log_entry_is_never_overwritten(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(FileExistsError):
        Store(spark, store.location).log.append(store.resolve())


def test_upsert_scales_partition_count_and_rewrites_only_affected_partitions(
    spark, store, tiny_partitions
):
    keyed_table = KeyedTable("t", ["key"])
    expected = {}

    def upsert_and_verify(records):
        with store.run() as run:
            assert keyed_table.upsert(
                run, table(spark, list(records.items()), TOTALS_SCHEMA)
            ) == len(records)
        expected.update(records)
        assert_same_rows(store.read("t"), expected.items())
        return run.writes[-1]

    upsert_and_verify({"doc-a": 1, None: 2})
    for size, partitions in ((20, 4), (200, 32)):
        upsert_and_verify({f"key {number}": size for number in range(size)})
        assert (
            upsert_and_verify({"doc-a": size}).partition_by == f"_part_of_{partitions}"
        )
        assert upsert_and_verify({None: size}).rows <= 16
    assert upsert_and_verify({}).rows == 0
    store.compact("t")
    assert len(upsert_and_verify({"doc-a": 0}).partitions) == 1


def test_upsert_deletes_rows_even_when_partition_becomes_empty(
    spark, store, tiny_partitions
):
    keyed_table = KeyedTable("t", ["key"])
    df = table(spark, [(str(number), number) for number in range(30)], TOTALS_SCHEMA)
    for updates_df, deletes_df in ((df, None), (df.limit(0), df.filter("total > 0"))):
        with store.run() as run:
            keyed_table.upsert(run, updates_df, deletes_df)
    assert (
        collect_rows(store.read("t")) == [("0", 0)] and store.read("t", 1).count() == 30
    )


def test_restore_partially_rewritten_table(spark, store, tiny_partitions):
    unchanged_rows = [(str(number), 0) for number in range(20)]
    for rows in (
        [("a", 1), ("b", None), *unchanged_rows],
        [("a", 5), ("c", 1)],
        [("b", 7)],
    ):
        with store.run() as run:
            KeyedTable("t", ["key"]).add_totals(run, table(spark, rows, TOTALS_SCHEMA))
    assert_same_rows(store.read("t"), [("a", 6), ("b", 7), ("c", 1), *unchanged_rows])
    store.restore("t", 2, "Undo")
    assert_same_rows(
        store.read("t"), [("a", 6), ("b", None), ("c", 1), *unchanged_rows]
    )
