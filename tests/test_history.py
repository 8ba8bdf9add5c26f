"""Tests for snapshots, audits, restores and maintenance of published tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tarnworks.operators.quality import QualityError, no_nulls
from tarnworks.plans.audits import versions
from tarnworks.plans.trips.snapshots import (
    SNAPSHOT_TABLE,
    pickups_as_of,
    snapshot_trips,
    trip_totals_as_of,
)
from tarnworks.plans.trips.tables import TRIP_SCHEMA
from tarnworks.sources import filesystem, runlog
from tarnworks.sources.store import NotPublished, Store
from tests.support import assert_same_rows, collect_rows, table, write_tables


def test_reports_on_earlier_labeled_failed_and_restored_snapshots(
    spark, tmp_path, output
):
    trips = [{"file_month": "2022-01", "pulocationid": 7, "trip_time": 60}] * 2 + [
        {"file_month": "2022-02"}
    ]
    source = write_tables(
        tmp_path / "source", taxi_trips=table(spark, trips, TRIP_SCHEMA)
    )
    snapshot_trips(spark, source, output, 1, before_month="2022-01", author="ann")
    snapshot_trips(
        spark, source, output, 2, before_month="2022-02", job_id="february", author="bo"
    )
    versions.label_version(spark, output, "compliant")
    snapshot_trips(spark, source, output, 3, author="ann")
    with pytest.raises(QualityError):
        snapshot_trips(
            spark, source, output, 4, author="ann", checks=[no_nulls("trip_time")]
        )

    refs = {
        "now": {},
        "first": {"run_id": 1},
        "labeled": {"label": "compliant"},
        "failed": {"run_id": 4},
    }
    expected_totals = [("now", 3, 3, 120), ("first", 1, 0, 0), ("labeled", 2, 2, 120)]
    assert_same_rows(trip_totals_as_of(spark, output, refs), expected_totals)
    expected_pickups = [("now", 7, 3, 2), ("now", None, 3, 1), ("labeled", 7, 2, 2)]
    assert_same_rows(pickups_as_of(spark, output, refs), expected_pickups)
    with pytest.raises(NotPublished):
        pickups_as_of(spark, output, {"failed": {"run_id": 4}})

    lookups = {"ann": {"author": "ann"}, "job": {"job_id": "february"}}
    runs_df = versions.look_up_runs(spark, output, SNAPSHOT_TABLE, lookups).drop(
        "job_id"
    )
    assert_same_rows(
        runs_df,
        [("ann", 1, 3, "ann", 3), ("ann", 2, 1, "ann", 0), ("job", 1, 2, "bo", 2)],
    )

    restored_df = versions.roll_back(spark, output, SNAPSHOT_TABLE, "compliant").select(
        "version", "message", "run_id"
    )
    assert collect_rows(restored_df) == [(4, "Revert to tag compliant", 2)] * 2
    statuses = [run.status for run in versions.run_log(spark, output).collect()]
    assert statuses == [
        "published",
        "failed",
        "published",
        "labeled",
        "published",
        "published",
    ]


def test_time_travel_queries_and_version_diffs(spark, output):
    for rows in ([("a", 1), (None, 2)], [("a", 1), (None, 3)]):
        Store(spark, output).replace("t", table(spark, rows, "key string, n int"))
    statement = "SELECT sum(n) FROM {t} WHERE n >= :least"
    params = {"least": 2}
    assert collect_rows(
        versions.query_published(spark, output, statement, parameters=params)
    ) == [(3,)]
    assert collect_rows(
        versions.query_published(spark, output, statement, {"version": 1}, params)
    ) == [(2,)]
    assert collect_rows(
        versions.compare_versions(spark, output, "t", ["key"], old=1)
    ) == [(None, "changed", 2, 3)]


@pytest.mark.parametrize("partition_by, files", [(None, 1), ("part", 2)])
def test_compaction_preserves_rows_and_earlier_versions(
    spark, output, partition_by, files
):
    store = Store(spark, output)
    df = spark.range(8).withColumn("part", when(col("id") > 3, 1))
    for _ in range(3):
        with store.run() as run:
            run.append("t", df, partition_by)
    versions.compact_table(spark, output, "t")
    assert len(store.read("t").inputFiles()) == files and store.last_change("t") == 3
    assert_same_rows(store.read("t"), collect_rows(df) * 3)
    assert_same_rows(store.read("t", 1), df)


def test_long_run_log_loads_from_checkpoint_and_preserves_history(
    spark, output, monkeypatch
):
    writer = Store(spark, output)
    with writer.run("first") as run:
        run.replace("t", spark.range(1))
    writer.label("é")
    writer.replace("t", spark.range(2))
    for _ in range(4 * runlog.CHECKPOINT_INTERVAL):
        writer.restore("t", writer.resolve().version, "Again")

    paths_read = []
    original_read_text = filesystem.read_text
    monkeypatch.setattr(
        filesystem,
        "read_text",
        lambda session, path: paths_read.append(path)
        or original_read_text(session, path),
    )
    with monkeypatch.context() as patch:
        patch.delattr(runlog.RunLog, "table")
        reader = Store(spark, output)
        assert reader.read("t").count() == 2 and len(paths_read) == 4
    assert (
        reader.resolve(job_id="first") == reader.resolve(label="é")
        and reader.find(job_id="none") is None
    )
    assert reader.read("t", 1).count() == 1


def test_tiered_compaction_keeps_appends_restorable(spark, output, monkeypatch):
    monkeypatch.setattr("tarnworks.sources.store.APPENDS_PER_MERGE", 2)
    store = Store(spark, output)
    for i in range(7):
        with store.run() as run:
            run.append("t", spark.range(i, i + 1))
        store.merge_appends("t")
    assert [write.rows for write in store.live_writes("t")] == [4, 2, 1]
    store.restore("t", store.resolve().version - 1, "Undo")
    assert_same_rows(store.read("t"), spark.range(6))


def test_empty_run_creates_no_output(spark, output):
    with Store(spark, output).run():
        pass
    assert not Path(output).exists()
