"""Tests for the file upload streaming source."""

import os
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from tarnworks.plans.reports.statements import STATEMENTS
from tarnworks.sources.store import Store
from tarnworks.streaming.arrivals import ArrivalLog
from tarnworks.streaming.reports import follow_report_uploads
from tests.fakes import pdf, write_folder
from tests.support import table, write_tables

REPORT_PDF = pdf("Net income | Year | 2022 | 5")


@pytest.fixture
def lookup(spark, tmp_path):
    companies_df = table(spark, [("ac", "Acme")], "code string, company string")
    return write_tables(tmp_path / "raw", report_companies=companies_df)


def test_batch_replay_is_deterministic_and_late_or_empty_files_are_ingested_once(
    spark, tmp_path
):
    initial_files = {f"{i}.pdf": b"x" * i for i in range(40)}
    batches = []
    log = ArrivalLog(
        spark,
        write_folder(tmp_path / "up loads", initial_files),
        str(tmp_path / "the log"),
    )

    def process_batch(batch_df, batch_id):
        batches.append(
            (batch_id, batch_df.withColumn("task", spark_partition_id()).collect())
        )
        if len(batches) == 1:
            raise OSError("power cut")

    def process_available_files():
        log.discover()
        query = (
            log.stream()
            .writeStream.foreachBatch(process_batch)
            .start(checkpointLocation=str(tmp_path / "checkpoint"))
        )
        query.processAllAvailable()
        query.stop()

    with pytest.raises(Exception, match="power cut"):
        process_available_files()
    write_folder(tmp_path / "up loads", {"archive/2001/late.pdf": b""})
    os.utime(tmp_path / "up loads/archive/2001/late.pdf", (1e9, 1e9))
    process_available_files()
    contents = [
        (batch_id, sorted(row[:2] for row in rows)) for batch_id, rows in batches
    ]
    assert contents == [(0, sorted(initial_files.items()))] * 2 + [
        (1, [("archive/2001/late.pdf", b"")])
    ]
    assert len({row.task for row in batches[1][1]}) == min(
        spark.sparkContext.defaultParallelism, 40
    )


def test_notification_mode_skips_directory_listing(
    spark, lookup, tmp_path, output, monkeypatch
):
    monkeypatch.delattr("tarnworks.streaming.arrivals.list_changes")
    folder = write_folder(
        tmp_path / "uploads",
        {"2022 Q1 AC.pdf": REPORT_PDF, "2022 Q2 AC.pdf": REPORT_PDF},
    )
    write_tables(
        tmp_path / "raw",
        events=table(spark, [("2022 Q2 AC.pdf",)] * 2 + [(None,)], "file_path string"),
    )
    for _ in range(2):
        follow_report_uploads(spark, lookup, folder, output, notifications="events")
    assert [
        row.report_quarter for row in Store(spark, output).read(STATEMENTS).collect()
    ] == [2]


def test_running_stream_discovers_new_uploads(spark, lookup, tmp_path, output):
    folder = write_folder(tmp_path / "uploads", {"notes.txt": b""})
    store = Store(spark, output)
    query = follow_report_uploads(spark, lookup, folder, output, every="2 seconds")
    try:
        write_folder(tmp_path, {"draft": REPORT_PDF})
        os.link(tmp_path / "draft", tmp_path / "uploads/2022 Q1 AC.pdf")
        deadline = time.monotonic() + 180
        while (
            query.isActive
            and not store.exists(STATEMENTS)
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert store.read(STATEMENTS).count() == 1
