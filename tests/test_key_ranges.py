"""Tests for key-range listing, using fake object stores and synthetic keys."""

import hashlib
import uuid
from bisect import bisect_right
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tarnworks.plans.reports.manifest import list_reports
from tarnworks.sources.key_ranges import RangeListing, list_ranges, s3_keys
from tarnworks.streaming.arrivals import ARRIVED, ArrivalLog
from tarnworks.workspace import scratch_table
from tests.fakes import write_folder
from tests.support import table, write_tables

FOLDER = "/uploads"
SEQUENTIAL_KEYS = [f"drop/report-{number:06}.pdf" for number in range(20_000)]
HASHED_KEYS = [hashlib.md5(path.encode()).hexdigest() for path in SEQUENTIAL_KEYS]
EDGE_CASE_KEYS = [
    "a",
    "a b",
    "a%20b",
    "a/b",
    "a0",
    "b" * 900,
    "b" * 900 + "c",
    "é",
    "語",
    "￿",
    "😀",
    "😀😀",
]


def make_fake_key_scan(paths, trace_dir=None):
    """Return a ``KeyScan`` over ``paths`` that logs each request's task and key count to ``trace_dir``, if set."""
    sorted_paths = sorted(paths)

    def scan_keys(_, after):
        context, key_count = TaskContext.get(), 0
        try:
            for key_count, path in enumerate(
                sorted_paths[bisect_right(sorted_paths, after) :], start=1
            ):
                yield path, len(path)
        finally:
            if trace_dir is not None:
                trace_dir.mkdir(exist_ok=True)
                (trace_dir / uuid.uuid4().hex).write_text(
                    f"{context.stageId()} {context.partitionId()} {key_count}"
                )

    return scan_keys


def read_recorded_requests(trace_dir):
    return [tuple(map(int, path.read_text().split())) for path in trace_dir.iterdir()]


def collect_paths(files):
    return sorted(row.file_path for row in files.collect())


@pytest.mark.parametrize(
    "paths", [SEQUENTIAL_KEYS, HASHED_KEYS], ids=["numbered", "hashed"]
)
def test_flat_folder_is_split_across_tasks_and_relisted_in_one_stage(
    spark, tmp_path, paths
):
    files, ranges = list_ranges(
        spark, FOLDER, RangeListing(make_fake_key_scan(paths, tmp_path / "first"), 200)
    )
    assert collect_paths(files) == sorted(paths)
    requests, keys_per_task = read_recorded_requests(tmp_path / "first"), Counter()
    for stage_id, partition_id, key_count in requests:
        keys_per_task[stage_id, partition_id] += key_count
    assert max(key_count for *_, key_count in requests) == 400
    assert max(keys_per_task.values()) < len(paths) / 4
    assert len({stage_id for stage_id, _ in keys_per_task}) <= 4

    files, _ = list_ranges(
        spark,
        FOLDER,
        RangeListing(make_fake_key_scan(paths, tmp_path / "second"), 200),
        ranges,
    )
    assert collect_paths(files) == sorted(paths)
    requests = read_recorded_requests(tmp_path / "second")
    assert len({stage_id for stage_id, *_ in requests}) == 1
    assert len(requests) <= 2 * len(paths) / 200


@pytest.mark.parametrize("paths", [[], EDGE_CASE_KEYS], ids=["empty", "odd"])
def test_ranges_cover_every_key_once_and_files_exclude_folder_markers(spark, paths):
    files, ranges = list_ranges(
        spark, FOLDER, RangeListing(make_fake_key_scan([*paths, "a/"]), 2)
    )
    assert sorted(map(tuple, files.collect())) == sorted(
        (path, len(path)) for path in paths
    )
    sorted_ranges = sorted(ranges.collect(), key=lambda row: row.after)
    assert ["", *(row.upto for row in sorted_ranges)] == [
        *(row.after for row in sorted_ranges),
        None,
    ]
    assert sum(row.size for row in sorted_ranges) == len(paths) + 1


def test_idle_ranges_back_off_and_late_file_is_found_within_max_backoff(spark):
    initial_keys = SEQUENTIAL_KEYS[:600]
    late_key = "drop/report-000007b.pdf"
    newest_key = "drop/report-999999.pdf"
    known_ranges, listings = None, []
    for paths in (
        initial_keys,
        initial_keys,
        [*initial_keys, late_key, newest_key],
        [*initial_keys, late_key, newest_key],
    ):
        files, ranges = list_ranges(
            spark,
            FOLDER,
            RangeListing(make_fake_key_scan(paths), 100, longest_pause=1),
            known_ranges,
        )
        known_ranges = scratch_table(ranges)
        listings.append(collect_paths(files))
    assert listings[0] == listings[1] == initial_keys
    assert (
        newest_key in listings[2]
        and late_key not in listings[2]
        and len(listings[2]) <= 101
    )
    assert late_key in listings[3]


def test_listing_fails_on_unsorted_keys(spark):
    with pytest.raises(Exception, match="in order"):
        list_ranges(spark, FOLDER, RangeListing(lambda *_: iter([("b", 1), ("a", 1)])))


def test_arrival_log_records_each_listed_file_once(spark, output):
    for paths, expected in (
        (["b", "d", "f"], ["b", "d", "f"]),
        (["a", "b", "d", "e", "f"], ["a", "e"]),
    ):
        log = ArrivalLog(
            spark, FOLDER, output, RangeListing(make_fake_key_scan(paths), 2)
        )
        log.discover()
        assert collect_paths(log.store.read(ARRIVED)) == expected


def test_range_listing_and_folder_listing_produce_same_manifest(spark, tmp_path):
    names = [
        "2022 Q1 AC.pdf",
        "old/2021 Q4 AC.pdf",
        "old/2021 Q4 ZZ.pdf",
        "scan.pdf",
        "notes.txt",
    ]
    folder = write_folder(tmp_path / "uploads", dict.fromkeys(names, b""))
    companies = table(spark, [("ac", "Acme")], "code string, company string")
    source = write_tables(tmp_path / "raw", report_companies=companies)
    range_manifest = list_reports(
        spark, source, folder, RangeListing(make_fake_key_scan(names), 2)
    )
    assert sorted(range_manifest.collect()) == sorted(
        list_reports(spark, source, folder).collect()
    )


@pytest.mark.parametrize(
    "folder, prefix", [("s3://lake/up%20loads/", "up loads/"), ("s3://lake", "")]
)
def test_s3_keys_paginates_with_prefix_and_start_after(monkeypatch, folder, prefix):
    def paginate(**request):
        assert request == {
            "Bucket": "lake",
            "Prefix": prefix,
            "StartAfter": f"{prefix}a",
        }
        return [{"Contents": [{"Key": f"{prefix}b/c.pdf", "Size": 3}]}, {}]

    client = SimpleNamespace(
        get_paginator={"list_objects_v2": SimpleNamespace(paginate=paginate)}.get
    )
    monkeypatch.setattr("tarnworks.sources.key_ranges._s3_client", lambda: client)
    assert list(s3_keys(folder, "a")) == [("b/c.pdf", 3)]
