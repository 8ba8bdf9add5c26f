"""Test that streaming results match batch results regardless of arrival order or crashes."""

import os
import random
import time
from datetime import timedelta

import pytest

from tarnworks.operators.joins import key_range_filter
from tarnworks.plans.amounts.product import AMOUNT_SCHEMA, daily_amount_stats
from tarnworks.plans.forum.threads import ANSWER_SCHEMA, QUESTION_SCHEMA
from tarnworks.plans.shop import metrics
from tarnworks.plans.shop.events import (
    DATE_COLUMN,
    EVENT_SCHEMA,
    EVENTS_TABLE,
    clean_events,
    shop_initial_load,
)
from tarnworks.plans.trips.tables import TRIP_SCHEMA
from tarnworks.sources.store import Run, Store
from tarnworks.streaming.amounts import RUNNING_STATS_TABLE, follow_amounts
from tarnworks.streaming.first_seen import SeenKeyStore
from tarnworks.streaming.forum import LIVE_THREADS, follow_forum
from tarnworks.streaming.shop import ingest_events, refresh_brand_metrics, refresh_cycle
from tarnworks.streaming.trips import ZONE_WAITING_TIMES_TABLE, follow_zone_waits
from tests.support import assert_same_rows, final_plan, table, utc, write_tables


def random_events(seed, count=50, hours=(0, 1, 30, None)):
    """Generate events with low-cardinality hours, brands and sessions so that keys overlap across batches."""
    rng = random.Random(seed)
    return [
        {
            "event_time": (
                None
                if (hour := rng.choice(hours)) is None
                else utc("2020-01-15") + timedelta(hours=hour)
            ),
            "event_type": rng.choice(
                ["view", "view", "view", "cart", "purchase", None]
            ),
            "product_id": rng.choice([1, None]),
            "brand": rng.choice(["a", "b", "c", "", None]),
            "price": rng.choice([1.005, -2.5, None]),
            "user_session": rng.choice(["s", "t", "u", "", None]),
        }
        for _ in range(count)
    ]


def assert_equals_rebuild(spark, output, raw_events):
    store = Store(spark, output)
    events_df = clean_events(table(spark, raw_events, EVENT_SCHEMA))
    assert_same_rows(store.read(EVENTS_TABLE).drop(DATE_COLUMN), events_df)
    assert_same_rows(
        store.read(metrics.PURCHASE_SESSIONS_TABLE), metrics.count_purchases(events_df)
    )
    assert_same_rows(
        store.read(metrics.HOURLY_METRICS_TABLE),
        metrics.hourly_brand_metrics(events_df),
    )
    assert_same_rows(
        store.read(metrics.BRAND_METRICS_TABLE),
        metrics.rank_brands(metrics.brand_totals(events_df)),
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that appends rows to a landing directory as a new file and returns the directory path."""

    def write_landing_file(rows, schema, name="landing"):
        table(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name), mode="append"
        )
        return str(tmp_path / name)

    return write_landing_file


def run_with_crash(monkeypatch, job, after_publishing):
    """Run a job with a failure injected immediately before or after it publishes its batch."""
    original_publish = Run.publish

    def failing_publish(run):
        if after_publishing:
            original_publish(run)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Run, "publish", failing_publish)
        job()


def test_incremental_refresh_matches_full_rebuild_after_crashes(
    spark, land, output, monkeypatch, tiny_partitions
):
    raw_events = []
    for seed, crash_after_publish in enumerate((None, True, False, None)):
        raw_events += random_events(seed)
        landing = land(random_events(seed), EVENT_SCHEMA)
        if crash_after_publish is not None:
            run_with_crash(
                monkeypatch,
                lambda: refresh_cycle(spark, landing, output),
                after_publishing=crash_after_publish,
            )
        refresh_cycle(spark, landing, output)
        assert_equals_rebuild(spark, output, raw_events)
    refresh_cycle(spark, landing, output)
    assert Store(spark, output).resolve().version == 4


def test_refresh_includes_events_ingested_by_other_jobs(spark, land, tmp_path, output):
    history = write_tables(
        tmp_path / "history", shop_events=table(spark, random_events(1), EVENT_SCHEMA)
    )
    shop_initial_load(spark, history, output)
    batches = [
        random_events(2),
        random_events(3),
        random_events(4),
        random_events(5, hours=[30]),
    ]
    for job, batch in zip(
        (refresh_cycle, ingest_events, refresh_cycle, refresh_cycle), batches
    ):
        job(spark, land(batch, EVENT_SCHEMA), output)
    assert_equals_rebuild(spark, output, sum(batches, random_events(1)))
    rewritten_partitions = {
        name
        for write in Store(spark, output).resolve().writes
        for name in write.partitions
    }
    assert rewritten_partitions == {"event_date=2020-01-16"}


def measure_batch_io(spark, output, monkeypatch, job):
    """Run a single-batch job and return the number of rows it reads from and writes to the store."""
    read_dfs, original_read = [], Store.read_or_empty
    with monkeypatch.context() as patch:
        patch.setattr(
            Store,
            "read_or_empty",
            lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
        )
        patch.delattr(Store, "read")
        job()
    return sum(df.count() for df in read_dfs), sum(
        write.rows for write in Store(spark, output).resolve().writes
    )


@pytest.mark.parametrize("hours", [30, 240])
def test_shop_batch_io_is_bounded_as_history_grows(
    spark, land, output, monkeypatch, tiny_partitions, hours
):
    def make_purchase(hour, session):
        event_time = utc("2020-01-15") + timedelta(hours=hour)
        return {
            "event_time": event_time,
            "event_type": "purchase",
            "brand": "a",
            "user_session": session,
        }

    history = [make_purchase(hour, str(hour)) for hour in range(hours)]
    batch = [make_purchase(3, "3"), make_purchase(3, "new")]
    refresh_cycle(spark, land(history, EVENT_SCHEMA), output)
    landing = land(batch, EVENT_SCHEMA)
    rows_read, rows_written = measure_batch_io(
        spark, output, monkeypatch, lambda: refresh_cycle(spark, landing, output)
    )
    assert rows_read < 80 and rows_written < 40
    assert_equals_rebuild(spark, output, history + batch)


@pytest.mark.parametrize("sessions", [300, 3000])
def test_sparse_batch_accesses_only_its_own_session_keys(
    spark, land, tmp_path, output, monkeypatch, sessions
):
    def make_purchases(session_ids):
        base_event = {"event_type": "purchase", "product_id": 1}
        return [
            base_event | {"brand": "ab"[i % 2], "user_session": str(i)}
            for i in session_ids
        ]

    def run_cycle():
        ingest_events(spark, landing, output, refresh=[refresh_brand_metrics])

    history = make_purchases(range(sessions))
    batch = make_purchases([*range(0, sessions, sessions // 100), *range(-40, 0)]) * 3
    shop_initial_load(
        spark,
        write_tables(tmp_path / "raw", shop_events=table(spark, history, EVENT_SCHEMA)),
        output,
    )
    landing = land(history[:1], EVENT_SCHEMA)
    run_cycle()
    land(batch, EVENT_SCHEMA)
    queries, original_start = [], SeenKeyStore._start
    monkeypatch.setattr(
        SeenKeyStore,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    rows_read, _ = measure_batch_io(spark, output, monkeypatch, run_cycle)

    (progress,) = queries[0].recentProgress
    state = progress.stateOperators[0]
    assert (rows_read, progress.numInputRows, state.numRowsUpdated) == (2, 140, 40)
    totals_df = metrics.brand_totals(
        clean_events(table(spark, history + history[:1] + batch, EVENT_SCHEMA))
    )
    assert_same_rows(
        Store(spark, output).read(metrics.BRAND_METRICS_TABLE),
        metrics.rank_brands(totals_df),
    )


def test_first_seen_emits_each_key_once_after_partial_state_failure(
    spark, tmp_path, monkeypatch
):
    def get_new_keys(batch_id, rows):
        keys_df = table(spark, rows, "brand string, session string")
        return SeenKeyStore(spark).first_seen(
            str(tmp_path / "state"), batch_id, keys_df, lambda: seen_df
        )

    seen_df = table(spark, [("a", "s")], "brand string, session string")
    rows = [("a", "s"), (None, "s"), ("", "s")] * 2
    (tmp_path / "no folder").write_text("")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="no folder"):
        patch.setattr(
            "tarnworks.streaming.first_seen.scratch_folder",
            lambda _: str(tmp_path / "no folder" / "x"),
        )
        get_new_keys("one", rows)
    assert_same_rows(get_new_keys("one", rows), [(None, "s"), ("", "s")])
    assert_same_rows(get_new_keys("two", [*rows, ("s", None)]), [("s", None)])
    assert get_new_keys("three", []).isEmpty()


def test_continuous_refresh_loads_state_once_and_releases_it_on_stop(
    spark, land, output
):
    query = refresh_cycle(
        spark, land(random_events(1), EVENT_SCHEMA), output, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        run_ids = {stream.runId for stream in spark.streams.active}
        land(random_events(2), EVENT_SCHEMA)
        query.processAllAvailable()
        assert len(run_ids) == 2 and run_ids == {
            stream.runId for stream in spark.streams.active
        }
    finally:
        query.stop()
    assert_equals_rebuild(spark, output, random_events(1) + random_events(2))
    deadline = time.monotonic() + 30
    while spark.streams.active and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not spark.streams.active


def test_key_range_filter_stays_selective_with_outlier_key(spark, tmp_path):
    spark.range(-5, 100_000).write.parquet(str(tmp_path / "ids"))
    df = spark.read.parquet(str(tmp_path / "ids"))
    batch = [(-3,), (None,), *((n,) for n in range(99_000, 99_900, 7))]
    filtered_df = df.filter(key_range_filter(table(spark, batch, "id bigint"), "id"))
    assert (
        set(batch) - {tuple(row) for row in filtered_df.collect()} == {(None,)}
        and filtered_df.count() <= 901
    )
    assert "PushedFilters: [Or(" in final_plan(filtered_df)
    assert df.filter(key_range_filter(table(spark, [], "id bigint"), "id")).isEmpty()


@pytest.mark.parametrize("threads", [15, 120])
def test_forum_batch_io_is_bounded_as_history_grows(
    spark, land, tmp_path, monkeypatch, tiny_partitions, threads
):
    ids = range(0, 1000 * threads, 1000)
    recent = utc("2016-11-01")
    output = str(tmp_path / "output")
    source = write_tables(
        tmp_path / "source",
        qa_tags=table(spark, [(i, "a") for i in ids], "id bigint, tag string"),
    )
    questions = land([(i, "t", "b", recent) for i in ids], QUESTION_SCHEMA, "questions")
    answers = land([(i, i, "x", recent) for i in ids], ANSWER_SCHEMA, "answers")
    follow_forum(spark, source, questions, answers, output)
    land([(1, 0, "y", recent)], ANSWER_SCHEMA, "answers")
    io_counts = measure_batch_io(
        spark,
        output,
        monkeypatch,
        lambda: follow_forum(spark, source, questions, answers, output),
    )
    assert (
        max(io_counts) < 40
        and Store(spark, output).read(LIVE_THREADS.name).count() == threads + 1
    )


def test_failed_ingest_raises_without_publishing(spark, land, tmp_path, output):
    refresh_cycle(spark, land(random_events(1), EVENT_SCHEMA), output)
    landing = land(random_events(2), EVENT_SCHEMA)
    # Simulate a corrupt Parquet file.
    (tmp_path / "landing" / "damaged.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh_cycle(spark, landing, output)
    assert_equals_rebuild(spark, output, random_events(1))


def test_continuous_ingest_reads_files_regardless_of_modification_time(
    spark, land, tmp_path, output
):
    query = ingest_events(
        spark, land(random_events(1), EVENT_SCHEMA), output, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        land(random_events(2), EVENT_SCHEMA, "archive")
        (archived_file,) = (tmp_path / "archive").glob("*.parquet")
        os.utime(archived_file, (1e9, 1e9))
        os.link(archived_file, tmp_path / "landing" / "old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert Store(spark, output).read(EVENTS_TABLE).count() == 100


def test_running_means_match_full_rebuild_after_batch_replay(
    spark, land, output, monkeypatch
):
    batches = [
        [("01/02/2025", 1.0, None, 1.0, None), ("unknown", None, None, None, None)],
        [("01/02/2025", 5.0, None, None, None)] * 3 + [(None, 9.0, 9.0, 9.0, None)],
        [("01/02/2025", -2.0, 4.0, 3.0, None), ("01/02/2025 ", 7.0, 7.0, 7.0, None)],
    ]
    for batch_index, batch in enumerate(batches):
        landing = land(batch, AMOUNT_SCHEMA)
        if batch_index == 1:
            run_with_crash(
                monkeypatch,
                lambda: follow_amounts(spark, landing, output),
                after_publishing=True,
            )
        follow_amounts(spark, landing, output)
    expected = daily_amount_stats(table(spark, sum(batches, []), AMOUNT_SCHEMA))
    assert_same_rows(Store(spark, output).read(RUNNING_STATS_TABLE), expected)


def test_zone_waiting_times_upsert_handles_null_zone(spark, land, tmp_path, output):
    zones_df = table(
        spark, [(1, "North", "Docks")], "locationid bigint, borough string, zone string"
    )
    source = write_tables(tmp_path / "source", taxi_zones=zones_df)
    request_time = utc("2022-12-01T10:00:59")
    for batch in ([(1, 2), (7, None)], [(None, 4), (7, 1)]):
        trips = [
            {
                "pulocationid": location_id,
                "request_datetime": request_time,
                "on_scene_datetime": wait_minutes
                and request_time + timedelta(minutes=wait_minutes),
            }
            for location_id, wait_minutes in batch
        ]
        follow_zone_waits(spark, source, land(trips, TRIP_SCHEMA), output)
    assert_same_rows(
        Store(spark, output).read(ZONE_WAITING_TIMES_TABLE),
        [("North", "Docks", 1, 0, 2.0), (None, None, 3, 1, 2.5)],
    )


def test_forum_join_handles_out_of_order_and_late_answers(
    spark, land, tmp_path, output
):
    large_id = 10**15
    recent = utc("2016-11-01")
    old = utc("2016-10-19")
    tags_df = table(
        spark,
        [(1, "a"), (large_id, None), (large_id, "b"), (3, "c")],
        "id bigint, tag string",
    )
    source = write_tables(tmp_path / "source", qa_tags=tags_df)
    batches = [
        (
            [(1, "t", "b", recent)],
            [
                (10, large_id, "early", recent),
                (11, 1, "x", recent),
                (12, 3, "x", recent),
            ],
        ),
        ([(large_id, None, "b", recent), (3, "too", "old", old)], []),
        ([], [(13, 1, "x", recent), (14, 1, None, recent), (15, 1, "undated", None)]),
    ]
    for questions, answers in batches:
        landing_dirs = land(questions, QUESTION_SCHEMA, "questions"), land(
            answers, ANSWER_SCHEMA, "answers"
        )
        follow_forum(spark, source, *landing_dirs, output)
    expected = [
        (1, "t b", "x", ["a", "a"]),
        (1, "t b", None, ["a"]),
        (large_id, None, "early", ["b", None]),
    ]
    assert_same_rows(Store(spark, output).read(LIVE_THREADS.name), expected)
