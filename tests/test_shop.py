"""Tests for the shop batch jobs: cross-brand orders, persisted tables, sampling and approximate counts."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarnworks.plans.shop import dashboard, metrics
from tarnworks.plans.shop.events import (
    EVENT_SCHEMA,
    event_sample,
    events_sorted_export,
    shop_initial_load,
)
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    table,
    utc,
    write_tables,
)

HOUR = utc("2020-01-15T10:00")


def make_event(event_type, brand, session, price=None, time=HOUR):
    return {
        "event_time": time,
        "event_type": event_type,
        "brand": brand,
        "user_session": session,
        "price": price,
    }


def test_purchase_counts_as_order_for_every_brand_in_session_hour(spark, tmp_path):
    events = [
        make_event("view", "a", "s"),
        make_event("purchase", "b", "s", 10.0),
        make_event("purchase", "unpriced", None),
        make_event("purchase", "b", "s", 5.0, time=None),
    ]
    source = write_tables(tmp_path, shop_events=table(spark, events, EVENT_SCHEMA))
    expected = [
        (HOUR, "a", 1, 1, 1, 1, 0, 0.0),
        (HOUR, "b", 0, 1, 1, 1, 1, 10.0),
        (HOUR, "unpriced", 0, 0, 0, 0, 1, None),
        (None, "b", 0, 1, 1, 0, 1, 5.0),
    ]
    assert_same_rows(metrics.shop_metrics_rebuild(spark, source), expected)
    assert collect_rows(dashboard.daily_kpis(spark, source)) == [
        (HOUR.date(), 10.0, 2, 2, 100.0),
        (None, 5.0, 0, 1, 0.0),
    ]


def test_initial_load_runs_once(spark, source, small_source, output):
    initial_count = shop_initial_load(spark, small_source, output).count()
    assert shop_initial_load(spark, source, output).count() == initial_count
    assert Store(spark, output).log.summary().seq == 1


def test_failed_rebuild_leaves_all_tables_unchanged(
    spark, source, small_source, output, monkeypatch
):
    def snapshot_tables():
        names = (
            metrics.PURCHASE_SESSIONS_TABLE,
            metrics.BRAND_METRICS_TABLE,
            metrics.HOURLY_METRICS_TABLE,
        )
        return [
            Counter(collect_rows(Store(spark, output).read(name))) for name in names
        ]

    metrics.shop_metrics_rebuild(spark, small_source, output)
    before = snapshot_tables()
    monkeypatch.setattr(metrics, "hourly_brand_metrics", lambda *tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        metrics.shop_metrics_rebuild(spark, source, output)
    assert snapshot_tables() == before


@pytest.mark.parametrize(
    "job, column, descending",
    [
        (metrics.purchase_sessions, "event_hour", False),
        (metrics.brand_order_metrics, "revenue", True),
        (dashboard.daily_kpis, "date", True),
        (dashboard.hourly_kpis, "event_hour", True),
    ],
)
def test_reports_are_ordered_with_nulls_last(
    spark, rough_source, job, column, descending
):
    values = job(spark, rough_source).toArrow()[column].to_pylist()
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values[: len(sorted_non_null)] == sorted_non_null


def test_export_preserves_sort_order_across_files(spark, rough_source, output):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        count = events_sorted_export(spark, rough_source, output).count()
    files = sorted(Path(output).rglob("part-*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.ParquetFile(file).read(["position"])["position"].to_pylist()
    ]
    assert len(files) > 4 and positions == list(range(1, count + 1))


def test_event_sample_preserves_daily_distribution(spark, any_source):
    all_events = collect_rows(scan(spark, any_source, "shop_events"))
    sample = collect_rows(event_sample(spark, any_source))
    assert len(sample) == 1000 and not Counter(sample) - Counter(all_events)
    daily_counts, sample_daily_counts = (
        Counter(row[0] and row[0].date() for row in rows)
        for rows in (all_events, sample)
    )
    for day, count in daily_counts.items():
        fraction = count / len(all_events)
        assert (
            abs(sample_daily_counts[day] / 1000 - fraction)
            < 5 * (fraction * (1 - fraction) / 1000) ** 0.5
        )


def test_approx_session_counts_are_within_tolerance(spark, any_source):
    exact_sql = """
        SELECT brand, coalesce(day, 'all'), count(*), count(DISTINCT user_session)
        FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE::VARCHAR AS day FROM shop_events)
        WHERE day IS NOT NULL AND user_session IS NOT NULL
        GROUP BY brand, ROLLUP (day)
    """
    exact_counts = {
        row[:3]: row[3] for row in collect_rows(run_sql(exact_sql, any_source))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(dashboard.approx_brand_sessions(spark, any_source))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_tiles_show_latest_hour_values_and_percent_change(spark, tmp_path):
    latest_hour = utc("2020-01-15T13:00")
    events = [
        make_event("view", "a", "s"),
        make_event("purchase", "a", "s", 10.0),
        make_event("purchase", "a", "s", 99.0, time=None),
    ]
    events += [
        make_event("view", "a", "t", time=latest_hour),
        *(make_event("purchase", "a", session, 7.5, latest_hour) for session in "tu"),
    ]
    tiles = dashboard.latest_hour_tiles(
        spark, write_tables(tmp_path, shop_events=table(spark, events, EVENT_SCHEMA))
    )
    expected = [
        ("revenue", 15.0, 50.0),
        ("total_sessions", 3.0, 50.0),
        ("orders", 2.0, 100.0),
    ]
    assert_same_rows(
        tiles.filter("measure != 'click_through_rate'"),
        [(latest_hour, *tile) for tile in expected],
    )
