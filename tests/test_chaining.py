"""Tests that downstream jobs read the tables published by upstream jobs."""

import pytest

from tarnworks.plans.forum.threads import load_forum_csvs, qa_big_table
from tarnworks.plans.products import definitions as product_sql
from tarnworks.plans.products import matching
from tarnworks.plans.products.catalogs import load_product_csvs
from tarnworks.plans.reports import definitions as report_sql
from tarnworks.plans.reports import statements
from tarnworks.plans.shop import dashboard
from tarnworks.plans.shop import definitions as shop_sql
from tarnworks.plans.shop.metrics import shop_metrics_rebuild
from tarnworks.plans.trips.deliveries import publish_deliveries
from tarnworks.plans.trips.pickups import top_pickup_locations
from tarnworks.plans.trips.tables import TRIP_SCHEMA, trip_sql_query
from tarnworks.sources.inputs import scan
from tests.fakes import write_folder
from tests.support import assert_matches_sql, collect_rows, table, utc, write_tables


@pytest.fixture
def nowhere(tmp_path):
    """Return a nonexistent source path, so that reports can read only published tables."""
    return str(tmp_path / "nowhere")


def test_missing_table_error_includes_table_name(spark, nowhere):
    with pytest.raises(FileNotFoundError, match="taxi_trips"):
        scan(spark, nowhere, "taxi_trips")


def test_trip_reports_include_only_valid_deliveries(spark, tmp_path):
    zones_df = table(
        spark, [(1, "North", "Docks")], "locationid bigint, borough string, zone string"
    )
    lake_path = write_tables(tmp_path / "lake", taxi_zones=zones_df)
    trip = {"pulocationid": 1}
    for name, on_scene_time in (("sound", utc("2023-01-05")), ("unsound", None)):
        delivery_rows = [
            {
                **trip,
                "pickup_datetime": utc("2023-01-05"),
                "on_scene_datetime": on_scene_time,
            }
        ]
        table(spark, delivery_rows, TRIP_SCHEMA).write.parquet(
            f"{tmp_path}/landing/{name}"
        )
    publish_deliveries(spark, f"{tmp_path}/landing", lake_path)
    assert collect_rows(top_pickup_locations(spark, lake_path, lake_path)) == [
        (1, "North", "Docks", 1)
    ]
    sql = "SELECT zone FROM taxi_trips JOIN taxi_zones ON pulocationid = locationid"
    assert collect_rows(trip_sql_query(spark, lake_path, sql)) == [("Docks",)]


def test_products_are_matched_from_csv_files(spark, tmp_path):
    header = b"ID,Title,Category,Price,Brand\n"
    files = {
        "left_products/a.csv": header + b"1,red pan,kitchen,9.5,acme\n",
        "right_products/a.csv": header + b"1,Red Pan,kitchen-pans,9,acme\n",
        "matching_products/a.csv": b"LTable Id,RTable Id,Label\n1,1,1\n",
    }
    for _ in range(2):
        load_product_csvs(
            spark, write_folder(tmp_path, files), namespace="chained_products"
        )
    matches_df = matching.product_model_matches(spark, "catalog:chained_products")
    assert collect_rows(
        matches_df.select("left_id", "right_id", "label", "prediction")
    ) == [(1, 1, True, True)]


def test_threads_are_joined_from_csv_files(spark, tmp_path):
    files = {
        "questions/a.csv": b"Id,Title,Body,CreationDate\n1,Why?,Tell me,2016-11-01T12:00:00Z\n",
        "answers/a.csv": b"Id,ParentId,Body,CreationDate\n2,1,Because,2016-11-02T12:00:00Z\n",
        "tags/a.csv": b"Id,Tag\n1,c++\n",
    }
    load_forum_csvs(spark, write_folder(tmp_path, files), namespace="chained_forum")
    assert collect_rows(qa_big_table(spark, "catalog:chained_forum")) == [
        (1, "Why? Tell me", "Because", ["c++"])
    ]


def test_dashboard_reads_published_metrics(spark, rough_source, nowhere, output):
    shop_metrics_rebuild(spark, rough_source, output)
    assert_matches_sql(
        dashboard.daily_kpis(spark, nowhere, output), shop_sql.DAILY_KPIS, rough_source
    )
    assert_matches_sql(
        dashboard.hourly_kpis(spark, nowhere, output),
        shop_sql.HOURLY_KPIS,
        rough_source,
    )


def test_match_reports_read_published_predictions(spark, source, nowhere, output):
    matching.product_model_matches(spark, source, output)
    reports = {
        matching.match_mismatches: product_sql.MATCH_MISMATCHES,
        matching.match_quality_by_brand: product_sql.MATCH_QUALITY_BY_BRAND,
        matching.top_paired_brands: product_sql.TOP_PAIRED_BRANDS,
    }
    for report, sql in reports.items():
        assert_matches_sql(report(spark, nowhere, output), sql, source)


def test_income_report_reads_published_statements(spark, source, nowhere, output):
    statements.report_statements(spark, source, output)
    assert_matches_sql(
        statements.net_income_changes(spark, nowhere, output),
        report_sql.NET_INCOME_CHANGES,
        source,
    )
