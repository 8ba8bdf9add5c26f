"""Test metrics reporting, quality checks, retries and approximate quantiles in the trip jobs."""

import numpy as np
import pytest

from tarnworks.functions.times import Period
from tarnworks.operators.quality import QualityError
from tarnworks.plans.trips import definitions, distances
from tarnworks.plans.trips.deliveries import import_deliveries, publish_deliveries
from tarnworks.plans.trips.pickups import top_pickup_locations
from tarnworks.plans.trips.tables import TRIP_SCHEMA, TRIPS, trip_sql_query
from tarnworks.plans.trips.waiting import zone_avg_waiting_times
from tarnworks.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    table,
    utc,
    write_tables,
)

ARRIVED_TRIP = {"on_scene_datetime": utc("2022-12-05"), "trip_time": 60}


def lay_out(spark, source_dir, trips):
    zones_df = table(
        spark, [(1, "North", "Docks")], "locationid bigint, borough string, zone string"
    )
    return write_tables(
        source_dir, taxi_trips=table(spark, trips, TRIP_SCHEMA), taxi_zones=zones_df
    )


def test_top_pickup_locations_sorts_overwrites_and_records_metrics(
    spark, source, output
):
    for _ in range(2):
        counts = [
            row.number_of_trips
            for row in top_pickup_locations(spark, source, output).collect()
        ]
    store = Store(spark, output)
    assert counts == sorted(counts, reverse=True) and store.read(
        "top_pickup_locations"
    ).count() == len(counts)
    count_sql = f"SELECT count(*) FROM taxi_trips WHERE {definitions.pickup_period_predicate('2023-01-01', '2023-02-02')}"
    run_metrics = store.resolve().metrics
    assert [(run_metrics["row_count"],)] == collect_rows(run_sql(count_sql, source))
    assert run_metrics["logical_bytes"] > 16 * run_metrics["row_count"]


def test_normalization_drops_old_trips_and_invalid_distances_regardless_of_period(
    spark, tmp_path
):
    trips = [
        {"pickup_datetime": utc("2022-01-01"), "trip_miles": miles}
        for miles in (0, 0.1, 100, 200, None, np.nan)
    ]
    trips.append({"pickup_datetime": utc("2021-12-31T23:59:59"), "trip_miles": 5})
    source = lay_out(spark, tmp_path, trips)
    normalized_df = distances.normalized_taxi_trips(
        spark, source, period=Period("2021-01-01", "2023-01-01")
    )
    assert_same_rows(
        normalized_df.select("zone", "log_trip_miles"), [(None, -1.0), (None, 2.0)]
    )


def test_grouped_udf_can_iterate_over_batches(spark, rough_source):
    def count_trips(batches):
        yield [{"trips": sum(map(len, batches))}]

    result = distances.zone_table_function(
        spark, rough_source, count_trips, "trips bigint"
    )
    expected_sql = (
        "SELECT count(*) AS trips FROM taxi_trips GROUP BY pulocationid, file_month"
    )
    assert_matches_sql(result, expected_sql, rough_source)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, any_source):
    log_miles_sql = """
        SELECT zone, list(log10(trip_miles)) FROM taxi_trips LEFT JOIN taxi_zones ON pulocationid = locationid
        WHERE trip_miles > 0 AND trip_miles < 200 GROUP BY ALL
    """
    log_miles_by_zone = {
        zone: np.array(values)
        for zone, values in collect_rows(run_sql(log_miles_sql, any_source))
    }
    estimates = collect_rows(
        distances.approx_zone_log_mile_quantiles(spark, any_source)
    )
    assert {row[:2] for row in estimates} == {
        (zone, len(values)) for zone, values in log_miles_by_zone.items()
    }
    for zone, _, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                log_miles_by_zone[zone] < estimate - 1e-12
            ).mean() <= probability + 0.005
            assert (
                log_miles_by_zone[zone] > estimate + 1e-12
            ).mean() <= 1.005 - probability


def test_trip_sql_query_runs_parameterized_sql(spark, source):
    statement = "SELECT count(*) FROM taxi_trips JOIN taxi_zones ON pulocationid = locationid WHERE tips > :least"
    expected = run_sql(statement.replace(":least", "5"), source)
    assert_same_rows(trip_sql_query(spark, source, statement, {"least": 5}), expected)


def test_blocking_quality_check_failure_writes_no_output(spark, tmp_path, output):
    source = lay_out(
        spark,
        tmp_path / "source",
        [{"pickup_datetime": utc("2022-12-05"), "pulocationid": 1}],
    )
    with pytest.raises(QualityError):
        zone_avg_waiting_times(spark, source, output, on_fail="stop")
    assert not list((tmp_path / "output").rglob("*.parquet"))
    assert collect_rows(zone_avg_waiting_times(spark, source, output)) == [
        ("North", "Docks", None)
    ]


def test_publish_deliveries_is_idempotent_and_isolates_failures(
    spark, tmp_path, output
):
    def write_delivery(name, trips):
        table(spark, trips, TRIP_SCHEMA).write.parquet(
            f"{landing}/{name}", mode="overwrite"
        )

    landing = tmp_path / "landing"
    write_delivery("2022-01", [ARRIVED_TRIP] * 2)
    write_delivery("2022-02", [ARRIVED_TRIP, {}])
    publish_deliveries(spark, str(landing), output)
    (landing / "2022-03").mkdir()
    # Simulate a corrupt Parquet file.
    (landing / "2022-03" / "part.parquet").write_bytes(b"not a Parquet file")
    write_delivery("2022-04", [ARRIVED_TRIP])
    assert collect_rows(publish_deliveries(spark, str(landing), output)) == [
        ("2022-01", 2, 0, "published", 2),
        ("2022-02", 2, 1, "failed", 2),
        ("2022-03", None, None, "failed", 2),
        ("2022-04", 1, 0, "published", 3),
    ]
    store = Store(spark, output)
    assert (
        store.read(TRIPS).count() == 3
        and store.inspect(store.log.line(2), TRIPS).count() == 2
    )

    write_delivery("2022-02", [ARRIVED_TRIP])
    report_df = publish_deliveries(spark, str(landing), output, retry_failed=True)
    assert collect_rows(report_df.filter("file_month = '2022-02'")) == [
        ("2022-02", 1, 0, "published", 4)
    ]
    assert store.read(TRIPS).count() == 4


def test_import_rejects_delivery_with_schema_drift(spark, tmp_path, output, caplog):
    trips_df = table(spark, [ARRIVED_TRIP, {}], TRIP_SCHEMA)
    for name, df in (("a", trips_df), ("b", trips_df.drop("tips")), ("c", trips_df)):
        df.write.parquet(f"{tmp_path}/landing/{name}")
    report_df = import_deliveries(
        spark, f"{tmp_path}/landing", "imported_trips", output
    )
    assert collect_rows(report_df) == [
        ("a", "imported", 2, 60),
        ("b", "refused", 0, 0),
        ("c", "imported", 2, 60),
    ]
    assert_same_rows(spark.table("imported_trips.taxi_trips"), trips_df.union(trips_df))
    assert "tips is missing" in caplog.text


def test_import_rejects_delivery_when_one_file_is_missing_a_column(
    spark, tmp_path, output
):
    trips_df = table(spark, [ARRIVED_TRIP], TRIP_SCHEMA)
    for name, df in (
        ("a", trips_df),
        ("b 100%", trips_df),
        ("b 100%", trips_df.drop("tips")),
    ):
        df.write.parquet(f"{tmp_path}/landing/{name}", mode="append")
    report_df = import_deliveries(spark, f"{tmp_path}/landing", "mixed_trips", output)
    assert collect_rows(report_df) == [
        ("a", "imported", 1, 60),
        ("b 100%", "refused", 0, 0),
    ]
    assert spark.table("mixed_trips.taxi_trips").count() == 1
