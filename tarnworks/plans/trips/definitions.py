"""Independent DuckDB SQL reference queries that the tests compare the trip job results against."""

_RIDE_COLUMNS_SQL = """pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles, trip_time,
           base_passenger_fare, tolls, sales_tax, tips"""
_TRIPS_WITH_ZONES_SQL = "taxi_trips LEFT JOIN taxi_zones ON pulocationid = locationid"
_VALID_DISTANCE_PREDICATE = (
    "trip_miles > 0 AND trip_miles < 200 AND NOT isnan(trip_miles)"
)

WAIT_MINUTES_EXPR = "(floor(epoch_us(on_scene_datetime) / 6e7) - floor(epoch_us(request_datetime) / 6e7))::BIGINT"


def pickup_period_predicate(start_date: str, end_date: str) -> str:
    """Build a SQL predicate for pickups in ``[start_date, end_date)``, with both bounds at local midnight (UTC-5)."""
    return (
        f"pickup_datetime >= TIMESTAMPTZ '{start_date} 05:00:00+00' "
        f"AND pickup_datetime < TIMESTAMPTZ '{end_date} 05:00:00+00'"
    )


NORMALIZED_TAXI_TRIPS = f"""
    SELECT {_RIDE_COLUMNS_SQL}, borough, zone, log10(trip_miles) AS log_trip_miles
    FROM {_TRIPS_WITH_ZONES_SQL}
    WHERE {pickup_period_predicate("2022-12-15", "2023-01-01")} AND {_VALID_DISTANCE_PREDICATE}
"""

TOP_PICKUP_LOCATIONS = f"""
    SELECT pulocationid, borough, zone, count(*) AS number_of_trips
    FROM {_TRIPS_WITH_ZONES_SQL}
    WHERE {pickup_period_predicate("2023-01-01", "2023-02-02")} AND borough IS NOT NULL AND zone IS NOT NULL
    GROUP BY ALL
"""

BUSIEST_PICKUP_ZONES = f"""
    SELECT row_number() OVER (ORDER BY number_of_trips DESC, pulocationid)::INT AS rank, *
    FROM ({TOP_PICKUP_LOCATIONS})
    QUALIFY rank <= 50
"""

TRIPS_ZONES_FULL_JOIN = f"""
    SELECT pickup_datetime, coalesce(pulocationid, locationid) AS pulocationid, trip_miles, zone
    FROM (SELECT * FROM taxi_trips WHERE {pickup_period_predicate("2022-01-01", "2023-01-01")}) AS trips
    FULL JOIN taxi_zones ON trips.pulocationid = locationid
"""

ZONE_MEDIAN_LOG_MILES = f"""
    SELECT zone, median(log10(trip_miles)) AS log_trip_miles
    FROM {_TRIPS_WITH_ZONES_SQL}
    WHERE {pickup_period_predicate("2022-01-01", "2023-01-01")} AND {_VALID_DISTANCE_PREDICATE}
    GROUP BY ALL
"""

TRIP_LOG_MILES = f"""
    SELECT pulocationid, file_month, pickup_datetime, log10(trip_miles) AS log_trip_miles
    FROM taxi_trips
    WHERE {_VALID_DISTANCE_PREDICATE}
"""

ZONE_MONTH_MEDIANS = f"""
    SELECT *, median(log_trip_miles) OVER (PARTITION BY pulocationid, file_month) AS group_median
    FROM ({TRIP_LOG_MILES})
"""

EXPLORED_RIDES = f"SELECT {_RIDE_COLUMNS_SQL} FROM taxi_trips WHERE {pickup_period_predicate('2022-10-01', '2022-11-01')}"

TRIP_WAITING_TIMES = f"""
    SELECT pulocationid, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime, borough, zone,
           {WAIT_MINUTES_EXPR} AS waiting_time_minutes
    FROM {_TRIPS_WITH_ZONES_SQL}
    WHERE {pickup_period_predicate("2022-12-01", "2023-01-01")}
"""

ZONE_AVG_WAITING_TIMES = f"""
    SELECT borough, zone, avg(waiting_time_minutes) AS avg_waiting_time FROM ({TRIP_WAITING_TIMES}) GROUP BY ALL
"""

WAITING_TIMES_QUALITY_GATE = f"""
    WITH august AS (
        SELECT count(*) AS trips, count(*) - count(on_scene_datetime) AS violations
        FROM taxi_trips WHERE {pickup_period_predicate("2022-08-01", "2022-09-01")}
    ), december AS (
        SELECT count(*) AS trips, count(*) - count(on_scene_datetime) AS violations
        FROM taxi_trips WHERE {pickup_period_predicate("2022-12-01", "2023-01-01")}
    ), runs AS (
        SELECT 1::BIGINT AS run_id, 'stop' AS on_fail, *, violations = 0 AS written FROM august
        UNION ALL SELECT 2, 'stop', *, violations = 0 FROM december
        UNION ALL SELECT 3, 'report', *, true FROM december
    )
    SELECT run_id, on_fail, violations, written,
           coalesce(arg_max(trips, run_id) FILTER (written) OVER (ORDER BY run_id), 0) AS visible_rows
    FROM runs
"""
