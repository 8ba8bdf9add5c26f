"""Independent DuckDB SQL reference queries for the health checks. Tests compare check output against them."""

from tarnworks.plans.amounts.definitions import parse_day_sql

# Each table's columns, grouped by type: numeric and timestamp, string, binary.
_COLUMNS = {
    "taxi_trips": (
        "request_datetime on_scene_datetime pickup_datetime dropoff_datetime pulocationid dolocationid "
        "trip_miles trip_time base_passenger_fare tolls sales_tax tips",
        "file_month",
        "",
    ),
    "shop_events": (
        "event_time product_id price user_id landed_at",
        "event_type brand user_session",
        "",
    ),
    "qa_answers": ("id parentid creationdate", "body", ""),
    "report_files": ("modified_at", "file_path", "content"),
}
_SIZES = ("8 * count({})", "sum(strlen({}))", "sum(octet_length({}))")
_KEYS = [
    ("taxi_zones", "locationid"),
    ("taxi_zones", "zone"),
    ("qa_questions", "id"),
    ("qa_answers", "parentid"),
    ("catalog_products", "id"),
    ("shop_events", "user_session"),
]

TRIP_NULL_COUNTS = """
    SELECT 'no_nulls' AS rule, column_name, violations, violations = 0 AS passed
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM taxi_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE violations
    )
"""

KEY_DUPLICATE_COUNTS = " UNION ALL ".join(
    f"""SELECT 'unique' AS rule, '{table}' AS table_name, '{column}' AS column_name,
               count({column}) - count(DISTINCT {column}) AS violations, violations = 0 AS passed
        FROM {table}""" for table, column in _KEYS
)

DECLARED_SCHEMA_MISFITS = f"""
    SELECT column_name, declared_type, misfits IS NOT NULL AS present, misfits::BIGINT AS violations,
           coalesce(misfits = 0, false) AS passed
    FROM (
        SELECT 'tpep_pickup_datetime' AS column_name, 'date' AS declared_type,
               count(tpep_pickup_datetime) - count({parse_day_sql("tpep_pickup_datetime")}) AS misfits
        FROM trip_amounts
        UNION ALL SELECT 'Tip_amount', 'number', count(*) FILTER (NOT isfinite(tip_amount)) FROM trip_amounts
        UNION ALL SELECT 'Tolls_amount', 'integer', count(*) FILTER (tolls_amount % 1 <> 0) FROM trip_amounts
        UNION ALL SELECT 'Total_amount', 'number', count(*) FILTER (NOT isfinite(total_amount)) FROM trip_amounts
        UNION ALL SELECT 'Fare_amount', 'number', NULL
    )
"""

TABLE_SIZE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               coalesce({size_template.format(column)}, 0)::BIGINT AS logical_bytes
        FROM {table}"""
    for table, column_groups in _COLUMNS.items()
    for size_template, columns in zip(_SIZES, column_groups)
    for column in columns.split()
)
