"""Independent DuckDB SQL reference queries for the data product's jobs. Tests compare job output against them."""


def parse_day_sql(text_expr: str) -> str:
    """Build SQL that parses a strict dd/MM/yyyy string to a timestamp at midnight UTC."""
    return f"""if(regexp_full_match({text_expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {text_expr} NOT LIKE '%/0000',
                  try_strptime({text_expr}, '%d/%m/%Y') AT TIME ZONE 'UTC', NULL)"""


def _is_fresh_sql(latest_expr: str, now_expr: str) -> str:
    return f"coalesce({latest_expr} > {now_expr} - INTERVAL 24 HOURS AND {latest_expr} <= {now_expr}, false)"


_NOW = "(SELECT max(delivered_at) FROM trip_amounts)"

DAILY_AMOUNT_STATS = """
    SELECT tpep_pickup_datetime AS tripdate, avg(total_amount) AS avgtotal, avg(tip_amount) AS avgtip,
           avg(tolls_amount) AS avgtolls
    FROM trip_amounts
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
"""

AMOUNT_STATS_PRODUCT = f"""
    SELECT * EXCLUDE (newest), {_is_fresh_sql("newest", _NOW)} AS published
    FROM (SELECT *, max({parse_day_sql("tripdate")}) OVER () AS newest FROM ({DAILY_AMOUNT_STATS}))
"""

AMOUNT_CONTRACT_REPORT = f"""
    WITH days AS (
        SELECT 'input' AS port, tpep_pickup_datetime AS day FROM trip_amounts
        UNION ALL SELECT 'output', tripdate FROM ({DAILY_AMOUNT_STATS})
    ), findings AS (
        SELECT ports.port, count(days.port) - count(day) AS missing, count(day) - count(DISTINCT day) AS repeated,
               max({parse_day_sql("day")}) AS newest
        FROM (VALUES ('input'), ('output')) AS ports(port) LEFT JOIN days ON ports.port = days.port
        GROUP BY ALL
    ), report AS (
        SELECT port, 'null' AS rule, missing AS violations FROM findings
        UNION ALL SELECT port, 'duplicateCount', repeated FROM findings
        UNION ALL SELECT port, 'freshness', if({_is_fresh_sql("newest", _NOW)}, 0, 1) FROM findings
    )
    SELECT *, violations = 0 AS passed FROM report
"""

DELIVERY_FRESHNESS = f"""
    SELECT delivered_at, max(day) AS newest_day, count(*) - count(day) AS unparsed_rows,
           {_is_fresh_sql("max(day)", "delivered_at")} AS passed
    FROM (SELECT delivered_at, {parse_day_sql("tpep_pickup_datetime")} AS day FROM trip_amounts)
    GROUP BY delivered_at
"""

AMOUNT_DELIVERY_RUNS = f"""
    WITH runs AS (
        SELECT row_number() OVER (ORDER BY delivered_at) AS run_id, delivered_at, staged_rows, passed
        FROM ({DELIVERY_FRESHNESS})
        JOIN (SELECT delivered_at, count(DISTINCT tpep_pickup_datetime) AS staged_rows FROM trip_amounts GROUP BY 1)
        USING (delivered_at)
    )
    SELECT run_id, delivered_at, staged_rows, if(passed, 'published', 'failed') AS status,
           max(run_id) FILTER (passed) OVER so_far AS visible_run_id,
           coalesce(arg_max(staged_rows, run_id) FILTER (passed) OVER so_far, 0) AS visible_rows
    FROM runs
    WINDOW so_far AS (ORDER BY run_id)
"""

STORED_DELIVERIES = f"""
    WITH deliveries AS (
        SELECT delivered_at, count(*) AS row_count, sum(total_amount) AS total_amount FROM trip_amounts GROUP BY 1
    )
    SELECT 'append' AS strategy, * FROM deliveries
    UNION ALL SELECT 'replace', * FROM deliveries WHERE delivered_at = {_NOW}
"""
