"""Independent DuckDB SQL reference queries that the tests compare the shop job results against."""

_EVENT_HOUR_EXPR = (
    "date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"
)
_EVENT_DATE_EXPR = "(event_hour AT TIME ZONE 'UTC')::DATE"
_REVENUE_EXPR = "round(sum(price::DECIMAL(28, 8)), 2)::DOUBLE"

CLEANED_EVENTS = f"""
    SELECT {_EVENT_HOUR_EXPR} AS event_hour, event_type, product_id, brand, price, user_id, user_session FROM shop_events
"""


def build_hourly_metrics_sql(events_sql: str) -> str:
    """Build the SQL for hourly brand metrics from a query that returns cleaned events."""
    return f"""
        SELECT event_hour, brand,
               count(*) FILTER (event_type = 'view') AS views,
               count(DISTINCT user_session) AS unique_sessions,
               count(user_session) AS total_sessions,
               count(DISTINCT user_session) FILTER (bought AND event_hour IS NOT NULL) AS orders,
               count(*) FILTER (event_type = 'purchase') AS purchased_products,
               sum(if(event_type = 'purchase', price, 0)) AS revenue
        FROM (
            SELECT *, bool_or(event_type = 'purchase') OVER (PARTITION BY event_hour, user_session) AS bought
            FROM ({events_sql})
        )
        GROUP BY ALL
    """


def build_daily_totals_sql(events_sql: str) -> str:
    """Build the SQL for daily totals from a query that returns cleaned events."""
    return f"""
        SELECT {_EVENT_DATE_EXPR} AS date, sum(revenue) AS total_revenue, sum(orders)::BIGINT AS total_orders,
               sum(unique_sessions)::BIGINT AS unique_visitors
        FROM ({build_hourly_metrics_sql(events_sql)})
        GROUP BY ALL
    """


def _pct_change_sql(measure: str) -> str:
    return f"({measure} - lag({measure}) OVER series) / nullif(lag({measure}) OVER series, 0) * 100"


EVENTS_WITH_LATEST_HOUR = f"""
    SELECT *, max_hour + INTERVAL 24 HOURS AS shifted_hour
    FROM (SELECT *, max(event_hour) OVER () AS max_hour FROM ({CLEANED_EVENTS}))
    WHERE event_hour BETWEEN TIMESTAMPTZ '2020-01-19 00:00:00+00' AND TIMESTAMPTZ '2020-01-21 00:00:00+00'
"""

SORTED_EVENTS = f"""
    SELECT row_number() OVER (
               ORDER BY event_hour, price DESC NULLS LAST, user_session, event_type, product_id, brand, user_id
           ) AS position, *
    FROM ({CLEANED_EVENTS})
"""

PURCHASE_SESSIONS = f"""
    SELECT user_session AS purchase_session, event_hour, count(*) AS session_count
    FROM ({CLEANED_EVENTS})
    WHERE event_type = 'purchase'
    GROUP BY ALL
"""

BRAND_ORDER_METRICS = f"""
    SELECT brand, count(product_id) / nullif(count(DISTINCT user_session), 0) AS products_per_user_session,
           {_REVENUE_EXPR} AS revenue
    FROM shop_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
"""

HOURLY_BRAND_METRICS = build_hourly_metrics_sql(CLEANED_EVENTS)

DAILY_KPIS = f"""
    SELECT *, ((20000 * total_orders + unique_visitors) // nullif(2 * unique_visitors, 0)) / 100 AS conversion_rate
    FROM ({build_daily_totals_sql(CLEANED_EVENTS)})
"""

HOURLY_KPIS = f"""
    SELECT event_hour, sum(views)::BIGINT AS views, sum(unique_sessions)::BIGINT AS unique_sessions,
           sum(total_sessions)::BIGINT AS total_sessions, sum(orders)::BIGINT AS orders,
           sum(purchased_products)::BIGINT AS purchased_products, round(sum(revenue), 8) AS revenue,
           sum(orders) / nullif(sum(unique_sessions), 0) AS click_through_rate
    FROM ({HOURLY_BRAND_METRICS})
    GROUP BY event_hour
"""

HOURLY_KPI_CHANGES = f"""
    SELECT event_hour, {_pct_change_sql("revenue")} AS revenue_change, {_pct_change_sql("total_sessions")} AS sessions_change,
           {_pct_change_sql("orders")} AS orders_change, {_pct_change_sql("click_through_rate")} AS rate_change
    FROM ({HOURLY_KPIS})
    WHERE event_hour IS NOT NULL
    WINDOW series AS (ORDER BY event_hour)
"""

LATEST_HOUR_TILES = f"""
    SELECT event_hour, unnest(['revenue', 'total_sessions', 'orders', 'click_through_rate']) AS measure,
           unnest([revenue, total_sessions, orders, click_through_rate]) AS value,
           unnest([revenue_change, sessions_change, orders_change, rate_change]) AS change
    FROM (SELECT * FROM ({HOURLY_KPIS}) JOIN ({HOURLY_KPI_CHANGES}) USING (event_hour) ORDER BY event_hour DESC LIMIT 1)
"""

BRAND_DAILY_CHANGES = f"""
    SELECT *, {_pct_change_sql("revenue")} AS revenue_change
    FROM (
        SELECT brand, {_EVENT_DATE_EXPR} AS date, count(*) AS purchased_products, {_REVENUE_EXPR} AS revenue
        FROM ({CLEANED_EVENTS})
        WHERE event_type = 'purchase' AND event_hour IS NOT NULL
        GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY brand ORDER BY date)
"""

HOURLY_COUNT_CHANGES = f"""
    SELECT event_hour, brand, if(known, 'changed', 'added') AS change,
           if(known, earlier_views, NULL) AS old_views, new_views,
           if(known, earlier_purchases, NULL) AS old_purchases, new_purchases
    FROM (
        SELECT {_EVENT_HOUR_EXPR} AS event_hour, brand, bool_or(early) AS known,
               count(*) FILTER (early AND event_type = 'view') AS earlier_views,
               count(*) FILTER (event_type = 'view') AS new_views,
               count(*) FILTER (early AND event_type = 'purchase') AS earlier_purchases,
               count(*) FILTER (event_type = 'purchase') AS new_purchases
        FROM (SELECT *, landed_at < TIMESTAMPTZ '2020-01-25 00:00:00+00' AS early FROM shop_events)
        GROUP BY ALL
    )
    WHERE NOT known OR earlier_views <> new_views OR earlier_purchases <> new_purchases
"""
