"""Ingest shop events and incrementally maintain exact dashboard metrics.

Distinct counts are not additive across batches, and Spark's streaming aggregations don't support them. Each batch
is therefore compared with the stored history of its own sessions to identify new visits and orders, which are
additive. History is stored as visits, read only for the batch's hours, and filtered without a shuffle. A brand's
purchase sessions have no time bound, so they are deduplicated with keyed state instead.
Totals are stored in keyed tables, where a batch rewrites only the partitions containing its hours and brands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tarnworks.concurrency import run_concurrently, map_concurrently
from tarnworks.functions.times import instant_from_micros
from tarnworks.jobs import job
from tarnworks.operators.joins import filter_to_batch_keys
from tarnworks.operators.upserts import KeyedTable
from tarnworks.plans.shop import metrics
from tarnworks.plans.shop.events import (
    DATE_COLUMN,
    EVENT_SCHEMA,
    EVENTS_TABLE,
    clean_events,
    with_event_date,
)
from tarnworks.plans.shop.metrics import HOUR_BRAND_KEYS, HOUR_SESSION_KEYS, is_purchase
from tarnworks.sources.store import Run, Store, rebalance_for_write
from tarnworks.streaming.first_seen import SeenKeyStore
from tarnworks.streaming.runner import start_publishing_stream, read_landing_stream

VISITS_TABLE = "visits"
VISIT_KEYS = [*HOUR_BRAND_KEYS, "user_session"]
BRAND_SESSION_KEYS = ["brand", "user_session"]
PURCHASE_SESSIONS = KeyedTable(
    metrics.PURCHASE_SESSIONS_TABLE,
    ["purchase_session", "event_hour"],
    locality="event_hour",
)
HOURLY_METRICS = KeyedTable(
    metrics.HOURLY_METRICS_TABLE, HOUR_BRAND_KEYS, locality="event_hour"
)
BRAND_TOTALS = KeyedTable("brand_totals", ["brand"])

# Run metric that records which version of the events table seeded the buyer session state.
BUYERS_SEED_VERSION_KEY = "buyers_seeded_from_version"

# A batch with more distinct hours than this is treated as a backlog and reads its date partitions in full.
MAX_PUSHDOWN_HOURS = 1000

# Callback that takes a run and its newly staged events, and stages the derived tables.
RefreshFn = Callable[[Run, DataFrame], None]


@job
def ingest_events(
    spark: SparkSession,
    landing: str,
    output: str,
    every: str | None = None,
    refresh: Sequence[RefreshFn] = (),
) -> StreamingQuery:
    """Append each event file in ``landing`` to the cleaned table exactly once, creating the table if needed.

    Tables staged by the ``refresh`` steps are published together with the corresponding events.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        new_events = run.append(EVENTS_TABLE, batch_df, partition_by=DATE_COLUMN)
        list(map_concurrently(spark, lambda step: step(run, new_events), refresh))

    stream = with_event_date(
        clean_events(read_landing_stream(spark, landing, EVENT_SCHEMA))
    )
    return start_publishing_stream(
        stream, Store(spark, output), "shop-events", process_batch, every
    )


@job
def refresh_cycle(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Run the shop's scheduled refresh: ingest new event files and update all three dashboard tables."""
    buyers = SeenKeyStore(spark, stays_loaded=every is not None)
    refresh_steps = refresh_hourly_tables, partial(refresh_brand_metrics, buyers=buyers)
    query = ingest_events(spark, landing, output, every, refresh_steps)
    buyers.close_after(query)
    return query


def refresh_hourly_tables(run: Run, new: DataFrame) -> None:
    """Update the visits, purchase sessions and hourly brand metrics tables."""
    store = run.store
    if not _is_in_sync_with_events(store, HOURLY_METRICS.name, VISITS_TABLE):
        events = run.read(EVENTS_TABLE)
        run_concurrently(
            store.spark,
            lambda: run.replace(VISITS_TABLE, _build_visits(events), DATE_COLUMN),
            lambda: PURCHASE_SESSIONS.replace(run, metrics.count_purchases(events)),
            lambda: HOURLY_METRICS.replace(run, metrics.hourly_brand_metrics(events)),
        )
        return
    visits = _build_visits(new)
    session_events = new.filter(isnotnull("user_session"))
    stored_visits = store.read_or_empty(
        VISITS_TABLE, visits.schema, run.partitions_written(EVENTS_TABLE)
    ).filter(_event_hours_filter(new))
    prior_visits = filter_to_batch_keys(
        stored_visits, session_events, HOUR_SESSION_KEYS, run.rows_written(EVENTS_TABLE)
    )
    run_concurrently(
        store.spark,
        lambda: run.append(VISITS_TABLE, visits, DATE_COLUMN),
        lambda: PURCHASE_SESSIONS.add_totals(run, metrics.count_purchases(new)),
        lambda: HOURLY_METRICS.add_totals(
            run, compute_hourly_increments(prior_visits, new)
        ),
    )


def compute_hourly_increments(prior_visits: DataFrame, new: DataFrame) -> DataFrame:
    """Return the increments to the hourly brand metrics from ``new`` events, with one row per visit.

    ``prior_visits`` only needs to cover the hours and sessions in ``new``. A session's first purchase in an hour
    also converts its earlier visits to other brands into orders.
    """
    history = prior_visits.select(
        *VISIT_KEYS, lit(True).alias("known"), col("bought").alias("had_bought")
    )
    visits = (
        metrics.summarize_visits(new)
        .unionByName(history, allowMissingColumns=True)
        .groupBy(*VISIT_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("views", "total_sessions", "purchased_products", "revenue")
            ),
            bool_or("known").alias("known"),
            bool_or("had_bought").alias("had_bought"),
        )
        .fillna(
            {
                "views": 0,
                "total_sessions": 0,
                "purchased_products": 0,
                "known": False,
                "had_bought": False,
            }
        )
    )
    # Each window partition has one row per brand that the session visited in that hour.
    session_hour_window = Window.partitionBy(*HOUR_SESSION_KEYS)
    visits = visits.withColumns(
        {
            "had_bought": bool_or("had_bought").over(session_hour_window),
            "buys_now": F.max("purchased_products").over(session_hour_window) > 0,
        }
    )
    is_visit = isnotnull("user_session")
    is_order = (
        is_visit & isnotnull("event_hour") & (col("had_bought") | col("buys_now"))
    )
    was_order = col("known") & col("had_bought")
    return metrics.compute_visit_measures(
        visits, is_visit & ~col("known"), is_order & ~was_order
    )


def refresh_brand_metrics(
    run: Run, new: DataFrame, buyers: SeenKeyStore | None = None
) -> None:
    """Update the all-time brand metrics, using keyed state to deduplicate each brand's purchase sessions.

    If events were stored without this step, as in the initial load, new state is seeded from the stored events.
    """
    store = run.store
    sales = metrics.brand_totals(new).withColumn("sessions", lit(0).cast("bigint"))
    is_in_sync, seed_version = _is_in_sync_with_events(
        store, BRAND_TOTALS.name
    ), store.last_change(EVENTS_TABLE)
    if is_in_sync:
        seed_version = int(
            store.resolve(version=seed_version).metrics.get(
                BUYERS_SEED_VERSION_KEY, seed_version
            )
        )
    run.report(**{BUYERS_SEED_VERSION_KEY: seed_version})
    load_history = (
        (lambda: _select_buyer_sessions(store.read(EVENTS_TABLE, seed_version)))
        if seed_version
        else None
    )
    state_path = f"{store.location}/streams/brand-buyers-{seed_version}"
    new_buyer_sessions = (buyers or SeenKeyStore(store.spark)).first_seen(
        state_path, run.job_id, _select_buyer_sessions(new), load_history
    )

    # Product counts and revenue are additive, but a session counts only on its first purchase of a brand.
    increments = sales.unionByName(
        new_buyer_sessions.select("brand", lit(1).alias("sessions")),
        allowMissingColumns=True,
    )
    if is_in_sync:
        BRAND_TOTALS.add_totals(run, increments)
    else:
        BRAND_TOTALS.replace(run, metrics.brand_totals(run.read(EVENTS_TABLE)))
    run.replace(
        metrics.BRAND_METRICS_TABLE, metrics.rank_brands(run.read(BRAND_TOTALS.name))
    )


def _build_visits(events: DataFrame) -> DataFrame:
    """Return one row per visit with a ``bought`` flag, sorted by hour to enable data skipping within each day."""
    visits = (
        events.filter(isnotnull("user_session"))
        .groupBy(*VISIT_KEYS)
        .agg(bool_or(is_purchase()).alias("bought"))
    )
    return rebalance_for_write(
        with_event_date(visits), DATE_COLUMN
    ).sortWithinPartitions(DATE_COLUMN, "event_hour")


def _event_hours_filter(events: DataFrame) -> Column:
    """Build a predicate that can be pushed down to the file scan and matches at least the hours in ``events``."""
    hours = [
        hour
        for (hour,) in events.select(unix_micros("event_hour"))
        .distinct()
        .take(MAX_PUSHDOWN_HOURS + 1)
    ]
    if len(hours) > MAX_PUSHDOWN_HOURS:
        return lit(True)
    non_null_hours = [instant_from_micros(hour) for hour in hours if hour is not None]
    return col("event_hour").isin(non_null_hours) | (
        isnull("event_hour") & lit(None in hours)
    )


def _select_buyer_sessions(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase() & isnotnull("user_session")).select(
        *BRAND_SESSION_KEYS
    )


def _is_in_sync_with_events(store: Store, *tables: str) -> bool:
    """Return whether ``tables`` exist and last changed in the same version as the events. If not, they need a rebuild."""
    return all(
        store.last_change(table) == store.last_change(EVENTS_TABLE) > 0
        for table in tables
    )
