"""Streaming job that updates the data product's daily means as input files arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnworks.jobs import job
from tarnworks.operators.upserts import KeyedTable
from tarnworks.plans.amounts.product import (
    AMOUNT_SCHEMA,
    OUTPUT_DAY,
    daily_amount_stats,
)
from tarnworks.sources.store import Store
from tarnworks.streaming.runner import start_publishing_stream, read_landing_stream

RUNNING_STATS_TABLE = "running_amount_stats"


@job
def follow_amounts(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the statistics for the days affected by each micro-batch.

    The aggregation state holds a sum and a count per day, so the means cover all rows received.
    """
    stats_df = daily_amount_stats(read_landing_stream(spark, landing, AMOUNT_SCHEMA))
    return start_publishing_stream(
        stats_df,
        Store(spark, output),
        "amounts",
        KeyedTable(RUNNING_STATS_TABLE, [OUTPUT_DAY]).upsert,
        every,
    )
