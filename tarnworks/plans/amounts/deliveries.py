"""Jobs that process the paid trips one delivery at a time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    unix_micros,
    when,
)

from tarnworks.concurrency import map_concurrently
from tarnworks.functions.times import instant_from_micros, parse_day_first_date
from tarnworks.jobs import job
from tarnworks.operators.quality import is_fresh
from tarnworks.plans.amounts.product import INPUT_DAY, AmountProduct, read_descriptor
from tarnworks.sources.inputs import scan
from tarnworks.sources.runlog import APPEND, PUBLISHED, REPLACE
from tarnworks.sources.store import Run, Store
from tarnworks.workspace import scratch_table


def split_deliveries(amounts_df: DataFrame) -> dict[datetime, DataFrame]:
    """Return one DataFrame per delivery, oldest first. The data is partitioned once to avoid a full scan for each."""
    partitioned_df = scratch_table(
        amounts_df.withColumn("delivery", unix_micros("delivered_at")), "delivery"
    )
    delivery_micros = sorted(
        row.delivery for row in partitioned_df.select("delivery").distinct().collect()
    )
    return {
        instant_from_micros(micros): partitioned_df.filter(
            col("delivery") == micros
        ).drop("delivery")
        for micros in delivery_micros
    }


@job
def delivery_freshness(spark: SparkSession, source: str, days: int = 1) -> DataFrame:
    """Check whether each delivery's latest pickup date was fresh on arrival, and count rows with unparseable dates."""
    # Aggregate first so that date strings are parsed once per distinct value instead of once per row.
    date_counts_df = (
        scan(spark, source, "trip_amounts").groupBy("delivered_at", INPUT_DAY).count()
    )
    return (
        date_counts_df.withColumn("day", parse_day_first_date(INPUT_DAY))
        .groupBy("delivered_at")
        .agg(
            F.max("day").alias("newest_day"),
            F.sum(when(isnull("day"), col("count")).otherwise(0)).alias(
                "unparsed_rows"
            ),
        )
        .withColumn("passed", is_fresh(col("newest_day"), col("delivered_at"), days))
    )


@job
def amount_delivery_runs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    descriptor: str | None = None,
) -> DataFrame:
    """Run the product once per delivery, and return each run's status and the output visible to consumers after it.

    A run that violates the contract leaves the last valid output in place. Each run is logged under its delivery
    timestamp, so rerunning with the same ``output`` resumes from the first unfinished delivery.
    """
    product = AmountProduct(spark, output, read_descriptor(spark, descriptor))
    amounts_df = scan(spark, source, "trip_amounts")
    if product.output_port.log.summary().seq:
        finished = (
            _read_delivery_runs(product.output_port)
            .select(unix_micros("delivered_at"))
            .collect()
        )
        amounts_df = amounts_df.filter(
            ~col("delivered_at").isin([instant_from_micros(row[0]) for row in finished])
        )
    pending = split_deliveries(amounts_df)
    for staged in map_concurrently(
        spark, lambda ts: product.stage(pending[ts], ts, ts.isoformat()), pending
    ):
        staged.finish()

    published_run = when(col("status") == PUBLISHED, struct("run_id", "staged_rows"))
    visible_run = last(published_run, ignorenulls=True).over(Window.orderBy("run_id"))
    return _read_delivery_runs(product.output_port).withColumns(
        {
            "visible_run_id": visible_run["run_id"],
            "visible_rows": coalesce(visible_run["staged_rows"], lit(0)),
        }
    )


@job
def materialize_replace_append(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the latest-delivery table and append to the history table for each delivery, then summarize both."""
    store = Store(spark, output)
    tables = {REPLACE: "latest_delivery", APPEND: "all_deliveries"}
    amounts_df = scan(spark, source, "trip_amounts")

    def stage_delivery(delivery_df: DataFrame) -> Run:
        run = store.run()
        for strategy, table in tables.items():
            run.materialize(table, delivery_df, strategy)
        return run

    for run in map_concurrently(
        spark, stage_delivery, split_deliveries(amounts_df).values()
    ):
        run.publish()

    latest_df, history_df = (
        store.read_or_empty(table, amounts_df.schema).withColumn(
            "strategy", lit(strategy)
        )
        for strategy, table in tables.items()
    )
    return (
        latest_df.union(history_df)
        .groupBy("strategy", "delivered_at")
        .agg(count("*").alias("row_count"), F.sum("total_amount").alias("total_amount"))
    )


def _read_delivery_runs(output_port: Store) -> DataFrame:
    runs_df = output_port.log.table().select(
        "run_id",
        col("job_id").try_cast("timestamp").alias("delivered_at"),
        get("writes", 0)["rows"].alias("staged_rows"),
        "status",
    )
    return runs_df.filter(isnotnull("delivered_at"))
