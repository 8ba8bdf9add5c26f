"""The data product's transformation and data contract, and the jobs that run them."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, unix_micros

from tarnworks.functions.times import instant, instant_from_micros
from tarnworks.jobs import job
from tarnworks.operators.data_contracts import Descriptor
from tarnworks.operators.quality import describe_failures, build_type_checks, run_checks
from tarnworks.sources import filesystem
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Run, Store

AMOUNT_SCHEMA = (
    "tpep_pickup_datetime string, tip_amount double, tolls_amount double, total_amount double, "
    "delivered_at timestamp"
)
INPUT_DAY = "tpep_pickup_datetime"
OUTPUT_DAY = "tripdate"


def read_descriptor(spark: SparkSession, path: str | None = None) -> Descriptor:
    """Load the product descriptor from the JSON file at ``path``, defaulting to the one bundled with this package."""
    if path is None:
        return Descriptor.parse(
            resources.files(__package__).joinpath("descriptor.json").read_text()
        )
    return Descriptor.parse(filesystem.read_text(spark, path))


def daily_amount_stats(amounts_df: DataFrame) -> DataFrame:
    """Compute the mean total, tip and tolls per pickup date. Dates stay raw strings; the contract validates them.

    Also supports streaming DataFrames.
    """
    return (
        amounts_df.filter(isnotnull(INPUT_DAY))
        .groupBy(col(INPUT_DAY).alias(OUTPUT_DAY))
        .agg(
            avg("total_amount").alias("avgtotal"),
            avg("tip_amount").alias("avgtip"),
            avg("tolls_amount").alias("avgtolls"),
        )
    )


@dataclass(frozen=True)
class StagedDelivery:
    """A delivery's input and output, written and checked but not yet published. ``breaches`` is empty if it passed."""

    intake: Run
    release: Run
    output: DataFrame
    breaches: str

    def finish(self) -> bool:
        """Publish the input table, and the output table if the contract checks passed. Return whether they passed."""
        self.intake.publish()
        self.release.conclude(self.breaches)
        return not self.breaches


class AmountProduct:
    """The product's input and output ports, each a store under ``location``. Consumers read only ``output_port``."""

    def __init__(
        self, spark: SparkSession, location: str | None, descriptor: Descriptor
    ):
        self.descriptor = descriptor
        self.output_port = Store(spark, location)
        self.input_port = Store(spark, f"{self.output_port.location}/input-port")

    def stage(
        self,
        delivery_df: DataFrame,
        now: datetime | None = None,
        job_id: str | None = None,
    ) -> StagedDelivery:
        """Ingest a delivery, compute its output and validate the output against the contract as of ``now``.

        ``now`` defaults to the delivery's latest ``delivered_at``.
        """
        start_time = time.monotonic()
        descriptor = self.descriptor
        input_run = self.input_port.run(job_id)
        output_run = self.output_port.run(job_id)
        input_df = input_run.replace(descriptor.input.table, delivery_df)
        now = now or get_last_delivery_time(input_df)
        stats_df = descriptor.output.project(
            daily_amount_stats(descriptor.input.project(input_df))
        )
        output_df = output_run.replace(descriptor.output.table, stats_df)
        checks = descriptor.output.checks(OUTPUT_DAY, now) + build_type_checks(
            output_df.schema, descriptor.output.columns
        )
        violations = describe_failures(run_checks(output_df, checks).collect())
        output_run.report(
            new_rows=input_run.rows_written(descriptor.input.table),
            seconds=time.monotonic() - start_time,
        )
        return StagedDelivery(input_run, output_run, output_df, violations)


def get_last_delivery_time(amounts_df: DataFrame) -> datetime:
    """Return the latest ``delivered_at``, or the current time if there is none."""
    micros = amounts_df.agg(unix_micros(F.max("delivered_at"))).first()[0]
    return datetime.now(UTC) if micros is None else instant_from_micros(micros)


@job
def amount_stats_product(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    descriptor: str | None = None,
    now: datetime | str | None = None,
) -> DataFrame:
    """Run the product once over all delivered trips. Return the staged means and whether they were ``published``.

    If the contract is violated as of ``now``, consumers still see the previous output, and the run log retains the
    staged rows and the failure reason. ``descriptor`` is the path to the product's JSON descriptor.
    """
    product = AmountProduct(spark, output, read_descriptor(spark, descriptor))
    staged = product.stage(scan(spark, source, "trip_amounts"), now and instant(now))
    return staged.output.withColumn("published", lit(staged.finish()))


@job
def amount_contract_report(
    spark: SparkSession,
    source: str,
    descriptor: str | None = None,
    now: datetime | str | None = None,
) -> DataFrame:
    """Validate both the input and output dates against the contract, to show which violations the product fixes."""
    contract = read_descriptor(spark, descriptor).output
    amounts_df = scan(spark, source, "trip_amounts")
    now = now or get_last_delivery_time(amounts_df)
    day_checks = [
        check
        for check in contract.checks(OUTPUT_DAY, now)
        if check.column.lower() == OUTPUT_DAY
    ]
    input_report_df = run_checks(
        amounts_df.withColumnRenamed(INPUT_DAY, OUTPUT_DAY), day_checks
    )
    output_report_df = run_checks(
        daily_amount_stats(amounts_df), contract.checks(OUTPUT_DAY, now)
    )
    report_df = input_report_df.withColumn("port", lit("input")).union(
        output_report_df.withColumn("port", lit("output"))
    )
    return report_df.select("port", "rule", "violations", "passed")
