"""Feature engineering and training data preparation for the tip model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log10

from tarnworks.functions.times import Period, epoch_seconds
from tarnworks.jobs import job
from tarnworks.operators.regression import FeatureScaler
from tarnworks.operators.sampling import with_split
from tarnworks.operators.statistics import correlation_matrix, target_correlations
from tarnworks.plans.trips.tables import EXPLORATION_PERIOD, RIDE_COLUMNS, read_trips

logger = logging.getLogger(__name__)

TRAINING_PERIOD = Period("2023-01-01T00:00:00-05:00", "2023-03-31T00:00:00-05:00")
FEATURES = ["log_trip_miles", "base_passenger_fare", "trip_time"]
TARGET = "tips"


def filter_tipped_trips(trips: DataFrame) -> DataFrame:
    """Keep complete, tipped trips over one mile with a base fare above $1, and add ``log_trip_miles``.

    A null or NaN in any of ``RIDE_COLUMNS``, even a non-feature, drops the row because the record is unreliable.
    """
    is_eligible = (
        (col("trip_miles") > 1) & (col("base_passenger_fare") > 1) & (col(TARGET) > 0)
    )
    return (
        trips.filter(is_eligible)
        .dropna(subset=RIDE_COLUMNS)
        .withColumn("log_trip_miles", log10("trip_miles"))
    )


@job
def tip_training_dataset(
    spark: SparkSession, source: str, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Return the training trips with standardized features."""
    trips = filter_tipped_trips(read_trips(spark, source, period))
    scaler = FeatureScaler.fit(trips, FEATURES)
    logger.info("The training dataset has %d rows", scaler.row_count)
    return trips.withColumns(scaler.columns()).select(
        *FEATURES, TARGET, "pickup_datetime"
    )


@job
def trip_dataset_split(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Assign every trip to the train, validation or test set using a reproducible 80/10/10 split."""
    return with_split(
        read_trips(spark, source, columns=[*RIDE_COLUMNS, "file_month"]), seed=seed
    )


@job
def trip_correlation_matrix(
    spark: SparkSession, source: str, period: Period = EXPLORATION_PERIOD
) -> DataFrame:
    """Compute pairwise correlations between the ride columns for feature selection."""
    return correlation_matrix(_read_numeric_trips(spark, source, period), RIDE_COLUMNS)


@job
def tip_correlations(
    spark: SparkSession, source: str, period: Period = EXPLORATION_PERIOD
) -> DataFrame:
    """Rank the ride columns by their correlation with tips."""
    candidate_features = [column for column in RIDE_COLUMNS if column != TARGET]
    return target_correlations(
        _read_numeric_trips(spark, source, period), candidate_features, TARGET
    )


def _read_numeric_trips(spark: SparkSession, source: str, period: Period) -> DataFrame:
    trips = read_trips(spark, source, period, RIDE_COLUMNS)
    return trips.withColumns(
        {
            column: epoch_seconds(column)
            for column in ("pickup_datetime", "dropoff_datetime")
        }
    )
