"""Training, scoring and evaluation of the tip regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tarnworks.functions.numbers import row_hash
from tarnworks.functions.times import Period
from tarnworks.jobs import job
from tarnworks.operators.regression import (
    LinearModel,
    FeatureScaler,
    fit_least_squares,
    r_squared,
)
from tarnworks.operators.sampling import with_copy_numbers, with_split
from tarnworks.operators.statistics import distribution
from tarnworks.plans.tips.features import (
    FEATURES,
    TARGET,
    TRAINING_PERIOD,
    filter_tipped_trips,
)
from tarnworks.plans.trips.tables import (
    RIDE_COLUMNS,
    read_trips,
    read_zones,
    with_pickup_zone,
)
from tarnworks.sources.store import Store
from tarnworks.workspace import scratch_table

# Table names for the model fit on all training trips and the model fit with a holdout set for evaluation.
MODEL = "tip_model"
SPLIT_MODEL = "tip_split_model"

# Differences between residuals below this threshold (in dollars) are floating-point noise.
RESIDUAL_TOLERANCE = 1e-9


def compute_fit_metrics(scored: DataFrame, group_column: str) -> DataFrame:
    """Compute ``row_count``, ``mean_prediction`` and ``r2`` for scored trips, grouped by ``group_column``."""
    return scored.groupBy(group_column).agg(
        count("*").alias("row_count"),
        avg("predictions").alias("mean_prediction"),
        r_squared(TARGET, "predictions").alias("r2"),
    )


@job
def tip_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = TRAINING_PERIOD,
    seed: int = 42,
) -> DataFrame:
    """Train on 80% of the tipped trips, then score all of them with the model reloaded from storage.

    The model and the test set predictions are published together, and the validation and test R-squared are
    recorded in the run log. The returned features are standardized. Duplicate trips are assigned to splits
    independently, so the split ratios hold regardless of the number of duplicates.
    """
    trips = filter_tipped_trips(read_trips(spark, source, period))
    trips = with_copy_numbers(
        trips.select(
            *FEATURES, TARGET, "pickup_datetime", row_hash(RIDE_COLUMNS).alias("ride")
        )
    )
    # Materialize this small subset of the source because it is scanned five times below.
    trips = scratch_table(
        with_split(trips, seed=seed, keys=["ride", "copy"]).drop("ride", "copy")
    )
    fitted_model = LinearModel.fit(
        trips.filter(col("split") == "train"),
        FEATURES,
        TARGET,
        FeatureScaler.fit(trips, FEATURES),
    )
    with Store(spark, output).run() as run:
        model = LinearModel.from_table(
            run.replace(SPLIT_MODEL, fitted_model.to_table(spark))
        )
        scored = trips.withColumn("predictions", model.prediction()).withColumns(
            model.scaling.columns()
        )
        holdout_metrics = compute_fit_metrics(
            scored.filter(col("split") != "train"), "split"
        )
        run.report(**{f"{row.split}_r2": row.r2 for row in holdout_metrics.collect()})
        run.replace(
            "tip_predictions", scored.filter(col("split") == "test").drop("split")
        )
    return scored


@job
def tip_split_scores(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Return the model's R-squared on the train, validation and test sets to check for overfitting."""
    return compute_fit_metrics(
        tip_predictions(spark, source, output, seed=seed), "split"
    )


@job
def tip_model_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Fit on all training trips, save the model, and return its standardized coefficients and fit metrics."""
    model_df = _fit_and_save(Store(spark, output), source, period)
    coefficients = [
        col("coefficients")[i].alias(f"coef_{feature}")
        for i, feature in enumerate(FEATURES)
    ]
    return model_df.select("row_count", "intercept", *coefficients, "r2")


@job
def tip_model_monthly_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Score the full history with the saved model and return monthly metrics to monitor drift.

    If ``output`` has no model fit on all training trips in ``period``, one is trained and saved there first.
    """
    store = Store(spark, output)
    if not store.exists(MODEL) or store.read(MODEL).first().asDict().get(
        "period"
    ) != str(period):
        _fit_and_save(store, source, period)
    model = LinearModel.from_table(store.read(MODEL).drop("period"))
    trips = filter_tipped_trips(read_trips(spark, source))
    return compute_fit_metrics(
        trips.withColumn("predictions", model.prediction()), "file_month"
    )


@job
def tip_models_by_borough(
    spark: SparkSession, source: str, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Fit one regression per pickup borough on unscaled features. Results are null if there is no unique solution."""
    trips = with_pickup_zone(
        filter_tipped_trips(read_trips(spark, source, period)),
        read_zones(spark, source),
    )
    result_columns = ["intercept", *(f"coef_{feature}" for feature in FEATURES), "r2"]
    return fit_least_squares(trips, FEATURES, TARGET, by=["borough"]).select(
        "borough",
        "row_count",
        *(when(col("is_unique"), col(name)).alias(name) for name in result_columns),
    )


@job
def tip_residuals(
    spark: SparkSession, source: str, period: Period = TRAINING_PERIOD
) -> DataFrame:
    """Return actual and predicted tips with their residuals, plus the min and max tip for scaling plot axes."""
    trips = filter_tipped_trips(read_trips(spark, source, period))
    return _with_residuals(trips).select(
        "pickup_datetime",
        TARGET,
        "predictions",
        "residual",
        trips.agg(F.min(TARGET)).scalar().alias("min_tips"),
        trips.agg(F.max(TARGET)).scalar().alias("max_tips"),
    )


@job
def tip_residual_distribution(
    spark: SparkSession, source: str, period: Period = TRAINING_PERIOD, bins: int = 30
) -> DataFrame:
    """Compute a histogram and kernel density estimate of the residuals."""
    residuals = _with_residuals(filter_tipped_trips(read_trips(spark, source, period)))
    return distribution(residuals, "residual", bins, RESIDUAL_TOLERANCE)


def _fit_and_save(store: Store, source: str, period: Period) -> DataFrame:
    model = LinearModel.fit(
        filter_tipped_trips(read_trips(store.spark, source, period)), FEATURES, TARGET
    )
    return store.replace(
        MODEL, model.to_table(store.spark).withColumn("period", lit(str(period)))
    )


def _with_residuals(trips: DataFrame) -> DataFrame:
    scored = trips.withColumn(
        "predictions", LinearModel.fit(trips, FEATURES, TARGET).prediction()
    )
    return scored.withColumn("residual", col(TARGET) - col("predictions"))
