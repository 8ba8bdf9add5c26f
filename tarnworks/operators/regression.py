"""Feature scaling and ordinary least squares (OLS) regression.

A least-squares fit needs only means and covariances, which Spark computes in one pass with partial aggregation.
Only a few values per group are shuffled, regardless of its size, and a group's rows are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    var_pop,
    when,
)

from tarnworks.functions.numbers import safe_ratio
from tarnworks.sources.tables import create_summary_table

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10

MODEL_SCHEMA = (
    "scaling struct<features: array<string>, means: array<double>, deviations: array<double>, row_count: bigint>, "
    "coefficients array<double>, intercept double, row_count bigint, r2 double"
)


def is_non_constant(column: Column | str) -> Column:
    """Return whether a column has at least two distinct values. A constant's computed variance may not be exactly 0."""
    return coalesce(F.min(column) < F.max(column), lit(False))


def r_squared(target: str, prediction: str) -> Column:
    """Return the R-squared aggregate, ``1 - MSE / variance``, or null if the target is constant."""
    residual = col(target) - col(prediction)
    return when(
        is_non_constant(target),
        1 - safe_ratio(avg(residual * residual), var_pop(target)),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on ``features`` with an intercept and no regularization, once per ``by`` group.

    Returns ``row_count``, ``intercept``, ``coef_NAME`` per feature, ``r2``, ``is_unique``, and each feature's
    ``mean_NAME`` and ``deviation_NAME``. A constant or collinear feature gets coefficient 0 and sets
    ``is_unique`` to false. Rows with missing values are dropped.
    """
    columns = [*features, target]
    indices = range(len(columns))
    target_idx = len(features)

    def cov(i: int, j: int) -> Column:
        return col(f"_cov_{i}_{j}")

    stats_df = (
        df.dropna(subset=columns)
        .groupBy(*by)
        .agg(
            *_scaling_aggregates(columns),
            *(
                covar_pop(columns[min(i, j)], columns[max(i, j)]).alias(f"_cov_{i}_{j}")
                for i in indices
                for j in indices
            ),
        )
    )
    # Gauss-Jordan elimination on each group's covariance matrix, one projection per feature. Afterwards the
    # last column holds the coefficients and, in its last entry, the residual variance.
    stats_df = stats_df.withColumn("is_unique", col("row_count") > target_idx)
    for k, feature in enumerate(features):
        variance = col(f"deviation_{feature}") ** 2
        is_independent = (variance > 0) & (
            cov(k, k) > COLLINEARITY_TOLERANCE * variance
        )
        updates = {"is_unique": col("is_unique") & is_independent}
        for j in indices[k + 1 :]:
            normalized = when(
                is_independent, safe_ratio(cov(k, j), cov(k, k))
            ).otherwise(0.0)
            updates |= {
                f"_cov_{i}_{j}": (
                    normalized if i == k else cov(i, j) - cov(i, k) * normalized
                )
                for i in indices
            }
        stats_df = stats_df.withColumns(updates)

    explained_mean = sum(
        cov(k, target_idx) * col(f"mean_{feature}")
        for k, feature in enumerate(features)
    )
    return stats_df.select(
        *by,
        "row_count",
        (col(f"mean_{target}") - explained_mean).alias("intercept"),
        *(
            cov(k, target_idx).alias(f"coef_{feature}")
            for k, feature in enumerate(features)
        ),
        (
            1 - safe_ratio(cov(target_idx, target_idx), col(f"deviation_{target}") ** 2)
        ).alias("r2"),
        "is_unique",
        *(
            f"{statistic}_{feature}"
            for feature in features
            for statistic in ("mean", "deviation")
        ),
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features by their mean and population standard deviation. A constant feature becomes 0."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        return cls._from_row(df.agg(*_scaling_aggregates(features)).first(), features)

    @classmethod
    def _from_row(cls, row: Row, features: Sequence[str]) -> FeatureScaler:
        means = [row[f"mean_{feature}"] or 0.0 for feature in features]
        return cls(
            list(features),
            means,
            [row[f"deviation_{feature}"] for feature in features],
            row.row_count,
        )

    def columns(self) -> dict[str, Column]:
        """Return the standardized column expressions, keyed by feature name."""
        return {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        }


@dataclass(frozen=True)
class LinearModel:
    """A fitted OLS model and its scaler. The intercept and coefficients apply to the standardized features."""

    scaling: FeatureScaler
    coefficients: list[float]
    intercept: float | None
    row_count: int
    r2: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        scaler: FeatureScaler | None = None,
    ) -> LinearModel:
        """Fit on unscaled ``df`` in one pass. By default, the scaler is fitted on the same rows."""
        fit = fit_least_squares(df, features, target).first()
        scaler = scaler or FeatureScaler._from_row(fit, features)
        slopes = [fit[f"coef_{feature}"] for feature in scaler.features]
        coefficients = [
            slope * stddev for slope, stddev in zip(slopes, scaler.deviations)
        ]
        offset = sum(slope * mean for slope, mean in zip(slopes, scaler.means))
        return cls(
            scaler,
            coefficients,
            fit.intercept + offset if fit.row_count else None,
            fit.row_count,
            fit.r2,
        )

    def prediction(self) -> Column:
        """Return an expression that predicts the target from unscaled features."""
        terms = (
            scaled * weight
            for scaled, weight in zip(
                self.scaling.columns().values(), self.coefficients
            )
        )
        return sum(terms, lit(self.intercept).cast("double"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row table so that it can be stored and versioned with its predictions."""
        return create_summary_table(spark, [asdict(self).values()], MODEL_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        params = df.first().asDict(recursive=True)
        return cls(**{**params, "scaling": FeatureScaler(**params["scaling"])})


def _scaling_aggregates(columns: Sequence[str]) -> list[Column]:
    means = [avg(name).alias(f"mean_{name}") for name in columns]
    stddevs = [
        when(is_non_constant(name), stddev_pop(name))
        .otherwise(0.0)
        .alias(f"deviation_{name}")
        for name in columns
    ]
    return [count("*").alias("row_count"), *means, *stddevs]
