"""Tests for least squares, correlations and distributions against NumPy reference results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarnworks.functions.times import Period
from tarnworks.operators.regression import LinearModel, FeatureScaler, fit_least_squares
from tarnworks.operators.statistics import correlation_matrix, distribution
from tarnworks.plans.tips.definitions import TIP_TRAINING_DATASET
from tarnworks.plans.tips.features import FEATURES, trip_dataset_split
from tarnworks.plans.tips.model import (
    tip_model_monthly_scores,
    tip_predictions,
    tip_split_scores,
)
from tarnworks.plans.trips.tables import RIDE_COLUMNS, TRIP_SCHEMA, read_trips
from tarnworks.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    table,
    utc,
    write_tables,
)


def test_scaler_uses_population_stddev(spark):
    df = table(spark, [(1.0, 0.1), (3.0, 0.1)] * 7, "a double, constant double", 3)
    scaled = df.withColumns(FeatureScaler.fit(df, ["a", "constant"]).columns())
    assert set(collect_rows(scaled.select(F.round("a", 9), "constant"))) == {
        (-1, 0),
        (1, 0),
    }


def test_least_squares_fits_each_group_including_degenerate_cases(spark):
    x = np.random.default_rng(3).normal(size=(60, 3))
    groups = {
        "plain": np.c_[x[:, :2] + 1e4, x @ [2, -1, 0.5]],
        "constant": np.c_[x[:, 0], np.full(60, 0.1), 2 * x[:, 0] + 1],
        "collinear": np.c_[x[:, 0], 3 * x[:, 0], 2 * x[:, 0] + 1],
        "flat": np.c_[x[:, :2], np.full(60, 0.7)],
        None: x[:2],
    }
    rows = [
        (key, *row)
        for key, values in groups.items()
        for row in [*values.tolist(), (None, 1.0, 1.0)]
    ]
    fits_df = fit_least_squares(
        table(spark, rows, "key string, a double, b double, y double", 4),
        ["a", "b"],
        "y",
        ["key"],
    )
    fits = {fit.key: fit for fit in fits_df.collect()}

    def get_coefficients(key):
        return [fits[key].intercept, fits[key].coef_a, fits[key].coef_b]

    full_rank_data = groups["plain"]
    expected, rss, *_ = np.linalg.lstsq(
        np.c_[np.ones(60), full_rank_data[:, :2]], full_rank_data[:, 2]
    )
    assert get_coefficients("plain") == pytest.approx(expected)
    assert fits["plain"].r2 == pytest.approx(
        1 - rss[0] / 60 / full_rank_data[:, 2].var()
    )
    assert get_coefficients("constant") == pytest.approx(
        [1, 2, 0]
    ) and get_coefficients("collinear") == pytest.approx([1, 2, 0])
    assert (
        get_coefficients("flat") == pytest.approx([0.7, 0, 0])
        and fits["flat"].r2 is None
    )
    assert {key for key, fit in fits.items() if fit.is_unique} == {"plain", "flat"}


def test_model_round_trips_through_store(spark, output):
    df = spark.range(10).select(col("id").alias("x"), (2 * col("id") + 1).alias("y"))
    model = LinearModel.fit(df, ["x"], "y")
    reloaded = LinearModel.from_table(
        Store(spark, output).replace("model", model.to_table(spark))
    )
    assert reloaded == model and model.r2 == pytest.approx(1)
    assert_same_rows(
        df.select(reloaded.prediction()), df.select(col("y").cast("double"))
    )


def test_predictions_use_model_fit_on_train_split_only(spark, any_source, output):
    result = tip_predictions(spark, any_source, output)
    assert_matches_sql(
        result.drop("split", "predictions"), TIP_TRAINING_DATASET, any_source
    )
    scored = result.toArrow().to_pandas()
    design_matrix = np.c_[np.ones(len(scored)), scored[FEATURES]]
    train_mask = scored.split == "train"
    weights = np.linalg.lstsq(design_matrix[train_mask], scored.tips[train_mask])[0]
    assert scored.predictions.to_numpy() == pytest.approx(design_matrix @ weights)

    r2 = {
        name: 1
        - ((group.tips - group.predictions) ** 2).mean() / group.tips.var(ddof=0)
        for name, group in scored.groupby("split")
    }
    store = Store(spark, output)
    assert store.resolve().metrics == pytest.approx(
        {"validation_r2": r2["validation"], "test_r2": r2["test"]}
    )
    assert_same_rows(
        store.read("tip_predictions"), result.where("split = 'test'").drop("split")
    )
    assert dict(
        collect_rows(tip_split_scores(spark, any_source).select("split", "r2"))
    ) == pytest.approx(r2)


def make_tipped_trip(month, index, tip_rate):
    """Build a complete trip record that varies with ``index`` and whose tip is ``tip_rate`` times its fare."""
    timestamps = dict.fromkeys(
        ["pickup_datetime", "dropoff_datetime"], utc(f"{month}-10")
    )
    features = {
        "trip_miles": 2.0 + index % 3,
        "trip_time": index**2 % 11,
        "base_passenger_fare": 10.0 * index,
    }
    return (
        dict.fromkeys(RIDE_COLUMNS, 1)
        | timestamps
        | features
        | {"tips": tip_rate * 10 * index, "file_month": month}
    )


def test_split_ratios_hold_with_many_duplicate_trips(spark, tmp_path):
    trips = [
        make_tipped_trip("2023-01", min(index, 2000), 0.1) for index in range(1, 3001)
    ]
    predictions = tip_predictions(
        spark, write_tables(tmp_path, taxi_trips=table(spark, trips, TRIP_SCHEMA))
    )
    split_ratios = {
        name: count / 3000
        for name, count in predictions.groupBy("split").count().collect()
    }
    assert split_ratios == pytest.approx(
        {"train": 0.8, "validation": 0.1, "test": 0.1}, abs=0.022
    )


def test_monthly_scores_use_model_trained_on_requested_period(spark, tmp_path, output):
    trips = [
        make_tipped_trip(month, n, rate)
        for month, rate in (("2022-06", 0.2), ("2023-01", 0.1))
        for n in range(1, 8)
    ]
    source = write_tables(tmp_path, taxi_trips=table(spark, trips, TRIP_SCHEMA))
    june_period = Period("2022-06-01", "2022-07-01")
    tip_predictions(spark, source, output, june_period)
    # Absolute residuals are 1 to 7, so the residual sum of squares is 140. The tips' total sums of squares are 112 and 28.
    expected = [("2022-06", 7, 4.0, 1 - 140 / 112), ("2023-01", 7, 4.0, 1.0)]
    assert_same_rows(tip_model_monthly_scores(spark, source, output), expected)
    expected = [("2022-06", 7, 8.0, 1.0), ("2023-01", 7, 8.0, 1 - 140 / 28)]
    assert_same_rows(
        tip_model_monthly_scores(spark, source, output, june_period), expected
    )


def test_trip_split_preserves_rows_and_matches_split_ratios(spark, any_source):
    split_df = trip_dataset_split(spark, any_source)
    assert_same_rows(
        split_df.drop("split"),
        read_trips(spark, any_source, columns=[*RIDE_COLUMNS, "file_month"]),
    )
    counts = Counter(name for (name,) in collect_rows(split_df.select("split")))
    for name, weight in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert (
            abs(counts[name] / counts.total() - weight)
            < 4 * (weight * (1 - weight) / counts.total()) ** 0.5
        )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 2))
    # The last column is constant wherever the second has a value.
    values = np.c_[
        1.6e9 + x[:, 0], x.sum(axis=1), np.r_[rng.normal(size=50), np.full(250, 0.1)]
    ]
    values[:50, 1] = values[::9, 0] = np.nan
    df = table(
        spark,
        [*values.tolist(), (None, None, None)],
        "time double, b double, c double",
        4,
    )
    corr = {
        (a, b): value
        for a, b, value in collect_rows(correlation_matrix(df, df.columns))
    }
    complete_mask = ~np.isnan(values[:, :2]).any(axis=1)
    assert (
        len(corr) == 9 and corr["b", "c"] is None and corr["c", "c"] == pytest.approx(1)
    )
    assert (
        corr["time", "b"]
        == corr["b", "time"]
        == pytest.approx(np.corrcoef(values[complete_mask, :2].T)[0, 1], abs=1e-9)
    )
    assert [
        value for *_, value in collect_rows(correlation_matrix(df.limit(0), df.columns))
    ] == [None] * 9


def test_distribution_includes_empty_bins_and_max_value(spark):
    values = np.array([0.0, 1.0, 1.0, 4.0])
    bins = collect_rows(
        distribution(table(spark, [(v,) for v in [*values, None]], "v double"), "v", 4)
    )
    bandwidth = values.std(ddof=1) * 4**-0.2
    bin_centers = np.arange(4) + 0.5
    density = [
        np.exp(-0.5 * ((values - c) / bandwidth) ** 2).mean()
        / bandwidth
        / (2 * np.pi) ** 0.5
        for c in bin_centers
    ]
    assert [row[:4] for row in bins] == [
        (1, 0, 1, 1),
        (2, 1, 2, 2),
        (3, 2, 3, 0),
        (4, 3, 4, 1),
    ]
    assert [row[4] for row in bins] == pytest.approx(density)
    assert distribution(table(spark, [(1.0,), (1.0,)], "v double"), "v", 4).count() == 0
