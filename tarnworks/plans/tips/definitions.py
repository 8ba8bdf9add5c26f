"""Independent DuckDB SQL reference queries that the tests compare the tip job results against."""

from tarnworks.plans.trips.definitions import EXPLORED_RIDES, pickup_period_predicate

_TIPPED_TRIPS_SQL = """
    SELECT *, log10(trip_miles) AS x, base_passenger_fare AS y, trip_time::DOUBLE AS z
    FROM taxi_trips
    WHERE trip_miles > 1 AND tips > 0 AND base_passenger_fare > 1
      AND NOT isnan(trip_miles + trip_time + base_passenger_fare + tolls + sales_tax + tips)
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
"""
_TRAINING_SQL = (
    f"{_TIPPED_TRIPS_SQL} AND {pickup_period_predicate('2023-01-01', '2023-03-31')}"
)


def _build_fit_sql(trips_sql: str, group_keys_sql: str = "") -> str:
    """Build the SQL for a least-squares fit of tips on x, y and z using Cramer's rule."""
    return f"""
        SELECT *,
               nullif(xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz), 0) AS det,
               (xt * (yy * zz - yz * yz) - xy * (yt * zz - yz * zt) + xz * (yt * yz - yy * zt)) / det AS a,
               (xx * (yt * zz - yz * zt) - xt * (xy * zz - yz * xz) + xz * (xy * zt - yt * xz)) / det AS b,
               (xx * (yy * zt - yt * yz) - xy * (xy * zt - yt * xz) + xt * (xy * yz - yy * xz)) / det AS c,
               mt - a * mx - b * my - c * mz AS d,
               (a * xt + b * yt + c * zt) / nullif(tt, 0) AS explained,
               n > 3 AND det > 1e-12 * xx * yy * zz AS solvable
        FROM (
            SELECT {group_keys_sql} count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(z) AS mz, avg(tips) AS mt,
                   var_pop(x) AS xx, var_pop(y) AS yy, var_pop(z) AS zz, var_pop(tips) AS tt,
                   covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz,
                   covar_pop(x, tips) AS xt, covar_pop(y, tips) AS yt, covar_pop(z, tips) AS zt
            FROM ({trips_sql})
            GROUP BY ALL
        )
    """


def _build_scoring_sql(trips_sql: str) -> str:
    return f"SELECT *, d + a * x + b * y + c * z AS predictions FROM ({trips_sql}), ({_build_fit_sql(_TRAINING_SQL)})"


TIP_TRAINING_DATASET = f"""
    SELECT coalesce((x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0), 0) AS log_trip_miles,
           coalesce((y - avg(y) OVER ()) / nullif(stddev_pop(y) OVER (), 0), 0) AS base_passenger_fare,
           coalesce((z - avg(z) OVER ()) / nullif(stddev_pop(z) OVER (), 0), 0) AS trip_time,
           tips, pickup_datetime
    FROM ({_TRAINING_SQL})
"""

TIP_MODEL_FIT = f"""
    SELECT n AS row_count, mt AS intercept, a * sqrt(xx) AS coef_log_trip_miles,
           b * sqrt(yy) AS coef_base_passenger_fare, c * sqrt(zz) AS coef_trip_time, explained AS r2
    FROM ({_build_fit_sql(_TRAINING_SQL)})
"""

TIP_MODEL_MONTHLY_SCORES = f"""
    SELECT file_month, count(*) AS row_count, avg(predictions) AS mean_prediction,
           1 - avg((tips - predictions) ^ 2) / nullif(var_pop(tips), 0) AS r2
    FROM ({_build_scoring_sql(_TIPPED_TRIPS_SQL)})
    GROUP BY ALL
"""

_TRAINING_WITH_ZONES_SQL = (
    f"SELECT * FROM ({_TRAINING_SQL}) LEFT JOIN taxi_zones ON pulocationid = locationid"
)

TIP_MODELS_BY_BOROUGH = f"""
    SELECT borough, n AS row_count, if(solvable, d, NULL) AS intercept,
           if(solvable, a, NULL) AS coef_log_trip_miles, if(solvable, b, NULL) AS coef_base_passenger_fare,
           if(solvable, c, NULL) AS coef_trip_time, if(solvable, explained, NULL) AS r2
    FROM ({_build_fit_sql(_TRAINING_WITH_ZONES_SQL, "borough,")})
"""

TIP_RESIDUALS = f"""
    SELECT pickup_datetime, tips, predictions, tips - predictions AS residual,
           min(tips) OVER () AS min_tips, max(tips) OVER () AS max_tips
    FROM ({_build_scoring_sql(_TRAINING_SQL)})
"""

TIP_RESIDUAL_DISTRIBUTION = f"""
    WITH residuals AS MATERIALIZED (SELECT residual FROM ({TIP_RESIDUALS})),
    extent AS (
        SELECT min(residual) AS low, (max(residual) - min(residual)) / 30 AS width,
               stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth
        FROM residuals
    ), bins AS (
        SELECT bin::INT AS bin, low + (bin - 1) * width AS bin_start, low + bin * width AS bin_end, bandwidth
        FROM extent, range(1, 31) AS numbers(bin)
        WHERE width > 1e-10
    ), estimates AS (
        SELECT bin, bin_start, bin_end,
               count(*) FILTER (residual >= bin_start AND (residual < bin_end OR bin = 30)) AS row_count,
               avg(exp(-0.5 * ((residual - (bin_start + bin_end) / 2) / bandwidth) ^ 2) / bandwidth)
                   / sqrt(2 * pi()) AS estimate
        FROM bins, residuals
        GROUP BY ALL
    )
    SELECT * EXCLUDE (estimate), if(estimate < 1e-12, 0, estimate) AS density FROM estimates
"""

TRIP_CORRELATION_MATRIX = f"""
    WITH rides AS (
        SELECT [epoch(pickup_datetime), epoch(dropoff_datetime), pulocationid, dolocationid, trip_miles, trip_time,
                base_passenger_fare, tolls, sales_tax, tips]::DOUBLE[] AS ride
        FROM ({EXPLORED_RIDES})
    ), names AS (
        SELECT unnest(range(1, 11)) AS place,
               unnest(['pickup_datetime', 'dropoff_datetime', 'pulocationid', 'dolocationid', 'trip_miles',
                       'trip_time', 'base_passenger_fare', 'tolls', 'sales_tax', 'tips']) AS name
    ), pairs AS (
        SELECT a.name AS column_a, b.name AS column_b, ride[a.place] AS x, ride[b.place] AS y
        FROM names AS a CROSS JOIN names AS b LEFT JOIN rides ON NOT isnan(ride[a.place] + ride[b.place])
    )
    SELECT column_a, column_b, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs
    GROUP BY ALL
"""

TIP_CORRELATIONS = f"""
    SELECT column_a AS feature, r, row_number() OVER (ORDER BY r DESC NULLS LAST, column_a)::INT AS rank
    FROM ({TRIP_CORRELATION_MATRIX})
    WHERE column_b = 'tips' AND column_a <> 'tips'
"""
