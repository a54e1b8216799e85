"""Compute minimum covariance determinant (MCD) estimates for many strata at once, using only Spark SQL.

A stratum's estimate is the mean and covariance of the subset of its points with the smallest covariance
determinant. Starting from the medians, each concentration step refits to the points nearest to the previous
estimate (Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator",
1999). Each step is one aggregation over all points. They are partially aggregated into narrow distance bins
before the shuffle, which reduces a stratum of any size to a few hundred rows.

Each covariance is regularized by adding the identity matrix, so it stays invertible when most points share a
value in one coordinate (Boudt et al., "The minimum regularized covariance determinant estimator", 2020). Scale
the coordinates so that a difference of 1 is within normal variation.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

MAX_BROADCAST_ESTIMATES = 50_000

_BINS_PER_LOG_UNIT = 16
_REWEIGHTING_QUANTILE = 0.975
_LOG_DET_TOLERANCE = 0.02
_MAX_ITERATIONS = 30


def robust_estimates(
    points: DataFrame, n_dims: int, support: float, min_points: int
) -> DataFrame:
    """Estimate ``center`` and the row-major ``precision`` matrix for each ``stratum`` with at least ``min_points``.

    ``points`` has the columns ``stratum`` and ``point``, an array of ``n_dims`` numbers, and is scanned once
    per step. ``support`` is the fraction of points used for the fit. A final reweighting step includes all
    inliers under that fit to reduce the variance of the estimate.
    """
    cumulative = Window.partitionBy("stratum").orderBy("shell")
    n_support = F.ceil(support * F.sum("n").over(Window.partitionBy("stratum")))
    weight = F.greatest(
        F.lit(0),
        F.least(F.lit(1), 1 + (n_support - F.sum("n").over(cumulative)) / F.col("n")),
    )
    estimates = materialize(_initial_estimates(points, n_dims, min_points), "estimates")
    for _ in range(_MAX_ITERATIONS):
        estimates = _refit(points, estimates, n_dims, weight, support)
        if estimates.filter(
            F.col("last_log_det") - F.col("log_det") > _LOG_DET_TOLERANCE
        ).isEmpty():
            break
    is_inlier = F.col("shell") <= _distance_bin(
        F.lit(chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims))
    )
    reweighted = _refit(
        points,
        estimates,
        n_dims,
        F.when(is_inlier, 1).otherwise(weight),
        _REWEIGHTING_QUANTILE,
    )
    return reweighted.select("stratum", "center", "precision")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``x`` > 0, using the incomplete gamma series."""
    shape, half_x = dof / 2, x / 2
    indices = range(int(2 * half_x) + 60)
    return math.fsum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _distance_bin(distance: Column) -> Column:
    return F.floor(_BINS_PER_LOG_UNIT * F.log1p(distance))


def _initial_estimates(points: DataFrame, n_dims: int, min_points: int) -> DataFrame:
    """Initialize estimates with identity precision and per-coordinate medians approximated from histograms."""
    values = points.select("stratum", F.posexplode("point").alias("axis", "value"))
    histograms = values.groupBy(
        "stratum", "axis", (F.rint(4 * F.col("value")) / 4).alias("value")
    ).count()
    axis_window = Window.partitionBy("stratum", "axis")
    n = F.sum("count").over(axis_window)
    running_count = F.sum("count").over(axis_window.orderBy("value"))
    upper_halves = histograms.withColumn(
        "is_upper", (n >= min_points) & (2 * running_count >= n)
    ).filter("is_upper")
    medians = F.array(
        *[F.expr(f"min(value) FILTER (WHERE axis = {i})") for i in range(n_dims)]
    )
    identity = F.lit([float(i == j) for i, j in product(range(n_dims), repeat=2)])
    centers = upper_halves.groupBy("stratum").agg(medians.alias("center"))
    return centers.withColumns({"precision": identity, "log_det": F.lit(math.inf)})


def _refit(
    points: DataFrame,
    estimates: DataFrame,
    n_dims: int,
    weight: Column,
    fraction: float,
) -> DataFrame:
    """Refit the estimates by binning points on distance from the current ones and weighting each bin by ``weight``.

    A consistency correction offsets the variance lost by truncating a normal distribution to its central ``fraction``.
    """
    moments = {f"m_{i}": f"point[{i}]" for i in range(n_dims)}
    moments |= {
        f"m_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    }
    bins = (
        join_keys(points, estimates, ["stratum"], "inner", MAX_BROADCAST_ESTIMATES)
        .groupBy(
            "stratum", "log_det", _distance_bin(squared_distance(n_dims)).alias("shell")
        )
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"sum({term}) AS {name}") for name, term in moments.items()],
        )
    )
    means = (
        bins.withColumn("weight", weight)
        .groupBy("stratum", F.col("log_det").alias("last_log_det"))
        .agg(
            *[
                F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            ]
        )
    )
    correction = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_dims), n_dims + 2
    )
    covariance = ", ".join(
        f"{correction}d * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) + {int(i == j)}"
        for i, j in product(range(n_dims), repeat=2)
    )
    center = F.array(*[f"m_{i}" for i in range(n_dims)]).alias("center")
    fitted = means.select(
        "stratum",
        "last_log_det",
        center,
        _invert_matrix(f"array({covariance})", n_dims).alias("inverse"),
    )
    return materialize(
        fitted.select("stratum", "last_log_det", "center", "inverse.*"), "estimates"
    )


def _invert_matrix(matrix_sql: str, n_dims: int) -> Column:
    """Compute the inverse (``precision``) and ``log_det`` of a positive definite matrix with the sweep operator."""
    pivot = f"s.cells[k * {n_dims + 1}]"
    row = f"CAST(cell DIV {n_dims} AS int)"
    column = f"cell % {n_dims}"
    return F.expr(f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('cells', {matrix_sql}, 'log_det', 0d),
            (s, k) -> named_struct(
                'cells', transform(s.cells, (value, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / value
                    WHEN {row} = k OR {column} = k THEN value / {pivot}
                    ELSE value - s.cells[{row} * {n_dims} + k] * s.cells[k * {n_dims} + {column}] / {pivot}
                END),
                'log_det', s.log_det + ln({pivot})),
            s -> named_struct('precision', transform(s.cells, value -> -value), 'log_det', s.log_det))
    """)
