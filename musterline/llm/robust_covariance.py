"""Minimum covariance determinant (MCD) estimation for any number of cohorts at once, in Spark SQL.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), initialised at the
median and regularised as in Boudt et al. (2020), so that a near-constant feature still has nonzero
variance. Each step is one aggregation with map-side partial sums, so one huge cohort costs no more
than many small ones, and the estimates stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.llm.frames import broadcast_if_small

# Points are ranked by log-scale distance buckets (shells), each about 3% wider than the previous.
_SHELLS_PER_LOG_UNIT = 32
# A cohort has converged once a step shrinks its scale by less than this fraction per dimension.
_CONVERGENCE_TOLERANCE = 0.002


def fit_robust_covariance(
    points: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Estimate each cohort's robust center and flattened precision (inverse covariance) matrix.

    ``points`` has a cohort column and a feature array x. Estimates are fitted to the support set,
    the most tightly clustered ``support`` fraction of the points. ``min_stddevs`` gives each
    feature a standard deviation whose square is added to the observed variance. Iterates until no
    cohort's covariance determinant decreases any further.
    """
    num_features = len(min_stddevs)
    row_bytes = 8 * (num_features + 2) ** 2
    covariance_floor = [
        min_stddevs[i] ** 2 * (i == j)
        for i, j in product(range(num_features), repeat=2)
    ]
    # Rounding bounds the number of distinct values that the exact median has to count.
    medians = F.array(
        *(F.median(F.round(F.col("x")[i], 2)) for i in range(num_features))
    )
    precision = F.lit(
        [1 / variance if variance else 0.0 for variance in covariance_floor]
    )
    initial_estimates = points.groupBy("cohort").agg(
        medians.alias("center"),
        precision.alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )
    estimates = broadcast_if_small(initial_estimates, row_bytes)

    # Truncating a normal distribution to its support set shrinks the covariance by this factor.
    consistency_factor = (
        chi_squared_cdf(chi_squared_quantile(support, num_features), num_features + 2)
        / support
    )
    covariance_exprs = [
        f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) / {consistency_factor}D + {floor}D"
        for (i, j), floor in zip(
            product(range(num_features), repeat=2), covariance_floor, strict=True
        )
    ]
    inverted = _invert_matrix(
        F.expr(f"array({', '.join(covariance_exprs)})"), num_features
    )
    log_det = F.col("inverted.log_det")
    while True:
        moments = _support_moments(
            points.join(estimates, "cohort"), num_features, support
        )
        updated_estimates = moments.withColumn("inverted", inverted).select(
            "cohort",
            F.array(*(f"m{i}" for i in range(num_features))).alias("center"),
            F.col("inverted.matrix").alias("precision"),
            F.least(log_det, "log_det").alias("log_det"),
            (
                log_det < F.col("log_det") - 2 * num_features * _CONVERGENCE_TOLERANCE
            ).alias("shrunk"),
        )
        estimates = broadcast_if_small(updated_estimates, row_bytes)
        if estimates.filter("shrunk").isEmpty():
            return estimates.select("cohort", "center", "precision")


def squared_mahalanobis_distance(num_features: int) -> Column:
    """Return the squared Mahalanobis distance of column x, given the center and precision columns."""
    terms = [
        f"{1 + (i != j)} * precision[{i * num_features + j}] * (x[{i}] - center[{i}])"
        f" * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(num_features), 2)
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_value, total = dof / 2, value / 2, 0.0
    for k in count():
        term = math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        total += term
        if k > half_value and term < 1e-16:
            return total


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _support_moments(points: DataFrame, num_features: int, support: float) -> DataFrame:
    """Compute first and second moments over the points nearest to each cohort's center.

    The outermost distance bucket of this support set gets a fractional weight. The set always has
    enough points to span all dimensions, unless the cohort is too small, in which case the whole
    cohort is used.
    """
    terms = {f"m{i}": f"x[{i}]" for i in range(num_features)} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(num_features), 2)
    }
    bucket = F.floor(
        F.log1p(squared_mahalanobis_distance(num_features)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    bucket_sums = points.groupBy("cohort", "log_det", bucket).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    cohort_window = Window.partitionBy("cohort")
    cohort_size = F.sum("n").over(cohort_window)
    preceding_count = F.sum("n").over(cohort_window.orderBy("shell")) - F.col("n")
    support_size = F.greatest(
        support * cohort_size, (cohort_size + num_features + 1) / 2
    )
    return (
        bucket_sums.withColumn(
            "weight", F.least((support_size - preceding_count) / F.col("n"), F.lit(1.0))
        )
        .filter(F.col("weight") > 0)
        .groupBy("cohort", "log_det")
        .agg(
            *(
                F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in terms
            )
        )
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a flattened positive definite matrix by Gauss-Jordan; return struct(matrix, log_det)."""

    def eliminate(state: Column, k: Column) -> Column:
        current = state["matrix"]
        pivot = current[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - current[i * size + k] * current[k * size + j] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(current, update_entry).alias("matrix"), log_det.alias("log_det")
        )

    initial_state = F.struct(matrix, F.lit(0.0)).cast(
        "struct<matrix: array<double>, log_det: double>"
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), initial_state, eliminate)
