"""Linear regression. Spark aggregates the rows into sufficient statistics, and models are fitted from those."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.statistics import stddev_or_null
from helioframe.operators.ranks import running_totals

# A feature is collinear if the other features leave less than this fraction of its variance unexplained.
COLLINEARITY_LIMIT = 1e-11

# Relative tolerances below which a residual variance or a derivative is rounding error and is treated as zero.
_VARIANCE_TOLERANCE = 1e-13
_DERIVATIVE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class ScalingStats:
    """Per-column means and population standard deviations. Constant columns have a standard deviation of 0."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    deviations: np.ndarray

    def scaled(self) -> list[Column]:
        """Standardize each column to zero mean and unit variance. Constant columns become 0."""
        return [
            (F.col(name) - mean) * (1 / stddev) if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                self.columns, self.means.tolist(), self.deviations.tolist()
            )
        ]


def compute_scaling_stats(df: DataFrame, columns: Sequence[str]) -> ScalingStats:
    """Compute ``ScalingStats`` in a single scan. Column values must be finite or null."""
    count, means, stddevs = df.agg(
        F.count("*"),
        F.array(*(F.coalesce(F.avg(name), F.lit(0.0)) for name in columns)),
        F.array(
            *(F.coalesce(stddev_or_null(F.col(name)), F.lit(0.0)) for name in columns)
        ),
    ).first()
    return ScalingStats(tuple(columns), count, np.array(means), np.array(stddevs))


def compute_correlation_matrix(df: DataFrame, stats: ScalingStats) -> np.ndarray:
    """Compute the correlation matrix in one additional scan. Entries for constant columns are zero.

    ``stats`` must have been computed from the same rows.
    """
    scaled = df.select(*stats.scaled()).toDF(*stats.columns)
    column_pairs = combinations_with_replacement(stats.columns, 2)
    sums = scaled.agg(
        *(F.sum(F.col(left) * F.col(right)) for left, right in column_pairs)
    ).first()
    return build_symmetric_matrix(
        [total or 0.0 for total in sums], len(stats.columns)
    ) / max(stats.rows, 1)


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order and including the diagonal."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def fit_ols_by_group(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit an ordinary least squares model per group in a single aggregation. Input values must be finite.

    The result has ``rows``, ``intercept``, ``coef_<feature>`` and ``rmse``. If a group has no unique solution, all
    of these except ``rows`` are null.
    """
    names = [*features, target]
    target_idx = len(features)
    covariances = (
        F.array(*(F.covar_pop(*sorted((row, column))) for column in names))
        for row in names
    )
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, names)).alias("means"),
        F.array(
            *(F.coalesce(stddev_or_null(F.col(name)), F.lit(0.0)) for name in names)
        ).alias("spreads"),
        F.array(*covariances).alias("matrix"),
    )
    matrix = F.col("matrix")
    means = F.col("means")
    stddevs = F.col("spreads")

    # Constant columns get zero correlations: a constant feature fails the pivot check, and a constant target
    # gets zero slopes.
    def to_correlations(row: Column, index: Column) -> Column:
        return F.zip_with(
            row,
            stddevs,
            lambda cov, stddev: F.zeroifnull(
                F.try_divide(cov, stddevs[index] * stddev)
            ),
        )

    solved = moments.withColumn(
        "matrix",
        _gauss_jordan_eliminate(F.transform(matrix, to_correlations), target_idx),
    )
    slopes = [
        F.try_divide(matrix[index][target_idx] * stddevs[target_idx], stddevs[index])
        for index in range(target_idx)
    ]
    unexplained_fraction = F.when(
        matrix[target_idx][target_idx] < _VARIANCE_TOLERANCE, 0.0
    ).otherwise(matrix[target_idx][target_idx])
    return solved.select(
        *keys,
        "rows",
        (
            means[target_idx]
            - sum(slope * means[index] for index, slope in enumerate(slopes))
        ).alias("intercept"),
        *(slope.alias(f"coef_{name}") for name, slope in zip(features, slopes)),
        (stddevs[target_idx] * F.sqrt(unexplained_fraction)).alias("rmse"),
    )


def _gauss_jordan_eliminate(matrix: Column, num_pivots: int) -> Column:
    """Eliminate the first ``num_pivots`` columns of a correlation matrix. Return null if they are collinear."""

    def eliminate_column(rows: Column, pivot: Column) -> Column:
        pivot_row = rows[pivot]
        pivot_value = rows[pivot][pivot]

        def reduce_row(row: Column, index: Column) -> Column:
            factor = (
                F.when(index == pivot, pivot_value - 1).otherwise(row[pivot])
                / pivot_value
            )
            return F.zip_with(
                row, pivot_row, lambda entry, pivot_entry: entry - factor * pivot_entry
            )

        return F.when(pivot_value > COLLINEARITY_LIMIT, F.transform(rows, reduce_row))

    initial_matrix = matrix.cast("array<array<double>>")
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(num_pivots - 1)), initial_matrix, eliminate_column
    )


def fit_huber_slope_by_group(
    df: DataFrame, keys: Sequence[str], x: Column, y: Column, threshold: float
) -> DataFrame:
    """Find the smallest ``slope`` per group that minimizes the Huber loss of ``y - slope * x``. Requires x > 0.

    The derivative of the loss is a non-decreasing, piecewise linear function of the slope, with a breakpoint
    wherever an absolute residual equals ``threshold``. Running totals over the breakpoints give the exact
    derivative, so its first root is found with one sort and no iteration.
    """

    def build_breakpoint(sign: int) -> Column:
        return F.struct(
            ((y - sign * threshold) / x).alias("slope"),
            (sign * x * x).alias("rise"),
            (threshold * x - sign * x * y).alias("lift"),
            (threshold * x / 2).alias("pull"),
        )

    sum_cols = ["rise", "lift", "pull"]
    breakpoints = (
        df.select(*keys, F.inline(F.array(build_breakpoint(1), build_breakpoint(-1))))
        .groupBy(*keys, "slope")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )

    # Before the first breakpoint, every residual exceeds the threshold, so the derivative is at its minimum of
    # -total_pull.
    slope = F.col("slope")
    derivative_bound = F.col("total_pull")
    derivative = (
        F.col("running_rise") * slope + F.col("running_lift") - derivative_bound
    )
    tolerance = _DERIVATIVE_TOLERANCE * derivative_bound
    overshoot = F.when(
        derivative > tolerance,
        F.try_divide(derivative, F.col("running_rise") - F.col("rise")),
    )
    first_root = F.min_by(
        slope - F.zeroifnull(overshoot), F.when(derivative >= -tolerance, slope)
    )
    return (
        running_totals(breakpoints, keys, "slope", sum_cols)
        .groupBy(*keys)
        .agg(first_root.alias("slope"))
    )
