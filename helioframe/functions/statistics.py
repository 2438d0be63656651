"""Aggregate expressions for means, standard deviations and correlations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from helioframe.functions.numeric import is_finite, snap_to_zero

# Merging partial aggregates can give a constant column a standard deviation of one unit in the last place (ULP).
_RELATIVE_NOISE = 1e-15


def means(*col_names: str) -> list[Column]:
    """Return an ``avg_<name>`` aggregate for each column. Nulls are ignored per column."""
    return [F.avg(name).alias(f"avg_{name}") for name in col_names]


def zero_snapped_means(*col_names: str) -> list[Column]:
    """Like ``means``, but snap near-zero results to zero. Use for small groups whose values often cancel exactly."""
    return [snap_to_zero(F.avg(name)).alias(f"avg_{name}") for name in col_names]


def stable_means(*col_names: str) -> list[Column]:
    """Like ``means``, but return the exact value when all inputs are equal, so constant columns stay constant."""
    return [
        F.when(F.min(name) == F.max(name), F.min(name))
        .otherwise(F.avg(name))
        .alias(f"avg_{name}")
        for name in col_names
    ]


def sums_and_counts(*col_names: str) -> list[Column]:
    """Return ``sum_<name>`` and ``count_<name>`` for each column, as mergeable partial aggregates of the mean."""
    return [
        agg_expr
        for name in col_names
        for agg_expr in (
            F.sum(name).alias(f"sum_{name}"),
            F.count(name).alias(f"count_{name}"),
        )
    ]


def pooled_means(*col_names: str) -> list[Column]:
    """Merge partial aggregates from ``sums_and_counts`` into ``avg_<name>`` over the original rows."""
    return [
        F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in col_names
    ]


def stddev_or_null(value: Column) -> Column:
    """Return the population standard deviation, or null if the values are constant or not all finite."""
    stddev = F.stddev_pop(value)
    return F.when(
        is_finite(stddev) & (stddev > _RELATIVE_NOISE * F.max(F.abs(value))), stddev
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null when undefined: with fewer than two pairs, or if either column is constant or non-finite. On a
    constant column, Spark's ``corr`` fails in ANSI mode and can otherwise report rounding error as a correlation.
    """
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    return correlation_from_covariance(
        F.covar_pop(x, y), stddev_or_null(paired_x), stddev_or_null(paired_y)
    )


def pair_moments(x: Column, y: Column) -> Column:
    """Return a struct of moments over a group's non-null pairs, which can be merged into a pooled correlation."""
    moments = {"pairs": F.regr_count(x, y), "xy": F.covar_pop(x, y)}
    for axis, value in (
        ("x", F.when(y.isNotNull(), x)),
        ("y", F.when(x.isNotNull(), y)),
    ):
        moments |= {axis: F.avg(value), axis + axis: F.var_pop(value)}
        moments |= {f"min_{axis}": F.min(value), f"max_{axis}": F.max(value)}
    return F.struct(*(moment.alias(name) for name, moment in moments.items()))


def correlation_from_covariance(
    covariance: Column, stddev_x: Column, stddev_y: Column
) -> Column:
    """Normalise a covariance to ``[-1, 1]``, or return null if a standard deviation is zero or the ratio non-finite."""
    correlation = F.try_divide(covariance, stddev_x * stddev_y)
    return F.when(
        is_finite(correlation),
        F.least(F.greatest(correlation, F.lit(-1.0)), F.lit(1.0)),
    )
