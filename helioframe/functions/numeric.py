"""Helpers for handling floating-point values safely. In Spark, NaN equals itself and sorts above every number."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZERO_TOLERANCE = 1e-9


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def at_least(col_name: str, threshold: float) -> Column:
    """Return a ``column >= threshold`` condition that is safe for Parquet predicate pushdown.

    A plain comparison is pushed down to the Parquet reader, whose statistics ignore NaN and order -0.0 below 0.
    The reader would skip a row group of night readings even if it contained matching NaNs or negative zeros.
    """
    return F.isnotnull(col_name) & ((F.col(col_name) >= threshold) | F.isnan(col_name))


def above(col_name: str, threshold: float) -> Column:
    """Return a pushdown-safe ``column > threshold`` condition; see ``at_least``."""
    return F.isnotnull(col_name) & ((F.col(col_name) > threshold) | F.isnan(col_name))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Return whether all of the given columns are finite."""
    return all_of(is_finite(F.col(name)) for name in col_names)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null stays null, and NaN becomes ``high``."""
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high))),
    )


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Return a pseudorandom number in ``[0, 1)`` derived only from a hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) * 2.0**-53


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point cancellation error."""
    return F.when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)
