"""Correlations between all pairs of columns, with nulls dropped pairwise.

As aggregate expressions, 78 pairs need about a thousand aggregation buffer fields, far more than whole-stage
code generation supports. A few matrix products per Arrow batch compute the same sums several times faster. Each
task emits one small summary per pair, and Spark merges the summaries.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.statistics import correlation_from_covariance
from helioframe.sources.tables import create_small_dataframe

_SUMMARY_FIELDS = (
    "pairs",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)
_SUMMARY_SCHEMA = "pair bigint, " + ", ".join(
    f"{name} double" for name in _SUMMARY_FIELDS
)


def correlate_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``pairs`` count and Pearson ``correlation`` for every pair of the given double columns.

    ``measure_a`` is the column that appears first in ``columns``.
    """
    summaries = df.select(*columns).mapInArrow(
        _make_summarizer(len(columns)), _SUMMARY_SCHEMA
    )

    pair_count = F.col("pairs")
    pair_window = Window.partitionBy("pair")
    mean_offsets = {
        f"offset_{axis}": F.col(f"mean_{axis}")
        - F.sum(pair_count * F.col(f"mean_{axis}")).over(pair_window)
        / F.sum(pair_count).over(pair_window)
        for axis in "xy"
    }
    merged = (
        summaries.where(pair_count > 0)
        .withColumns(mean_offsets)
        .groupBy("pair")
        .agg(
            F.sum(pair_count).cast("bigint").alias("pairs"),
            correlation_from_covariance(
                _comoment("x", "y"),
                _root_sum_of_squares("x"),
                _root_sum_of_squares("y"),
            ).alias("correlation"),
        )
    )
    pair_names = create_small_dataframe(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(combinations(columns, 2))],
        "pair bigint, measure_a string, measure_b string",
    )
    return pair_names.join(merged, "pair", "left").drop("pair").fillna({"pairs": 0})


def _comoment(left: str, right: str) -> Column:
    """Return the co-moment about the global means by summing the within- and between-partition terms."""
    between_term = F.col("pairs") * F.col(f"offset_{left}") * F.col(f"offset_{right}")
    return F.sum(F.col(left + right) + between_term)


def _root_sum_of_squares(axis: str) -> Column:
    return F.when(
        F.min(f"min_{axis}") < F.max(f"max_{axis}"), F.sqrt(_comoment(axis, axis))
    )


def _make_summarizer(
    num_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors need NumPy and Arrow but not this package.

    Entry ``[i, j]`` of each matrix describes column ``i`` over the rows where column ``j`` is also non-null.
    """

    def compute_moments(values: np.ndarray, not_null: np.ndarray) -> np.ndarray:
        """Compute the counts, means, and centred sums of squares and products for one batch.

        A non-finite value makes the sum of squares NaN for every pair that includes it.
        """
        is_finite = np.isfinite(values)
        weights = not_null.astype(float)
        # Centre on the median to keep the sums small even if a column has a large offset or outliers.
        medians = np.array(
            [
                [np.median(row[mask]) if mask.any() else 0.0]
                for row, mask in zip(values, is_finite)
            ]
        )
        centred = np.where(is_finite, values - medians, 0.0)

        count = weights @ weights.T
        sums = centred @ weights.T
        mean_offset = sums / np.maximum(count, 1)
        sum_squares = (centred * centred) @ weights.T - sums * mean_offset
        sum_squares[(weights - is_finite) @ weights.T > 0] = np.nan
        return np.stack(
            [
                count,
                medians + mean_offset,
                sum_squares,
                centred @ centred.T - sums * mean_offset.T,
            ]
        )

    def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the moments of two sets of rows using the Chan-Golub-LeVeque update."""
        (left_count, left_mean, *_), (right_count, right_mean, *_) = left, right
        count, _, sum_squares, sum_products = left + right
        weight = right_count / np.maximum(count, 1)
        delta = right_mean - left_mean
        scaled_delta = left_count * weight * delta
        return np.stack(
            [
                count,
                left_mean + weight * delta,
                sum_squares + scaled_delta * delta,
                sum_products + scaled_delta * delta.T,
            ]
        )

    def pairwise_min(values: np.ndarray, not_null: np.ndarray) -> np.ndarray:
        """Compute per-pair minimums for one batch. Rows without nulls apply to every pair and are scanned once."""
        is_complete = not_null.all(axis=0)
        complete_min = values.compress(is_complete, axis=1).min(
            axis=1, initial=np.inf, keepdims=True
        )
        incomplete_min = [
            np.fmin.reduce(values[:, mask], axis=1, initial=np.inf)
            for mask in not_null & ~is_complete
        ]
        return np.fmin(complete_min, np.transpose(incomplete_min))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((4, num_columns, num_columns))
        mins = np.full((num_columns, num_columns), np.inf)
        maxs = np.full((num_columns, num_columns), -np.inf)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = np.stack(
                [
                    column.is_valid().to_numpy(zero_copy_only=False)
                    for column in batch.columns
                ]
            )
            moments = merge_moments(moments, compute_moments(values, not_null))
            mins = np.fmin(mins, pairwise_min(values, not_null))
            maxs = np.fmax(maxs, -pairwise_min(-values, not_null))

        count, mean, sum_squares, sum_products = moments
        upper_indices = np.triu_indices(num_columns, 1)
        matrices = (
            count,
            mean,
            mean.T,
            sum_squares,
            sum_squares.T,
            sum_products,
            mins,
            mins.T,
            maxs,
            maxs.T,
        )
        fields = {
            name: matrix[upper_indices]
            for name, matrix in zip(_SUMMARY_FIELDS, matrices)
        }
        yield pa.record_batch({"pair": np.arange(len(upper_indices[0])), **fields})

    return summarize_partition
