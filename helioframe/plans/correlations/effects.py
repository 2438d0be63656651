"""Separate station effects from month effects when stations cover different months.

Given the month effects, each station effect has a closed form. Substituting it into the month equations (the
Schur complement) leaves a 12 by 12 system, so the fit is exact and needs no iteration, regardless of the number
of stations.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite
from helioframe.operators.regression import build_symmetric_matrix
from helioframe.operators.reuse import materialize
from helioframe.plans.inputs import daylight_readings
from helioframe.sources.tables import create_small_dataframe

_MONTHS = range(1, 13)
_SCHEMA = (
    "factor string, level_id bigint, rows bigint, avg_ghi double, adjusted_ghi double"
)


def station_month_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Fit additive station and calendar month effects to daylight GHI using ridge regression.

    ``adjusted_ghi`` is the overall mean plus the effect. It makes stations that cover different months
    comparable, and gives a monthly profile that does not depend on which stations were active. The fit
    minimizes the sum of squared residuals plus ``penalty`` times the sum of squared effects.
    """
    stations = materialize(
        _aggregate_monthly_totals(
            daylight_readings(spark, data_dir).where(all_finite(["ghi"]))
        )
    )
    counts = [F.col(f"rows_{month}") for month in _MONTHS]
    month_rows, month_ghi = _sum_column_groups(
        stations, counts, (F.col(f"ghi_{month}") for month in _MONTHS)
    )
    overall_mean = float(month_ghi.sum() / max(month_rows.sum(), 1))

    excess, weight = F.col("excess"), F.col("weight")
    stations = stations.withColumns(
        {
            "excess": F.col("ghi") - overall_mean * F.col("rows"),
            "weight": 1 / (F.col("rows") + penalty),
        }
    )
    cross_products, rhs_adjustment = _sum_column_groups(
        stations,
        (
            weight * left * right
            for left, right in combinations_with_replacement(counts, 2)
        ),
        (weight * count * excess for count in counts),
    )
    month_effects = np.linalg.solve(
        np.diag(month_rows + penalty)
        - build_symmetric_matrix(cross_products, len(_MONTHS)),
        month_ghi - overall_mean * month_rows - rhs_adjustment,
    )

    by_month = [
        ("month", month, int(rows), ghi / rows, overall_mean + effect)
        for month, rows, ghi, effect in zip(
            _MONTHS, month_rows, month_ghi, month_effects
        )
        if rows
    ]
    station_effect = weight * (
        excess
        - sum(count * effect for count, effect in zip(counts, month_effects.tolist()))
    )
    by_station = stations.select(
        F.lit("station"),
        "station_id",
        "rows",
        F.col("ghi") / F.col("rows"),
        overall_mean + station_effect,
    )
    return create_small_dataframe(spark, by_month, _SCHEMA).union(by_station)


def _aggregate_monthly_totals(readings: DataFrame) -> DataFrame:
    """Return one row per station with its row count and GHI sum, overall and per month."""
    monthly = readings.groupBy("station_id", "month").agg(
        F.count("*").alias("rows"), F.sum("ghi").alias("ghi")
    )
    return monthly.groupBy("station_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("ghi").alias("ghi"),
        *(
            F.sum(F.when(F.col("month") == month, F.col(name)).otherwise(0)).alias(
                f"{name}_{month}"
            )
            for name in ("rows", "ghi")
            for month in _MONTHS
        ),
    )


def _sum_column_groups(
    stations: DataFrame, *groups: Iterable[Column]
) -> list[np.ndarray]:
    """Sum each column over all stations and return one vector per column group."""
    totals = stations.agg(*(F.array(*map(F.sum, group)) for group in groups)).first()
    return [
        np.array([total or 0.0 for total in group], dtype=float) for group in totals
    ]
