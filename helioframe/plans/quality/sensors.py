"""Interpolate short sensor dropouts and detect stuck or drifting sensors."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from helioframe.functions.clock import from_minute_number, to_minute_number
from helioframe.functions.numeric import is_finite, snap_to_zero
from helioframe.functions.solar import is_daylight
from helioframe.functions.statistics import means
from helioframe.operators.joins import with_group_aggregates
from helioframe.operators.reuse import materialize
from helioframe.operators.series import merge_intervals, with_bounded_window_columns
from helioframe.plans.inputs import read_current_readings

WEATHER_MEASURES = ("temperature", "relative_humidity", "wind_speed")


def short_gap_interpolation(
    spark: SparkSession, data_dir: str, *, max_span_minutes: int = 180
) -> DataFrame:
    """Fill short gaps in the temperature, humidity and wind speed of the current readings.

    A null is linearly interpolated between the nearest non-null values before and after it, provided they are
    at most ``max_span_minutes`` apart. ``filled_values`` counts the interpolated measures in each row.
    """
    minute = F.col("position").cast("double")
    measured_at = {
        f"{name}_time": F.when(F.isnotnull(name), minute) for name in WEATHER_MEASURES
    }

    def build_neighbor_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{side}": F.expr(f"{window_func}({name}) IGNORE NULLS").over(window)
            for name in (*WEATHER_MEASURES, *measured_at)
            for side, window_func in (("before", "lag"), ("after", "lead"))
        }

    def interpolate(name: str) -> Column:
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        start = F.col(f"{name}_time_before")
        end = F.col(f"{name}_time_after")
        interpolated = before + F.try_divide(
            (after - before) * (minute - start), end - start
        )
        return F.when(F.isnull(name) & (end - start <= max_span_minutes), interpolated)

    series = with_bounded_window_columns(
        _read_weather_series(spark, data_dir).withColumns(measured_at),
        ["station_id"],
        "position",
        build_neighbor_columns,
        back=max_span_minutes,
        ahead=max_span_minutes,
    )
    return series.withColumns(
        {f"{name}_estimate": interpolate(name) for name in WEATHER_MEASURES}
    ).select(
        "station_id",
        from_minute_number(F.col("position")).alias("timestamp"),
        *(
            F.coalesce(name, snap_to_zero(F.col(f"{name}_estimate"))).alias(name)
            for name in WEATHER_MEASURES
        ),
        sum(
            F.isnotnull(f"{name}_estimate").cast("int") for name in WEATHER_MEASURES
        ).alias("filled_values"),
    )


def stuck_sensor_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_minutes: int = 360,
    max_pause_minutes: int = 60,
) -> DataFrame:
    """Find runs of at least ``min_minutes`` in which a station's temperature, humidity or wind speed is constant.

    Each pair of consecutive equal readings forms an interval, and adjacent intervals are merged into runs.
    A null, a different value or a gap longer than ``max_pause_minutes`` ends the run.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{name}": F.lag(name).over(window)
            for name in ("position", *WEATHER_MEASURES)
        }

    series = with_bounded_window_columns(
        _read_weather_series(spark, data_dir),
        ["station_id"],
        "position",
        build_lag_columns,
        back=max_pause_minutes,
    )
    repeated_values = [
        F.when(F.col(name) == F.col(f"previous_{name}"), F.col(name))
        for name in WEATHER_MEASURES
    ]
    start, end = F.col("start"), F.col("end")
    intervals = series.select(
        "station_id",
        F.posexplode(F.array(*repeated_values)).alias("measure", "stuck_value"),
        F.col("previous_position").alias("start"),
        F.col("position").alias("end"),
        F.lit(1).alias("links"),
    ).where(F.isnotnull("stuck_value") & (end - start <= max_pause_minutes))

    runs = merge_intervals(
        intervals,
        ["station_id", "measure", "stuck_value"],
        0,
        {"links": F.sum},
        min_minutes,
    )
    return runs.select(
        "station_id",
        F.get(F.lit(list(WEATHER_MEASURES)), "measure").alias("measure"),
        from_minute_number(start).alias("run_start"),
        from_minute_number(end).alias("run_end"),
        "stuck_value",
        (F.col("links") + 1).alias("readings"),
    )


def station_ghi_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daylight GHI with that of the other stations at its site in the same minutes.

    A ``ghi_ratio`` well below 1 suggests a soiled or miscalibrated sensor. The leave-one-out peer mean subtracts
    the station's contribution from the minute's totals, which avoids a self-join. NaN, infinity and the minute's
    maximum cannot be reliably subtracted from a floating-point sum, so they are counted separately.
    """
    ghi, max_ghi = F.col("ghi"), F.col("largest_ghi")
    contributions = {
        "stations": F.lit(1),
        "lesser_ghi": F.when(ghi < max_ghi, ghi).otherwise(0.0),
        "at_largest": F.when(ghi == max_ghi, 1).otherwise(0),
        "nans": F.isnan(ghi).cast("int"),
        "infinities": (ghi == math.inf).cast("int"),
    }
    peer_totals = {
        name: F.col(name) - contribution for name, contribution in contributions.items()
    }
    peer_ghi = (
        F.when(peer_totals["nans"] > 0, math.nan)
        .when(peer_totals["infinities"] > 0, math.inf)
        .otherwise(
            (peer_totals["lesser_ghi"] + peer_totals["at_largest"] * max_ghi)
            / peer_totals["stations"]
        )
    )

    readings = read_current_readings(spark, data_dir).select(
        "site_id", "station_id", "timestamp", ghi
    )
    daylight = materialize(readings.where(is_daylight()))
    max_aggs = {"largest_ghi": (F.max, F.when(is_finite(ghi), ghi))}
    sum_aggs = {
        name: (F.sum, contribution) for name, contribution in contributions.items()
    }
    return (
        with_group_aggregates(
            daylight,
            ["timestamp", "site_id"],
            max_aggs,
            sum_aggs,
            spread_by="station_id",
        )
        .where(peer_totals["stations"] > 0)
        .withColumn("peer_ghi", peer_ghi)
        .groupBy("site_id", "station_id")
        .agg(F.count("*").alias("compared"), *means("ghi", "peer_ghi"))
        .withColumn("ghi_ratio", F.try_divide("avg_ghi", "avg_peer_ghi"))
    )


def _read_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    position = to_minute_number(F.col("timestamp")).alias("position")
    return read_current_readings(spark, data_dir).select(
        "station_id", position, *WEATHER_MEASURES
    )
