"""Estimate solar panel yield from measured irradiance."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.numeric import all_finite
from helioframe.operators.joins import join_lookup
from helioframe.operators.reuse import evaluate_once
from helioframe.plans.inputs import prepared_readings
from helioframe.schema import IRRADIANCE_COLUMNS
from helioframe.sources.tables import read_table

TILTS = range(0, 91, 5)

_AXIAL_TILT = 23.45
_DEFAULT_ALBEDO = 0.2
# Panels are rated at 1000 W/m^2 and 25 C. Cells run 0.03 C above ambient per W/m^2 and lose 0.4% output per degree.
_RATED_IRRADIANCE = 1000
_RATED_TEMPERATURE = 25
_WARMING = 0.03
_LOSS_PER_DEGREE = 0.004
_COMPARISON_DECIMALS = 9


def panel_yield_by_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily kWh per kW of equator-facing panels by site, month and tilt, and flag the optimal tilt.

    Daily energy is the sum of hourly mean power, so each hour has equal weight regardless of its reading count.
    """
    sites = (
        read_table(spark, data_dir, "solar_sites")
        .where(F.abs("latitude") < 90)
        .select("site_id", "latitude")
    )
    valid_readings = prepared_readings(spark, data_dir).where(
        all_finite([*IRRADIANCE_COLUMNS, "temperature", "solar_zenith_angle"])
    )
    terms = _irradiance_terms()
    readings = evaluate_once(
        join_lookup(valid_readings, sites, ["site_id"]).withColumns(terms), list(terms)
    )

    mean_power_by_tilt = F.array(*(F.avg(_panel_power(tilt)) for tilt in TILTS)).alias(
        "powers"
    )
    hourly = readings.groupBy("site_id", "month", "hour").agg(mean_power_by_tilt)
    hourly_by_tilt = hourly.select(
        "site_id", "month", F.posexplode("powers").alias("step", "power")
    )
    daily = hourly_by_tilt.groupBy(
        "site_id", "month", (F.col("step") * TILTS.step).alias("tilt")
    ).agg(
        F.count("*").cast("int").alias("hours_covered"),
        F.sum("power").alias("daily_kwh"),
    )
    rounded_kwh = F.round("daily_kwh", _COMPARISON_DECIMALS)
    rank_window = Window.partitionBy("site_id", "month").orderBy(
        rounded_kwh.desc(), "tilt"
    )
    return daily.withColumn("is_best", F.row_number().over(rank_window) == 1)


def _irradiance_terms() -> dict[str, Column]:
    """Return the sun vector's vertical and equatorward components, plus beam and ground-reflected irradiance."""
    declination = _AXIAL_TILT * F.sin(
        F.radians(360 * (284 + F.dayofyear("timestamp")) / 365)
    )
    poleward_declination = F.radians(
        F.when(F.col("latitude") < 0, -declination).otherwise(declination)
    )
    latitude = F.radians(F.abs("latitude"))
    cos_zenith = F.cos(F.radians("solar_zenith_angle"))
    albedo = F.when(
        F.col("surface_albedo").between(0, 1), F.col("surface_albedo")
    ).otherwise(_DEFAULT_ALBEDO)
    return {
        "upward": cos_zenith,
        "equatorward": (cos_zenith * F.sin(latitude) - F.sin(poleward_declination))
        / F.cos(latitude),
        "beam": F.when(F.col("solar_zenith_angle") < 90, F.col("dni")).otherwise(0.0),
        "reflected": F.col("ghi") * albedo,
    }


def _panel_power(tilt: int) -> Column:
    cos_tilt = math.cos(math.radians(tilt))
    sin_tilt = math.sin(math.radians(tilt))
    cos_aoi = F.least(
        F.greatest(
            F.col("upward") * cos_tilt + F.col("equatorward") * sin_tilt, F.lit(0.0)
        ),
        F.lit(1.0),
    )
    poa = (
        F.col("beam") * cos_aoi
        + F.col("dhi") * ((1 + cos_tilt) / 2)
        + F.col("reflected") * ((1 - cos_tilt) / 2)
    )
    temperature_factor = 1 - _LOSS_PER_DEGREE * (
        F.col("temperature") + _WARMING * poa - _RATED_TEMPERATURE
    )
    return F.greatest(poa / _RATED_IRRADIANCE * temperature_factor, F.lit(0.0))
