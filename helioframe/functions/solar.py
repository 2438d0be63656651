"""Domain rules for solar readings: daylight, humidity bands and physical limits."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from helioframe.functions.numeric import above

# Humidity band boundaries, in percent.
HUMIDITY_EDGES = (30, 50, 70)

# Minimum and maximum values expected from a working sensor.
PLAUSIBLE_RANGES = {
    "temperature": (-60, 60),
    "relative_humidity": (0, 100),
    "surface_albedo": (0, 1),
    "pressure": (500, 1100),
    "wind_speed": (0, 75),
}

# At larger zenith angles or lower irradiance, sensor error dominates the closure relation between the components.
_CLOSURE_MAX_ZENITH = 75
_CLOSURE_MIN_IRRADIANCE = 50


def is_daylight() -> Column:
    """Return whether a reading was taken in daylight (``ghi > 0``)."""
    return above("ghi", 0)


def band_labels(edges: Sequence[float]) -> list[str]:
    """Return labels for the bands defined by ascending edges, lowest first, e.g. ``<30``, ``30-50``, ``>=50``."""
    return [
        f"<{edges[0]}",
        *(f"{low}-{high}" for low, high in pairwise(edges)),
        f">={edges[-1]}",
    ]


def band_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the number of edges less than or equal to the value, or null for null input."""
    return sum((value >= edge).cast("int") for edge in edges)


def band(value: Column, edges: Sequence[float], missing: str | None = None) -> Column:
    """Return the value's band label, or ``missing`` for null and NaN. Lower edges are inclusive."""
    label = F.get(F.lit(band_labels(edges)), band_index(value, edges))
    return F.when(value.isNull() | F.isnan(value), F.lit(missing)).otherwise(label)


def humidity_band() -> Column:
    """Return a reading's humidity band. Missing humidity defaults to the highest band."""
    return band(
        F.col("relative_humidity"),
        HUMIDITY_EDGES,
        missing=band_labels(HUMIDITY_EDGES)[-1],
    )


def component_ghi() -> Column:
    """Compute global horizontal irradiance (GHI) from the diffuse and direct components."""
    return F.col("dhi") + F.col("dni") * F.cos(F.radians("solar_zenith_angle"))


def components_are_comparable() -> Column:
    """Return whether solar elevation and irradiance are high enough to compare ``ghi`` with ``component_ghi``."""
    return (F.col("solar_zenith_angle") < _CLOSURE_MAX_ZENITH) & (
        component_ghi() > _CLOSURE_MIN_IRRADIANCE
    )
