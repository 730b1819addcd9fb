"""Cylindrical equal-area projection of WGS84 (standard parallel 30 degrees).

The projection keeps areas, and a lon/lat rectangle stays an axis-aligned
rectangle in projected metres, which is what makes the cell/zone overlay an
exact closed-form computation instead of a geometry-library call.

  x = a k0 lambda,  y = a q(phi) / (2 k0),
  k0 = cos(phi1) / sqrt(1 - e^2 sin^2 phi1),
  q(phi) = (1 - e^2) [sin phi / (1 - e^2 sin^2 phi) - 1/(2e) ln((1 - e sin phi)/(1 + e sin phi))].
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (m) and flattening; standard parallel of the projection.
A = 6378137.0
FLATTENING = 1.0 / 298.257223563
STANDARD_PARALLEL_DEG = 30.0

E2 = FLATTENING * (2.0 - FLATTENING)
E = math.sqrt(E2)
_SIN1 = math.sin(math.radians(STANDARD_PARALLEL_DEG))
K0 = math.cos(math.radians(STANDARD_PARALLEL_DEG)) / math.sqrt(1.0 - E2 * _SIN1 * _SIN1)
DEG = math.pi / 180.0


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def q_of_lat(lat_deg: str | Column) -> Column:
    """Authalic function q(phi) of a latitude given in degrees."""
    s = F.sin(_as_col(lat_deg) * F.lit(DEG))
    return F.lit(1.0 - E2) * (
        s / (F.lit(1.0) - F.lit(E2) * s * s)
        - F.lit(1.0 / (2.0 * E)) * F.log((F.lit(1.0) - F.lit(E) * s) / (F.lit(1.0) + F.lit(E) * s))
    )


def x_of_lon(lon_deg: str | Column) -> Column:
    """Projected easting in metres."""
    return F.lit(A * K0 * DEG) * _as_col(lon_deg)


def y_of_lat(lat_deg: str | Column) -> Column:
    """Projected northing in metres."""
    return F.lit(A / (2.0 * K0)) * q_of_lat(lat_deg)


def cell_area_m2(lat_bin: str | Column, size_deg: float = 1.0) -> Column:
    """Equal-area size of the lon/lat cell [lat_bin, lat_bin + size] x size degrees."""
    lat0 = _as_col(lat_bin).cast("double")
    return F.lit(A * A * DEG * size_deg / 2.0) * (q_of_lat(lat0 + F.lit(size_deg)) - q_of_lat(lat0))


def q_of_lat_py(lat_deg: float) -> float:
    """Plain-Python q(phi), for tests and for bounds that are known before any job runs."""
    s = math.sin(math.radians(lat_deg))
    return (1.0 - E2) * (s / (1.0 - E2 * s * s) - (1.0 / (2.0 * E)) * math.log((1.0 - E * s) / (1.0 + E * s)))


def project_py(lon_deg: float, lat_deg: float) -> tuple[float, float]:
    """Plain-Python projection of one point (tests and small fixed inputs)."""
    return A * K0 * math.radians(lon_deg), A * q_of_lat_py(lat_deg) / (2.0 * K0)


def lat_of_y_np(y: np.ndarray) -> np.ndarray:
    """Latitudes in degrees of projected northings, by Newton's method on the authalic function."""
    q = np.asarray(y, float) * 2.0 * K0 / A
    phi = np.arcsin(np.clip(q / q_of_lat_py(90.0), -1.0, 1.0))
    for _ in range(6):
        s, c = np.sin(phi), np.cos(phi)
        now = (1.0 - E2) * (s / (1.0 - E2 * s * s) - np.log((1.0 - E * s) / (1.0 + E * s)) / (2.0 * E))
        phi = phi + (q - now) * (1.0 - E2 * s * s) ** 2 / (2.0 * (1.0 - E2) * np.maximum(c, 1e-12))
    return np.degrees(np.clip(phi, -np.pi / 2, np.pi / 2))
