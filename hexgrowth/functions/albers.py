"""Albers equal-area conic projection as Spark column expressions.

The grid lives in Australian Albers metres (GDA94 / Australian Albers,
EPSG:3577): GRS80 ellipsoid, standard parallels 18 S and 36 S, origin
132 E 0 N, no false easting or northing.  The WGS84 to GDA94 datum shift is
taken as zero.  Formulas follow Snyder, *Map Projections: A Working Manual*
(USGS Professional Paper 1395, 1987), chapters 3 and 14.

The constants are computed once in Python and enter the plan as literals, so
each row only pays for a handful of ``sin``/``log``/``sqrt`` calls inside
whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlbersParams:
    """Ellipsoid and cone of an Albers equal-area conic projection (degrees, metres)."""

    a: float = 6378137.0
    inverse_flattening: float = 298.257222101
    parallel_1: float = -18.0
    parallel_2: float = -36.0
    origin_lat: float = 0.0
    origin_lon: float = 132.0
    false_easting: float = 0.0
    false_northing: float = 0.0

    @cached_property
    def e2(self) -> float:
        f = 1.0 / self.inverse_flattening
        return f * (2.0 - f)

    @cached_property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, lat_deg: float) -> float:
        s = math.sin(math.radians(lat_deg))
        return math.cos(math.radians(lat_deg)) / math.sqrt(1.0 - self.e2 * s * s)

    def _q(self, lat_deg: float) -> float:
        s = math.sin(math.radians(lat_deg))
        e, e2 = self.e, self.e2
        return (1.0 - e2) * (s / (1.0 - e2 * s * s) - math.log((1.0 - e * s) / (1.0 + e * s)) / (2.0 * e))

    @cached_property
    def n(self) -> float:
        m1, m2 = self._m(self.parallel_1), self._m(self.parallel_2)
        q1, q2 = self._q(self.parallel_1), self._q(self.parallel_2)
        if m1 == m2:
            return math.sin(math.radians(self.parallel_1))
        return (m1 * m1 - m2 * m2) / (q2 - q1)

    @cached_property
    def c(self) -> float:
        m1 = self._m(self.parallel_1)
        return m1 * m1 + self.n * self._q(self.parallel_1)

    @cached_property
    def rho0(self) -> float:
        return self.a * math.sqrt(self.c - self.n * self._q(self.origin_lat)) / self.n

    @cached_property
    def qp(self) -> float:
        return self._q(90.0)

    def forward(self, lon: float, lat: float) -> tuple[float, float]:
        """Plain-Python forward projection, for constants such as the grid origin."""
        dl = _wrap180(lon - self.origin_lon)
        rho = self.a * math.sqrt(self.c - self.n * self._q(lat)) / self.n
        theta = self.n * math.radians(dl)
        return (
            self.false_easting + rho * math.sin(theta),
            self.false_northing + self.rho0 - rho * math.cos(theta),
        )


def _wrap180(d: float) -> float:
    return (d + 180.0) % 360.0 - 180.0


#: The projection of the hexagon grid (EPSG:3577).
AUSTRALIAN_ALBERS = AlbersParams()


def valid_point(lon: Column, lat: Column) -> Column:
    """True for a usable WGS84 point: both present, not NaN, latitude and longitude in range."""
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def wrap_degrees(d: Column) -> Column:
    """Wrap a longitude difference into [-180, 180)."""
    return F.when(d < -180.0, d + 360.0).when(d >= 180.0, d - 360.0).otherwise(d)


def project(lon: Column, lat: Column, p: AlbersParams = AUSTRALIAN_ALBERS) -> tuple[Column, Column]:
    """Albers metres ``(px, py)`` for WGS84 degrees; NULL for an invalid point.

    The two returned columns share sub-expressions; select them side by side
    in one projection so code generation evaluates the shared part once.
    """
    ok = valid_point(lon, lat)
    s = F.sin(F.radians(lat))
    es = F.lit(p.e) * s
    q = F.lit(1.0 - p.e2) * (s / (F.lit(1.0) - F.lit(p.e2) * s * s) - F.log((F.lit(1.0) - es) / (F.lit(1.0) + es)) / F.lit(2.0 * p.e))
    rho = F.lit(p.a) * F.sqrt(F.lit(p.c) - F.lit(p.n) * q) / F.lit(p.n)
    theta = F.lit(p.n) * F.radians(wrap_degrees(lon - F.lit(p.origin_lon)))
    px = F.lit(p.false_easting) + rho * F.sin(theta)
    py = F.lit(p.false_northing + p.rho0) - rho * F.cos(theta)
    return F.when(ok, px), F.when(ok, py)


def unproject(px: Column, py: Column, p: AlbersParams = AUSTRALIAN_ALBERS) -> tuple[Column, Column]:
    """WGS84 ``(lon, lat)`` degrees for Albers metres; longitude wrapped into [-180, 180).

    Latitude comes from the authalic latitude by Snyder's series (eq. 3-18),
    refined by one Newton step of eq. 3-16.
    """
    lon, q, beta = _authalic(px, py, p)
    phi0 = _series(beta, p)
    return wrap_degrees(lon), _refined(q, phi0, F.sin(phi0), p)


def unproject_all(points: Column, p: AlbersParams = AUSTRALIAN_ALBERS) -> Column:
    """:func:`unproject` for an array of ``(px, py)``: an array of ``(lon, lat)``.

    Spark interprets what it does for each element, and works out a value anew wherever the formula repeats it.  So
    each step hands its values on to the next.
    """

    def step(values: Column, make) -> Column:
        return F.transform(values, lambda v: F.struct(*[value.alias(name) for name, value in make(v).items()]))

    found = step(points, lambda v: dict(zip(("lon", "q", "beta"), _authalic(v["px"], v["py"], p))))
    found = step(found, lambda v: {"lon": v["lon"], "q": v["q"], "phi0": _series(v["beta"], p)})
    found = step(found, lambda v: {"lon": v["lon"], "q": v["q"], "phi0": v["phi0"], "s": F.sin(v["phi0"])})
    return step(found, lambda v: {"lon": wrap_degrees(v["lon"]), "lat": _refined(v["q"], v["phi0"], v["s"], p)})


def _authalic(px: Column, py: Column, p: AlbersParams) -> tuple[Column, Column, Column]:
    """Longitude before wrapping, Snyder's q and the authalic latitude in radians."""
    x = px - F.lit(p.false_easting)
    dy = F.lit(p.rho0 + p.false_northing) - py
    if p.n < 0:
        theta = F.atan2(-x, -dy)
    else:
        theta = F.atan2(x, dy)
    rho2 = x * x + dy * dy
    q = (F.lit(p.c) - rho2 * F.lit(p.n * p.n / (p.a * p.a))) / F.lit(p.n)
    ratio = q / F.lit(p.qp)
    beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return F.lit(p.origin_lon) + F.degrees(theta / F.lit(p.n)), q, beta


def _series(beta: Column, p: AlbersParams) -> Column:
    e2 = p.e2
    e4, e6 = e2 * e2, e2 * e2 * e2
    c2 = e2 / 3.0 + 31.0 * e4 / 180.0 + 517.0 * e6 / 5040.0
    c4 = 23.0 * e4 / 360.0 + 251.0 * e6 / 3780.0
    c6 = 761.0 * e6 / 45360.0
    return beta + F.lit(c2) * F.sin(beta * 2.0) + F.lit(c4) * F.sin(beta * 4.0) + F.lit(c6) * F.sin(beta * 6.0)


def _refined(q: Column, phi0: Column, s: Column, p: AlbersParams) -> Column:
    """Degrees of latitude after one Newton step from ``phi0``, whose sine is ``s``, to full double precision."""
    w = F.lit(1.0) - F.lit(p.e2) * s * s
    resid = q / F.lit(1.0 - p.e2) - s / w + F.log((F.lit(1.0) - F.lit(p.e) * s) / (F.lit(1.0) + F.lit(p.e) * s)) / F.lit(2.0 * p.e)
    return F.degrees(phi0 + w * w / (F.cos(phi0) * 2.0) * resid)
