"""SQL functions so plain Spark SQL can tag points and draw cells.

``get_hex_pid(width_km, lon, lat)`` returns the id of the hexagon strictly
containing a WGS84 point, and ``get_hex_by_coords(width_km, x, y)`` returns the
lon/lat ring of the hexagon with west vertex ``(x, y)``.  Both are session
SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so they compile to
native expressions with no Python in the row path.  Spark binds a SQL
function's arguments once, so the work is staged through small helper
functions instead of one huge expression.  The arithmetic mirrors
:mod:`hexgrowth.functions.albers` and :mod:`hexgrowth.functions.hexgrid`
operation for operation, so both give bit-identical results.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hexgrowth.functions.albers import AUSTRALIAN_ALBERS as P
from hexgrowth.functions.hexgrid import ORIGIN_X, ORIGIN_Y


def _f(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


_E4, _E6 = P.e2 * P.e2, P.e2 * P.e2 * P.e2
_C2 = P.e2 / 3.0 + 31.0 * _E4 / 180.0 + 517.0 * _E6 / 5040.0
_C4 = 23.0 * _E4 / 360.0 + 251.0 * _E6 / 3780.0
_C6 = 761.0 * _E6 / 45360.0

_XY = "STRUCT<px: DOUBLE, py: DOUBLE>"
_LL = "STRUCT<lon: DOUBLE, lat: DOUBLE>"
_ANCHOR = "STRUCT<x: BIGINT, y: BIGINT>"


def _wrap(d: str) -> str:
    return f"CASE WHEN {d} < -180.0D THEN {d} + 360.0D WHEN {d} >= 180.0D THEN {d} - 360.0D ELSE {d} END"


FUNCTIONS = [
    # Albers forward projection, staged: sin(lat) -> rho, theta -> (px, py).
    (
        "hexgrowth_albers_rho",
        "s DOUBLE, es DOUBLE",
        "DOUBLE",
        f"{_f(P.a)} * sqrt({_f(P.c)} - {_f(P.n)} * ({_f(1.0 - P.e2)} * (s / ({_f(1.0)} - {_f(P.e2)} * s * s)"
        f" - ln(({_f(1.0)} - es) / ({_f(1.0)} + es)) / {_f(2.0 * P.e)}))) / {_f(P.n)}",
    ),
    (
        "hexgrowth_albers_polar",
        "rho DOUBLE, theta DOUBLE",
        _XY,
        f"named_struct('px', {_f(P.false_easting)} + rho * sin(theta),"
        f" 'py', {_f(P.false_northing + P.rho0)} - rho * cos(theta))",
    ),
    (
        "hexgrowth_albers_sin",
        "lon DOUBLE, s DOUBLE",
        _XY,
        f"hexgrowth_albers_polar(hexgrowth_albers_rho(s, {_f(P.e)} * s),"
        f" {_f(P.n)} * radians({_wrap(f'lon - {_f(P.origin_lon)}')}))",
    ),
    (
        "hexgrowth_albers",
        "lon DOUBLE, lat DOUBLE",
        _XY,
        "CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)"
        " AND lat BETWEEN -90.0D AND 90.0D AND lon BETWEEN -180.0D AND 180.0D"
        " THEN hexgrowth_albers_sin(lon, sin(radians(lat))) END",
    ),
    # Albers inverse: (px, py) -> theta, beta -> (lon, lat).
    # Latitude: series from the authalic latitude, then one Newton step.
    (
        "hexgrowth_lat_step",
        "phi DOUBLE, s DOUBLE, w DOUBLE, q DOUBLE",
        "DOUBLE",
        f"phi + w * w / (cos(phi) * 2.0D) * (q / {_f(1.0 - P.e2)} - s / w"
        f" + ln(({_f(1.0)} - {_f(P.e)} * s) / ({_f(1.0)} + {_f(P.e)} * s)) / {_f(2.0 * P.e)})",
    ),
    (
        "hexgrowth_lat_sin",
        "phi DOUBLE, s DOUBLE, q DOUBLE",
        "DOUBLE",
        f"hexgrowth_lat_step(phi, s, {_f(1.0)} - {_f(P.e2)} * s * s, q)",
    ),
    (
        "hexgrowth_lat_refine",
        "phi DOUBLE, q DOUBLE",
        "DOUBLE",
        "hexgrowth_lat_sin(phi, sin(phi), q)",
    ),
    (
        "hexgrowth_unproject_tb",
        "theta DOUBLE, beta DOUBLE, q DOUBLE",
        _LL,
        f"named_struct('lon', {_wrap(f'{_f(P.origin_lon)} + degrees(theta / {_f(P.n)})')},"
        f" 'lat', degrees(hexgrowth_lat_refine(beta + {_f(_C2)} * sin(beta * 2) + {_f(_C4)} * sin(beta * 4)"
        f" + {_f(_C6)} * sin(beta * 6), q)))",
    ),
    (
        "hexgrowth_unproject_q",
        "theta DOUBLE, q DOUBLE",
        _LL,
        f"hexgrowth_unproject_tb(theta, asin(greatest({_f(-1.0)}, least({_f(1.0)}, q / {_f(P.qp)}))), q)",
    ),
    (
        "hexgrowth_unproject_d",
        "x DOUBLE, dy DOUBLE",
        _LL,
        "hexgrowth_unproject_q("
        + ("atan2(-x, -dy)" if P.n < 0 else "atan2(x, dy)")
        + f", ({_f(P.c)} - (x * x + dy * dy) * {_f(P.n * P.n / (P.a * P.a))}) / {_f(P.n)})",
    ),
    (
        "hexgrowth_unproject",
        "px DOUBLE, py DOUBLE",
        _LL,
        f"hexgrowth_unproject_d(px - {_f(P.false_easting)}, {_f(P.rho0 + P.false_northing)} - py)",
    ),
    # Closed-form hexagon tag, staged: column c -> band row y -> west step -> strict containment.
    (
        "hexgrowth_hex_inside",
        "q BIGINT, h BIGINT, px DOUBLE, py DOUBLE, x BIGINT, y BIGINT",
        _ANCHOR,
        "CASE WHEN abs(py - y) < h AND h * abs(px - x - q * 2) + q * abs(py - y) < q * h * 2"
        " THEN named_struct('x', x, 'y', y) END",
    ),
    (
        "hexgrowth_hex_west",
        "q BIGINT, h BIGINT, px DOUBLE, py DOUBLE, x BIGINT, y BIGINT",
        _ANCHOR,
        "CASE WHEN h * (px - x) < q * abs(py - y)"
        " THEN hexgrowth_hex_inside(q, h, px, py, x - q * 3, CASE WHEN py > y THEN y + h ELSE y - h END)"
        " ELSE hexgrowth_hex_inside(q, h, px, py, x, y) END",
    ),
    (
        "hexgrowth_hex_band",
        "q BIGINT, h BIGINT, px DOUBLE, py DOUBLE, x BIGINT, y0 BIGINT",
        _ANCHOR,
        "hexgrowth_hex_west(q, h, px, py, x, y0 + h * 2 * floor((py - y0 + h) / (h * 2)))",
    ),
    (
        "hexgrowth_hex_column",
        "q BIGINT, h BIGINT, px DOUBLE, py DOUBLE, c BIGINT",
        _ANCHOR,
        f"hexgrowth_hex_band(q, h, px, py, {ORIGIN_X} + q * 3 * c, {ORIGIN_Y} + pmod(c, 2) * h)",
    ),
    (
        "hexgrowth_hex_anchor",
        "q BIGINT, h BIGINT, p " + _XY,
        _ANCHOR,
        f"hexgrowth_hex_column(q, h, p.px, p.py, floor((p.px - {ORIGIN_X}) / (q * 3)))",
    ),
    (
        "hexgrowth_anchor_pid",
        "a " + _ANCHOR,
        "STRING",
        "concat(CAST(a.x AS STRING), CAST(a.y AS STRING))",
    ),
    (
        "hexgrowth_hex_pid_qt",
        "q BIGINT, h BIGINT, p " + _XY,
        "STRING",
        "hexgrowth_anchor_pid(hexgrowth_hex_anchor(q, h, p))",
    ),
    (
        "hexgrowth_hex_pid_t",
        "t DOUBLE, p " + _XY,
        "STRING",
        "hexgrowth_hex_pid_qt(CAST(floor(t) AS BIGINT), CAST(ceil(t * sqrt(3.0D)) AS BIGINT), p)",
    ),
    (
        "get_hex_pid",
        "width_km DOUBLE, lon DOUBLE, lat DOUBLE",
        "STRING",
        "hexgrowth_hex_pid_t(width_km * 1000.0D / 4.0D, hexgrowth_albers(lon, lat))",
    ),
    # Cell ring in lon/lat.
    (
        "hexgrowth_ring_qh",
        "q BIGINT, h BIGINT, x BIGINT, y BIGINT",
        f"ARRAY<{_LL}>",
        "array(hexgrowth_unproject(x, y), hexgrowth_unproject(x + q, y + h), hexgrowth_unproject(x + q * 3, y + h),"
        " hexgrowth_unproject(x + q * 4, y), hexgrowth_unproject(x + q * 3, y - h), hexgrowth_unproject(x + q, y - h),"
        " hexgrowth_unproject(x, y))",
    ),
    (
        "hexgrowth_ring_t",
        "t DOUBLE, x BIGINT, y BIGINT",
        f"ARRAY<{_LL}>",
        "hexgrowth_ring_qh(CAST(floor(t) AS BIGINT), CAST(ceil(t * sqrt(3.0D)) AS BIGINT), x, y)",
    ),
    (
        "get_hex_by_coords",
        "width_km DOUBLE, x BIGINT, y BIGINT",
        f"ARRAY<{_LL}>",
        "CASE WHEN width_km IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"
        " THEN hexgrowth_ring_t(width_km * 1000.0D / 4.0D, x, y) END",
    ),
]


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``get_hex_pid`` and ``get_hex_by_coords`` (and their helpers) in the session."""
    for name, params, returns, body in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
