"""DuckDB SQL stating what the jobs return, used to test them.

Each ``sql/<name>.sql`` file is one query over the input tables registered as
views under their own names (``address_detail``, ``address_principals``,
``viewports``, ``places``).  The SQL is written independently of the Spark
code: it tags points by searching the 18 nearby hexagons with the convex
hexagon test ``|dy| < h and h|dx - 2q| + q|dy| < 2qh`` rather than the closed
form, and derives the cell sizes from the widths.  Shared fragments are
spliced in where a file names them:

- ``{PROJECT}``: select-list items turning ``lon``, ``lat`` into ``px``, ``py``.
- ``{SEARCH_TAG}``: CTEs that tag every row of a CTE ``proj(rid, px, py, ...)``
  at every level, ending in ``tagged(rid, level, x, y)``.
- ``{LEVELS}``: the ten resolutions ``(level, width_km, q, h)``.
"""

from __future__ import annotations

from importlib import resources

from hexgrowth.functions.albers import AUSTRALIAN_ALBERS as P

_SQL = resources.files("hexgrowth.plans") / "sql"

#: Grid origin in whole Albers metres: 84 E 44 S projected and rounded.
ORIGIN = (-3906146, -5549514)


def _project() -> str:
    e2, e = P.e2, P.e
    return f"""
    (lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS _ok,
    sin(radians(lat)) AS _s,
    (1 - {e2!r}) * (_s / (1 - {e2!r} * _s * _s) - ln((1 - {e!r} * _s) / (1 + {e!r} * _s)) / (2 * {e!r})) AS _q,
    {P.a!r} * sqrt({P.c!r} - {P.n!r} * _q) / {P.n!r} AS _rho,
    CASE WHEN lon - 132 < -180 THEN lon - 132 + 360 WHEN lon - 132 >= 180 THEN lon - 132 - 360
         ELSE lon - 132 END AS _dl,
    {P.n!r} * radians(_dl) AS _theta,
    CASE WHEN _ok THEN _rho * sin(_theta) END AS px,
    CASE WHEN _ok THEN {P.rho0!r} - _rho * cos(_theta) END AS py"""


LEVELS = """(SELECT CAST(k AS INTEGER) AS level, w AS width_km,
        CAST(floor(w * 1000.0 / 4.0) AS BIGINT) AS q,
        CAST(ceil(w * 1000.0 / 4.0 * sqrt(3.0)) AS BIGINT) AS h
    FROM (SELECT k, 0.3 * pow(2.0, k) AS w FROM range(10) t(k)))"""

SEARCH_TAG = f"""lv AS {LEVELS},
cand AS (SELECT a, b, s FROM range(-1, 2) ta(a), range(-1, 2) tb(b), range(0, 2) ts(s)),
base AS (
    SELECT p.rid, lv.level, p.px, p.py, lv.q, lv.h,
           CAST(floor((round_even(p.px, 0) - ({ORIGIN[0]})) / (6 * lv.q)) AS BIGINT) AS i,
           CAST(floor((round_even(p.py, 0) - ({ORIGIN[1]})) / (2 * lv.h)) AS BIGINT) AS j
    FROM proj p CROSS JOIN lv),
hits AS (
    SELECT rid, level, ax AS x, ay AS y FROM (
        SELECT b.rid, b.level, b.px, b.py, b.q, b.h,
               ({ORIGIN[0]}) + 6 * b.q * (b.i + c.a) + c.s * 3 * b.q AS ax,
               ({ORIGIN[1]}) + 2 * b.h * (b.j + c.b) + c.s * b.h AS ay
        FROM base b CROSS JOIN cand c WHERE b.px IS NOT NULL)
    WHERE abs(py - ay) < h AND h * abs(px - ax - 2 * q) + q * abs(py - ay) < 2 * q * h),
tagged AS (SELECT b.rid, b.level, t.x, t.y FROM base b LEFT JOIN hits t USING (rid, level))"""


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, fragments spliced in."""
    fragments = {"{PROJECT}": _project(), "{SEARCH_TAG}": SEARCH_TAG, "{LEVELS}": LEVELS}
    out = {}
    for f in sorted(_SQL.iterdir(), key=lambda p: p.name):
        if not f.name.endswith(".sql"):
            continue
        text = f.read_text()
        for key, value in fragments.items():
            text = text.replace(key, value)
        out[f.name[:-4]] = text
    return out
