"""Point tagging: project addresses, find their hexagon at one or many resolutions, and id the cells.

All of these are narrow transformations (no shuffle).  The point is projected
once, below the ``inline`` that fans it out to the levels, so ten resolutions
cost one projection and ten cheap closed-form tags per address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgrowth.functions.albers import project, unproject
from hexgrowth.functions.hexgrid import (
    DEFAULT_LEVELS,
    ORIGIN_X,
    ORIGIN_Y,
    RING_OFFSETS,
    HexLevel,
    as_long,
    cell_size,
    decode_hex_pid,
    hex_pid,
    levels_array,
    with_hex_anchors,
)


def _double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def project_points(
    df: DataFrame, lon: str = "longitude", lat: str = "latitude", px: str = "px", py: str = "py"
) -> DataFrame:
    """Add Albers metres ``px``, ``py``; NULL for a missing, NaN or out-of-range point."""
    x, y = project(_double(lon), _double(lat))
    return df.withColumns({px: x, py: y})


def unproject_points(
    df: DataFrame, px: str = "px", py: str = "py", lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Add WGS84 ``lon``, ``lat`` for Albers metres."""
    a, b = unproject(_double(px), _double(py))
    return df.withColumns({lon: a, lat: b})


def tag_points(
    df: DataFrame,
    width_km: float = 0.3,
    px: str = "px",
    py: str = "py",
    x: str = "x",
    y: str = "y",
    pid: str | None = "hex_pid",
) -> DataFrame:
    """Add the anchor of the hexagon of ``width_km`` strictly containing each projected point, and its id."""
    q, h = cell_size(width_km)
    tmp = "__anchor"
    out = with_hex_anchors(df, px, py, {tmp: (q, h)})
    out = out.withColumns({x: F.col(f"{tmp}.x"), y: F.col(f"{tmp}.y")}).drop(tmp)
    if pid:
        out = out.withColumn(pid, hex_pid(F.col(x), F.col(y)))
    return out


def tag_levels(
    df: DataFrame,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    px: str = "px",
    py: str = "py",
) -> DataFrame:
    """One row per input row and level, with ``level``, ``x``, ``y`` (NULL when on an edge or invalid).

    ``inline`` fans each point out to the levels first, so each output row
    runs one staged tag with that level's cell size: the generated code per
    row stays small enough for the JIT however many levels there are.  Drop
    untagged rows after aggregating, with a test on an aggregate such as
    ``count(x) > 0`` (see :func:`hexgrowth.operators.growth.cell_counts`): a
    filter on ``x`` itself is pushed below the staged projections.
    """
    fanned = df.select("*", F.inline(levels_array(levels)))
    out = with_hex_anchors(fanned, px, py, {"__anchor": (F.col("q"), F.col("h"))})
    out = out.withColumns({"x": F.col("__anchor.x"), "y": F.col("__anchor.y")})
    return out.drop("__anchor", "q", "h")


def tag_wide(
    df: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS, px: str = "px", py: str = "py"
) -> DataFrame:
    """Add one ``hex_pid_<label>`` id column per level, in staged projections (no pivot, no shuffle).

    All levels sit side by side in one generated method; on a large level
    list set ``spark.sql.codegen.hugeMethodLimit`` to 8000 so Spark runs such
    a stage as split, JIT-compiled projections instead.
    """
    anchors = {f"__a_{lv.level}": (lv.q, lv.h) for lv in levels}
    out = with_hex_anchors(df, px, py, anchors)
    cols = {lv.column: hex_pid(F.col(f"__a_{lv.level}.x"), F.col(f"__a_{lv.level}.y")) for lv in levels}
    return out.withColumns(cols).drop(*anchors)


def encode_cell_ids(df: DataFrame, x: str = "x", y: str = "y", pid: str = "hex_pid") -> DataFrame:
    """Add the stable text id of each cell: x then y, no separator."""
    return df.withColumn(pid, hex_pid(F.col(x), F.col(y)))


def decode_cell_ids(df: DataFrame, pid: str = "hex_pid", x: str = "x", y: str = "y") -> DataFrame:
    """Add the anchor recovered from a cell id; NULL where the id does not split into x and a negative y."""
    a, b = decode_hex_pid(F.col(pid))
    return df.withColumns({x: a, y: b})


def strictly_inside(px: Column, py: Column, ax: Column, ay: Column, q, h) -> Column:
    """True when the point lies in the open hexagon anchored at ``(ax, ay)`` (all edges, strictly)."""
    q, h = as_long(q), as_long(h)
    dx = px - ax
    dy = py - ay
    cond = None
    for (x0, y0), (x1, y1) in zip(RING_OFFSETS, RING_OFFSETS[1:]):
        ex, ey = x1 - x0, y1 - y0
        # The ring is clockwise, so the interior lies to the right of every edge.
        cross = q * ex * (dy - h * y0) - h * ey * (dx - q * x0)
        term = cross < 0
        cond = term if cond is None else cond & term
    return cond


#: The 18 candidates around a point: column step ``a``, row step ``b`` and lattice ``s`` (0 or the shifted one).
CANDIDATE_STEPS = tuple((a, b, s) for a in (-1, 0, 1) for b in (-1, 0, 1) for s in (0, 1))


def search_candidates(df: DataFrame, px: str, py: str, q, h) -> DataFrame:
    """One row per input row and nearby hexagon: ``cx, cy`` anchor, ``candidate`` index and ``inside``.

    The candidate search that the closed form of :func:`with_hex_anchors` replaces,
    kept as an independent check of it.  The 18 candidates sit around the
    point rounded to whole metres; ``inside`` is true for the one whose open
    hexagon holds the unrounded point, if any.  It is a join of every point
    with a literal candidate table, done by ``inline`` next to the point, so
    there is no shuffle, and the containment test refers to the generator's
    output, so it stays above the generator and runs in generated code.
    """
    q, h = as_long(q), as_long(h)
    steps = F.array(
        *[
            F.struct(F.lit(k).alias("candidate"), F.lit(a).alias("__a"), F.lit(b).alias("__b"), F.lit(s).alias("__s"))
            for k, (a, b, s) in enumerate(CANDIDATE_STEPS)
        ]
    )
    staged = df.withColumns(
        {
            "__i": F.floor((F.bround(F.col(px), 0) - F.lit(ORIGIN_X)) / (q * 6)),
            "__j": F.floor((F.bround(F.col(py), 0) - F.lit(ORIGIN_Y)) / (h * 2)),
        }
    )
    fanned = staged.select("*", F.inline(steps))
    cx = F.lit(ORIGIN_X) + q * 6 * (F.col("__i") + F.col("__a")) + q * 3 * F.col("__s")
    cy = F.lit(ORIGIN_Y) + h * 2 * (F.col("__j") + F.col("__b")) + h * F.col("__s")
    out = fanned.withColumns({"cx": cx.cast("long"), "cy": cy.cast("long")})
    out = out.withColumn("inside", F.coalesce(strictly_inside(F.col(px), F.col(py), F.col("cx"), F.col("cy"), q, h), F.lit(False)))
    return out.drop("__i", "__j", "__a", "__b", "__s")


def containment_join(df: DataFrame, width_km: float = 0.3, px: str = "px", py: str = "py") -> DataFrame:
    """Rows whose projected point lies strictly inside one of its 18 nearby hexagons, with that anchor ``x, y``."""
    q, h = cell_size(width_km)
    hits = search_candidates(df, px, py, q, h).filter(F.col("inside"))
    return hits.withColumnsRenamed({"cx": "x", "cy": "y"}).drop("candidate", "inside")
