"""The hexagon grid: resolutions, point tagging, rings and cell ids.

Hexagons are flat-topped.  A cell is keyed by its *west vertex* ``(x, y)`` in
whole Albers metres.  With quarter width ``q`` and half height ``h`` the ring
runs clockwise through the offsets::

    (0, 0) (q, h) (3q, h) (4q, 0) (3q, -h) (q, -h) (0, 0)

Anchors form two interleaved lattices, ``(ox + 6q*i, oy + 2h*j)`` and the same
shifted by ``(3q, h)``, where ``(ox, oy)`` is 84 E 44 S projected and rounded to
whole metres.  The same origin serves every resolution; hexagons of different
sizes do not nest, so every level is tagged from the raw point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexgrowth.functions.albers import AUSTRALIAN_ALBERS

#: Longitude and latitude whose projection, rounded to whole metres, is the grid origin.
ORIGIN_LON_LAT = (84.0, -44.0)


def _round_half_even(v: float) -> int:
    return int(round(v))


ORIGIN_X, ORIGIN_Y = (_round_half_even(c) for c in AUSTRALIAN_ALBERS.forward(*ORIGIN_LON_LAT))

#: Offsets of the seven ring points, in units of (q, h).
RING_OFFSETS = ((0, 0), (1, 1), (3, 1), (4, 0), (3, -1), (1, -1), (0, 0))


@dataclass(frozen=True)
class HexLevel:
    """One grid resolution: width in km, its text label, cell size in metres and noise threshold."""

    level: int
    width_km: float
    label: str
    q: int
    h: int
    threshold: int

    @property
    def column(self) -> str:
        return f"hex_pid_{self.label}"


def cell_size(width_km: float) -> tuple[int, int]:
    """Quarter width ``q`` and half height ``h`` in whole metres for a hexagon width in km."""
    t = float(width_km) * 1000.0 / 4.0
    q = math.floor(t)
    h = math.ceil(t * math.sqrt(3.0))
    if q < 1:
        raise ValueError(f"hexagon width {width_km} km gives a quarter width of 0 m")
    return q, h


def width_label(width_km: float) -> str:
    """Table-friendly text of a width: '.' becomes '_' and every '_0' is removed (0.3 -> '0_3')."""
    return str(float(width_km)).replace(".", "_").replace("_0", "")


def hex_levels(
    min_km: float = 0.3,
    multiplier: float = 2.0,
    max_km: float = 200.0,
    base: int = 1,
    growth: int = 4,
) -> tuple[HexLevel, ...]:
    """Resolutions from ``min_km``, multiplied while strictly below ``max_km``.

    The noise threshold of level ``L`` is ``base * growth**L``.  A multiplier
    below 2, a width too small for a whole-metre quarter width, or two widths
    with the same label are refused.
    """
    if multiplier < 2:
        raise ValueError(f"hexagon multiplier must be at least 2, got {multiplier}")
    if min_km <= 0 or max_km <= 0:
        raise ValueError("hexagon widths must be positive")
    levels: list[HexLevel] = []
    width = float(min_km)
    while width < max_km:
        q, h = cell_size(width)
        level = len(levels)
        levels.append(HexLevel(level, width, width_label(width), q, h, base * growth**level))
        width *= float(multiplier)
    labels = [lv.label for lv in levels]
    if len(set(labels)) != len(labels):
        raise ValueError(f"hexagon widths give duplicate labels: {labels}")
    if not levels:
        raise ValueError(f"no hexagon width below {max_km} km")
    return tuple(levels)


DEFAULT_LEVELS = hex_levels()

LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("level", T.IntegerType(), False),
        T.StructField("width_km", T.DoubleType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("quarter_width", T.LongType(), False),
        T.StructField("half_height", T.LongType(), False),
        T.StructField("threshold", T.LongType(), False),
    ]
)


def levels_frame(spark: SparkSession, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """The resolutions as a small DataFrame (one row per level)."""
    rows = [(lv.level, lv.width_km, lv.label, lv.q, lv.h, lv.threshold) for lv in levels]
    return spark.createDataFrame(rows, LEVELS_SCHEMA)


def levels_array(levels: tuple[HexLevel, ...]) -> Column:
    """Literal array of level structs, for ``inline`` next to each point (no join)."""
    return F.array(
        *[
            F.struct(
                F.lit(lv.level).alias("level"),
                as_long(lv.q).alias("q"),
                as_long(lv.h).alias("h"),
            )
            for lv in levels
        ]
    )


def level_param(level: Column, levels: tuple[HexLevel, ...], attr: str) -> Column:
    """A per-level constant (``q``, ``h``, ``threshold``, ``width_km``) looked up by a CASE on ``level``."""
    expr = None
    for lv in levels:
        value = F.lit(getattr(lv, attr))
        expr = F.when(level == lv.level, value) if expr is None else expr.when(level == lv.level, value)
    return expr


def as_long(v) -> Column:
    """A Python int or integer column as BIGINT: cell-size products such as ``2qh`` overflow INT."""
    return v.cast("long") if isinstance(v, Column) else F.lit(int(v)).cast("long")


def _column_index(px: Column, q: Column) -> Column:
    return F.floor((px - F.lit(ORIGIN_X)) / (q * 3))


def _column_anchor(c: Column, py: Column, q: Column, h: Column) -> tuple[Column, Column]:
    y0 = F.lit(ORIGIN_Y) + F.pmod(c, F.lit(2)) * h
    return F.lit(ORIGIN_X) + q * 3 * c, y0 + h * 2 * F.floor((py - y0 + h) / (h * 2))


def _is_west(px: Column, py: Column, xa: Column, ya: Column, q: Column, h: Column) -> Column:
    return h * (px - xa) < q * F.abs(py - ya)


def _step_west(py: Column, xa: Column, ya: Column, west: Column, q: Column, h: Column) -> tuple[Column, Column]:
    x1 = F.when(west, xa - q * 3).otherwise(xa)
    y1 = F.when(west, F.when(py > ya, ya + h).otherwise(ya - h)).otherwise(ya)
    return x1, y1


def _inside_or_null(px: Column, py: Column, x1: Column, y1: Column, q: Column, h: Column) -> Column:
    v = F.abs(py - y1)
    inside = (v < h) & (h * F.abs(px - x1 - q * 2) + q * v < q * h * 2)
    return F.when(inside, F.struct(x1.cast("long").alias("x"), y1.cast("long").alias("y")))


def with_hex_anchors(df: DataFrame, px: str, py: str, targets: dict[str, tuple]) -> DataFrame:
    """Add one ``struct<x, y>`` anchor column per entry of ``targets`` (name -> ``(q, h)``).

    The closed form of the containing cell, staged through four projections
    so every intermediate is computed once per row and each generated method
    stays small, however many resolutions are tagged side by side.  ``q`` and
    ``h`` are Python ints or integer columns of ``df``.

    Spark pushes a filter on the result below these projections by
    substituting the full expression, so drop untagged rows after an
    aggregation or from a stored table, not directly on the anchor columns.
    """
    sizes = {name: (as_long(q), as_long(h)) for name, (q, h) in targets.items()}
    p, r = F.col(px), F.col(py)
    tmp = {name: (f"__c_{k}", f"__xa_{k}", f"__ya_{k}", f"__w_{k}", f"__x1_{k}", f"__y1_{k}") for k, name in enumerate(sizes)}
    out = df.withColumns({tmp[n][0]: _column_index(p, q) for n, (q, h) in sizes.items()})
    stage = {}
    for n, (q, h) in sizes.items():
        xa, ya = _column_anchor(F.col(tmp[n][0]), r, q, h)
        stage[tmp[n][1]], stage[tmp[n][2]] = xa.cast("long"), ya.cast("long")
    out = out.withColumns(stage)
    out = out.withColumns(
        {tmp[n][3]: _is_west(p, r, F.col(tmp[n][1]), F.col(tmp[n][2]), q, h) for n, (q, h) in sizes.items()}
    )
    stage = {}
    for n, (q, h) in sizes.items():
        x1, y1 = _step_west(r, F.col(tmp[n][1]), F.col(tmp[n][2]), F.col(tmp[n][3]), q, h)
        stage[tmp[n][4]], stage[tmp[n][5]] = x1, y1
    out = out.withColumns(stage)
    out = out.withColumns(
        {n: _inside_or_null(p, r, F.col(tmp[n][4]), F.col(tmp[n][5]), q, h) for n, (q, h) in sizes.items()}
    )
    return out.drop(*[c for cols in tmp.values() for c in cols])


def hex_pid(x: Column, y: Column) -> Column:
    """Stable text id of a cell: ``x`` then ``y`` as decimal text, no separator (NULL if either is NULL)."""
    return F.concat(x.cast("string"), y.cast("string"))


#: An id splits only into a signed x followed by a negative y.
HEX_PID_PATTERN = r"^(-?[0-9]+)(-[0-9]+)$"


def decode_hex_pid(pid: Column) -> tuple[Column, Column]:
    """``(x, y)`` from a cell id, NULL for ids that do not split (every id of a cell with ``y >= 0``)."""
    ok = pid.rlike(HEX_PID_PATTERN)
    x = F.regexp_extract(pid, HEX_PID_PATTERN, 1)
    y = F.regexp_extract(pid, HEX_PID_PATTERN, 2)
    return F.when(ok, x.try_cast("long")), F.when(ok, y.try_cast("long"))
