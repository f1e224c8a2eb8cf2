"""Cell outlines: the metre ring and the longitude/latitude polygon of a hexagon.

Only the six vertices are converted to longitude/latitude; the edges between
them stay straight in planar lon/lat, which is how the polygons are drawn
and intersected.  Everything is plain column arithmetic, so it stays inside
generated code; no higher-order array functions are needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexgrowth.functions.hexgrid import RING_OFFSETS

#: The six distinct vertices (the ring repeats the first one to close).
VERTEX_OFFSETS = RING_OFFSETS[:6]


def ring_metres(x: Column, y: Column, q: Column, h: Column) -> Column:
    """Closed ring ``array<struct<px, py>>`` of whole metres, clockwise from the west vertex."""
    return F.array(
        *[
            F.struct((x + q * dx).cast("long").alias("px"), (y + h * dy).cast("long").alias("py"))
            for dx, dy in RING_OFFSETS
        ]
    )
