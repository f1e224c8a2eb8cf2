"""Growth areas: neighbouring hexagons, connected regions, their outlines, and how growth clusters.

Two hexagons of one level are neighbours if they share an edge.  In units of the cell size ``(q, h)`` their anchors
then differ by one of six steps, so neighbours are found by equi-joins on computed anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgrowth.functions.albers import unproject
from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, RING_OFFSETS, HexLevel, level_param
from hexgrowth.operators.growth import growth_metrics
from hexgrowth.sources.sinks import kept

#: Steps to the neighbours with the greater anchor, in units of (q, h); the other three lead back.
STEPS = ((0, 2), (3, -1), (3, 1))

CELL = ("level", "x", "y")

#: Bits of an anchor coordinate in a cell's number, which holds any anchor of the projection.
BITS = 29


def cell_number(level: Column, x: Column, y: Column) -> Column:
    """One bigint per cell, ascending by x, then y, within a level."""
    shift = F.lit(2 ** (BITS - 1))
    packed = F.shiftleft(level.cast("long"), 2 * BITS).bitwiseOR(F.shiftleft(x.cast("long") + shift, BITS))
    return packed.bitwiseOR(y.cast("long") + shift)


def _shifted(cells: DataFrame, steps: Iterable[tuple[int, int]], levels: tuple[HexLevel, ...]) -> DataFrame:
    """Each cell once for each step, with the anchor ``to_x, to_y`` that it leads to."""
    q, h = (level_param(F.col("level"), levels, c).cast("long") for c in "qh")
    places = F.array(*[F.struct((F.col("x") + q * a).alias("to_x"), (F.col("y") + h * b).alias("to_y")) for a, b in steps])
    return cells.select("*", F.inline(places))


def _joined_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each node to the least node that the links of this task lead to."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [n for n in parent if parent[n] != n]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for each node of the links ``(a, b)``; ``root`` is the least node of its component.

    Links are first laid out by range and joined within each task, which settles most components if near nodes have
    near numbers.  The rest takes rounds: in each round every node hangs its greater neighbours, and then its lesser ones, on the least node next to it.
    Chains of any length become stars in a number of rounds that grows with the logarithm of their length.  A node
    with very many links is summed up before the shuffle, and each round is stored, so a lost executor costs one round.
    """
    edges = kept(links.where("a <> b").repartitionByRange("a").mapInArrow(_joined_in_task, "a long, b long"), "links")
    seen = None
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("to"))
        lesser = edges.join(least, "a").where("b <> to").select("b", "to")
        edges = kept(lesser.unionAll(least.select("a", "to")).toDF("a", "b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
        seen = now


def cell_regions(cells: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """``cells`` with ``region_x, region_y``: the anchor of the first cell, by x, then y, that neighbours lead to."""
    keys = cells.select(*CELL)
    near = _shifted(keys, STEPS, levels).select("level", F.col("to_x").alias("x"), F.col("to_y").alias("y"), F.col("x").alias("from_x"), F.col("y").alias("from_y"))
    pairs = near.join(keys, list(CELL))
    a, b = (cell_number(F.col("level"), F.col(x), F.col(y)) for x, y in (("x", "y"), ("from_x", "from_y")))
    found = connected_components(pairs.select(a.alias("a"), b.alias("b")))
    node = cell_number(F.col("level"), F.col("x"), F.col("y"))
    out = cells.withColumn("node", node).join(found, "node", "left")
    root, low = F.coalesce("root", "node"), F.lit(2**BITS - 1)
    shift = 2 ** (BITS - 1)
    region_x, region_y = F.shiftright(root, BITS).bitwiseAND(low) - shift, root.bitwiseAND(low) - shift
    return out.withColumns({"region_x": region_x, "region_y": region_y}).drop("node", "root")


def region_growth(cells: DataFrame) -> DataFrame:
    """Cells, counts and growth of every region of :func:`cell_regions`."""
    sums = [F.sum(c).alias(c) for c in ("count_baseline", "count_current")]
    return growth_metrics(cells.groupBy("level", "region_x", "region_y").agg(F.count("*").alias("cells"), *sums))


RINGS = "array<array<struct<lon: double, lat: double>>>"


def _linked(corners: pd.Series) -> pd.Series:
    """Rings from a region's boundary edges: each goes on from its start corner until it is back there.

    A corner has one edge out, since three hexagons meet in it.  Starting from the least corner that is left gives
    the outer ring first.
    """
    out = []
    for edges in corners:
        after = {(e["x"], e["y"]): e for e in edges}
        rings = []
        for start in sorted(after):
            ring, corner = [], start
            while corner in after:
                edge = after.pop(corner)
                ring.append({"lon": edge["lon"], "lat": edge["lat"]})
                corner = edge["to_x"], edge["to_y"]
            if ring:
                rings.append([*ring, ring[0]])
        out.append(rings)
    return pd.Series(out)


def region_outlines(cells: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """One row ``(level, region_x, region_y, rings)`` per region of :func:`cell_regions`: outer ring first, then holes.

    Edges that two cells share run in opposite directions and cancel out before anything is gathered, so a task
    only holds the boundary of a region, which its row has to hold anyway.  Outer rings run clockwise, holes
    anticlockwise; each starts at its corner with the least x, then y, in Albers metres.
    """
    q, h = (level_param(F.col("level"), levels, c).cast("long") for c in "qh")
    corners = [(F.col("x") + q * a, F.col("y") + h * b) for a, b in RING_OFFSETS]
    sides = [
        F.struct(ax.alias("x"), ay.alias("y"), bx.alias("to_x"), by.alias("to_y"))
        for (ax, ay), (bx, by) in zip(corners, corners[1:])
    ]
    edges = cells.select("level", "region_x", "region_y", F.inline(F.array(*sides)))
    ends = F.array_sort(F.array(F.struct("x", "y"), F.struct(F.col("to_x").alias("x"), F.col("to_y").alias("y"))))
    edge = F.min(F.struct("region_x", "region_y", "x", "y", "to_x", "to_y")).alias("edge")
    outer = edges.groupBy("level", ends.alias("ends")).agg(F.count("*").alias("n"), edge).where("n = 1").select("level", "edge.*")
    lon, lat = unproject(F.col("x").cast("double"), F.col("y").cast("double"))
    outer = outer.withColumns({"lon": lon, "lat": lat})
    linked = F.pandas_udf(_linked, RINGS)
    gathered = outer.groupBy("level", "region_x", "region_y").agg(F.collect_list(F.struct("x", "y", "to_x", "to_y", "lon", "lat")).alias("edges"))
    return gathered.select("level", "region_x", "region_y", linked("edges").alias("rings"))


def outline_geojson(decimal_places: int = 6) -> Column:
    """A region with ``rings`` as a GeoJSON Feature."""
    point = lambda p: F.array(F.round(p["lon"], decimal_places), F.round(p["lat"], decimal_places))
    rings = F.transform("rings", lambda ring: F.transform(ring, point))
    geometry = F.struct(F.lit("Polygon").alias("type"), rings.alias("coordinates"))
    properties = F.struct("level", "cells", "difference", "percent")
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), properties.alias("properties")))


def growth_hotspots(cells: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """How strongly growth clusters around every occupied cell: the local Getis-Ord statistic of its ``difference``.

    Each cell hands its value to itself and its six neighbours.  What arrives gives every cell's ``nearby`` sum and,
    with the empty cells that got something, the study area of the level, whose mean and deviation the score needs.
    """
    steps = [(0, 0), *STEPS, *[(-a, -b) for a, b in STEPS]]
    given = _shifted(cells.select(*CELL, "difference"), steps, levels)
    own = (F.col("x") == F.col("to_x")) & (F.col("y") == F.col("to_y"))
    area = given.groupBy("level", "to_x", "to_y").agg(
        F.sum("difference").alias("nearby"), F.max(F.when(own, F.col("difference"))).alias("difference")
    )
    area = kept(area, "study_area")
    value = F.coalesce("difference", F.lit(0))
    level = area.groupBy("level").agg(F.count("*").alias("n"), F.avg(value).alias("m"), F.stddev_pop(value).alias("s"))
    spread = F.col("s") * F.sqrt(7 * (F.col("n") - 7) / (F.col("n") - 1))
    score = F.when((F.col("s") > 0) & (F.col("n") > 7), (F.col("nearby") - 7 * F.col("m")) / spread)
    found = area.where("difference IS NOT NULL").join(F.broadcast(level), "level")  # one row per level
    return found.select("level", F.col("to_x").alias("x"), F.col("to_y").alias("y"), "difference", "nearby", score.alias("score"))
