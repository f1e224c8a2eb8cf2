"""The growth cells nearest to a point, at any distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel, level_param
from hexgrowth.sources.sinks import kept

#: A box of one scale is so many times as wide as one of the scale below; the least is as wide as a cell times this.
FAN = 8

#: Scales of boxes; the widest of the finest level covers a continent.
SCALES = 5

BOX = ("min_x", "max_x", "min_y", "max_y")


def _boxes(cells: DataFrame, levels: tuple[HexLevel, ...]) -> list[DataFrame]:
    """The cells ``(level, box_x, box_y, ...)`` in boxes of ever wider scales, each with its extent and number of cells."""
    width = level_param(F.col("level"), levels, "q") * 4 * FAN
    centre = (F.col("x") + level_param(F.col("level"), levels, "q") * 2).cast("double")
    found = cells.select("level", "x", "y", centre.alias("min_x"), F.col("y").cast("double").alias("min_y"))
    found = found.withColumns({"max_x": F.col("min_x"), "max_y": F.col("min_y"), "n": F.lit(1).cast("long")})
    found = found.withColumns({"box_x": F.floor(F.col("min_x") / width), "box_y": F.floor(F.col("min_y") / width)})
    scales = [kept(found, "nearest")]
    for _ in range(SCALES):
        extent = [F.min(c).alias(c) if c.startswith("min") else F.max(c).alias(c) for c in BOX]
        wider = scales[-1].groupBy("level", "box_x", "box_y").agg(*extent, F.sum("n").alias("n"))
        wider = wider.withColumnsRenamed({"box_x": "own_x", "box_y": "own_y"})
        scales.append(kept(wider.withColumns({f"box_{c}": F.floor(F.col(f"own_{c}") / FAN) for c in "xy"}), "nearest"))
    return scales


def _distance(near: bool) -> Column:
    """Metres from the start to the nearest point of a box, or to its farthest."""
    sides = []
    for c in "xy":
        low, high = F.col(f"min_{c}") - F.col(f"p{c}"), F.col(f"p{c}") - F.col(f"max_{c}")
        sides.append(F.greatest(low, high, F.lit(0.0)) if near else F.greatest(F.abs(low), F.abs(high)))
    return F.hypot(*sides)


def nearest_cells(starts: DataFrame, cells: DataFrame, most: int = 3, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """The ``most`` cells of its level nearest to each start ``(viewport_id, level, px, py)``, by distance, x, then y.

    The search goes from wide boxes of cells to narrow ones.  At each scale the boxes whose farthest points are
    nearest and which hold ``most`` cells together give a bound, and boxes that begin beyond it are left out.  So a
    start in the desert looks at about as many boxes as one in a city, and never at all cells.
    """
    scales = _boxes(cells, levels)
    found = starts.where("px IS NOT NULL AND py IS NOT NULL").join(scales[-1], "level")
    request = Window.partitionBy("viewport_id")
    for scale in reversed(range(SCALES + 1)):
        found = found.withColumns({"near": _distance(True), "far": _distance(False)})
        if scale == 0:
            break
        covered = F.sum("n").over(request.orderBy("far", "own_x", "own_y"))
        found = found.withColumn("bound", F.when(covered >= most, F.col("far")))
        found = found.withColumn("bound", F.min("bound").over(request)).where("bound IS NULL OR near <= bound")
        found = found.select("viewport_id", "level", "px", "py", F.col("own_x").alias("box_x"), F.col("own_y").alias("box_y"))
        found = found.join(scales[scale - 1], ["level", "box_x", "box_y"])
    place = F.row_number().over(request.orderBy("near", "x", "y"))
    found = found.select("viewport_id", place.alias("place"), "level", "x", "y", F.col("near").alias("distance"))
    return found.where(F.col("place") <= most)
