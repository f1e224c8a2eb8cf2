"""The growth map as static web map tiles: each tile holds the cells that its square shows at its zoom."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel
from hexgrowth.functions.mapstyle import FEATURE_COLLECTION_PREFIX, FEATURE_COLLECTION_SUFFIX
from hexgrowth.functions.zoom import CLIENT_ZOOM_RANGE, decimal_places, zoom_level
from hexgrowth.operators.export import geojson_features
from hexgrowth.operators.viewport import box_overlaps, ring_meets_box


def tile_column(lon: Column, tiles: Column) -> Column:
    """Fractional tile number from the west of a longitude, for ``tiles`` tiles around the world."""
    return (lon + 180.0) / 360.0 * tiles


def tile_row(lat: Column, tiles: Column) -> Column:
    """Fractional tile number from the north of a latitude in the web map's Mercator projection."""
    return (F.lit(1.0) - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2.0 * tiles


def tile_west(column: Column, tiles: Column) -> Column:
    return column * 360.0 / tiles - 180.0


def tile_north(row: Column, tiles: Column) -> Column:
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - row * 2.0 / tiles))))


def growth_tiles(
    cells: DataFrame,
    zooms: tuple[int, int] = CLIENT_ZOOM_RANGE,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
) -> DataFrame:
    """One FeatureCollection for each tile of ``zooms`` that shows a cell, touching included, features by x, then y.

    A cell's text is made once per zoom and then handed to its tiles, few since a tile is larger than the cells
    that it shows.  For the same reason a tile has a bounded number of cells.
    """
    shown = F.array(*[F.lit(z) for z in range(zooms[0], zooms[1] + 1)])
    drawn = cells.select("*", F.explode(shown).alias("zoom")).where(zoom_level(F.col("zoom"), len(levels)) == F.col("level"))
    drawn = geojson_features(drawn, decimal_places(F.col("zoom"))).withColumn("tiles", F.pow(F.lit(2.0), F.col("zoom")))
    tiles = F.col("tiles")

    def numbers(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(*[F.greatest(F.least(F.floor(n), tiles.cast("long") - 1), F.lit(0)) for n in (first, last)]))

    placed = drawn.select("*", numbers(tile_column(F.col("west"), tiles), tile_column(F.col("east"), tiles)).alias("tile_x"))
    placed = placed.select("*", numbers(tile_row(F.col("north"), tiles), tile_row(F.col("south"), tiles)).alias("tile_y"))
    x, y = F.col("tile_x"), F.col("tile_y")
    box = tile_west(x, tiles), tile_north(y + 1, tiles), tile_west(x + 1, tiles), tile_north(y, tiles)
    placed = placed.where(box_overlaps(*box) & ring_meets_box(F.col("ring"), *box))
    grouped = placed.groupBy("zoom", "tile_x", "tile_y").agg(F.array_sort(F.collect_list(F.struct("x", "y", "feature"))).alias("found"))
    text = F.concat(F.lit(FEATURE_COLLECTION_PREFIX), F.array_join("found.feature", ","), F.lit(FEATURE_COLLECTION_SUFFIX))
    return grouped.select("zoom", "tile_x", "tile_y", F.size("found").cast("long").alias("feature_count"), text.alias("geojson"))
