"""Jobs on growth areas and clean addresses: regions, outlines, hot spots, turning points, tiles, nearest growth, renames.

Each takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that start from the growth table accept a stored
one as ``cells`` and build it if there is none.  Tables that a job stores replace those of its last run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.operators import cleaning, nearest, phases, regions, renames, tiles, viewport
from hexgrowth.operators.growth import growth_cells
from hexgrowth.operators.tagging import project_points
from hexgrowth.plans.inputs import answerable_requests, dated_points, growth_table
from hexgrowth.sources.sinks import kept, write_geojson
from hexgrowth.sources.tables import read_table
from hexgrowth.sources.versions import publish, replace_table, table_folder

#: Last day of the release.
RELEASE_END = datetime.date(2018, 2, 28)

#: Months after the baseline that a release covers.
FIRST_MONTH, LAST_MONTH = datetime.date(2013, 1, 1), datetime.date(2018, 2, 1)


def _cells_with_regions(spark: SparkSession, tables_dir: str, cells: DataFrame | None) -> DataFrame:
    """The growth cells with their region, stored for drawing."""
    cells = growth_table(spark, tables_dir, cells)
    slim = cells.select("level", "x", "y", "count_baseline", "count_current", "difference", "percent")
    return replace_table(regions.cell_regions(slim), table_folder(spark, "cell_regions"))


def growth_regions_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Cells and growth of every connected growth area, to find and rank growth corridors."""
    found = regions.region_growth(_cells_with_regions(spark, tables_dir, cells))
    return found.select("level", "region_x", "region_y", "cells", "count_baseline", "count_current", "difference", "percent")


def region_outlines_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Every connected growth area as one polygon with its holes; also written as GeoJSON text."""
    labelled = _cells_with_regions(spark, tables_dir, cells)
    keys = ["level", "region_x", "region_y"]
    growth = regions.region_growth(labelled).select(*keys, "cells", "difference", "percent")
    stored = replace_table(growth.join(regions.region_outlines(labelled), keys), table_folder(spark, "region_outlines"))
    text = stored.select(regions.outline_geojson().alias("feature"))
    publish(spark, table_folder(spark, "region_outlines_geojson"), lambda path: write_geojson(text, path, "feature"))
    return stored


def growth_hotspots_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly growth clusters around every occupied cell, without a noise threshold."""
    return regions.growth_hotspots(growth_cells(dated_points(spark, tables_dir)))


def growth_turning_points_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """The phases of building in every growth cell: when it took off, dried up or was only renamed."""
    cells = growth_table(spark, tables_dir, cells)
    return phases.growth_phases(dated_points(spark, tables_dir), cells, FIRST_MONTH, LAST_MONTH)


def growth_tiles_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """The growth map as GeoJSON tiles for every zoom of the map, also written as compressed JSON lines by zoom."""
    cells = growth_table(spark, tables_dir, cells)
    stored = replace_table(tiles.growth_tiles(cells), table_folder(spark, "growth_tiles"))

    def write(path: str) -> None:
        stored.select("zoom", "tile_x", "tile_y", "geojson").write.partitionBy("zoom").option("compression", "gzip").json(path)

    publish(spark, table_folder(spark, "growth_tiles_json"), write)
    return stored


def nearest_growth_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """For every map request that shows no growth, the three nearest growth cells."""
    cells = growth_table(spark, tables_dir, cells)
    requests = viewport.empty_requests(cells, answerable_requests(spark, tables_dir))
    middle = {"lon": (F.col("west") + F.col("east")) / 2, "lat": (F.col("south") + F.col("north")) / 2}
    empty = requests.select("viewport_id", "level", *[c.alias(n) for n, c in middle.items()])
    return nearest.nearest_cells(project_points(empty, "lon", "lat"), cells)


def renamed_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every renamed address with its former entry and first creation date."""
    detail = read_table(spark, tables_dir, "address_detail", ["address_detail_pid", "date_created"])
    principals = read_table(spark, tables_dir, "address_principals", ["gid", "gnaf_pid", "address", "latitude", "longitude"])
    return renames.renamed_addresses(detail, principals, read_table(spark, tables_dir, "retired_addresses"))


def clean_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per address of a raw release; the trusted ones are stored, the others set aside with their problem."""
    detail = read_table(spark, tables_dir, "address_detail")
    principals = read_table(spark, tables_dir, "address_principals", ["gid", "gnaf_pid", "latitude", "longitude"])
    found = kept(cleaning.clean_addresses(detail, principals, RELEASE_END), "addresses")
    replace_table(found.where("problem IS NULL").drop("problem"), table_folder(spark, "clean_addresses"))
    replace_table(found.where("problem IS NOT NULL"), table_folder(spark, "quarantined_addresses"))
    return found
