"""Shared inputs of the jobs: joined points, the stored growth table, deduplicated requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel
from hexgrowth.operators.growth import BASELINE_YEAR, PYRAMID_COLUMNS, add_year, growth_pyramid, join_addresses
from hexgrowth.operators.viewport import answerable, viewport_levels, viewport_precision
from hexgrowth.sources.sinks import new_output_path, read_pyramid, write_pyramid
from hexgrowth.sources.tables import read_table


def joined_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address records paired with their geocodes (exact id, no deduplication)."""
    detail = read_table(spark, tables_dir, "address_detail", ["address_detail_pid", "date_created"])
    principals = read_table(
        spark, tables_dir, "address_principals", ["gid", "gnaf_pid", "alias_principal", "latitude", "longitude"]
    )
    return join_addresses(detail, principals)


def dated_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined addresses with their growth year."""
    return add_year(joined_addresses(spark, tables_dir))


def geocodes(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``address_principals`` rows with ``gid`` and coordinates as doubles."""
    cols = ["gid", *extra, "latitude", "longitude"]
    df = read_table(spark, tables_dir, "address_principals", cols)
    return df.withColumns(
        {"latitude": F.col("latitude").cast("double"), "longitude": F.col("longitude").cast("double")}
    )


def build_pyramid(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compute the growth table, store it (replacing ``path``), and return the stored table."""
    path = path or new_output_path(spark, "growth_pyramid")
    write_pyramid(growth_pyramid(dated_points(spark, tables_dir), levels, baseline_year), path)
    return read_pyramid(spark, path).select(*PYRAMID_COLUMNS)


def growth_table(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """``cells``, a growth table stored by an earlier run, or else a new one."""
    return cells if cells is not None else build_pyramid(spark, tables_dir)


def answerable_requests(
    spark: SparkSession, tables_dir: str, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS
) -> DataFrame:
    """Distinct viewport requests with complete bounds, their level and decimal places."""
    vp = read_table(spark, tables_dir, "viewports")
    return viewport_precision(viewport_levels(answerable(vp), levels))
