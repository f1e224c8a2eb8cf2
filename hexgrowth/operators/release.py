"""Merging a new address release into stored tag and cell-count tables.

A release is the whole joined address set at one point in time.  Instead of
re-counting every cell, the merge finds the address rows that appeared or
disappeared since the stored release and applies only their counts:

1. The multiset difference of stored and new tag rows is one aggregation
   over the row key (each side contributes -1 or +1), so repeated rows
   keep their multiplicity and no join of the two large tables is needed.
2. Only the changed rows are tagged at every level; their signed counts per
   cell are added to the stored counts by a second aggregation.
3. The stored counts hold every occupied cell, including cells under the
   noise threshold, so a cell that grows past its threshold later is still
   counted right.  Metrics, the threshold and polygons are then derived from
   the merged counts, exactly as a full rebuild would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel
from hexgrowth.operators.growth import (
    BASELINE_YEAR,
    PYRAMID_COLUMNS,
    cell_geometry,
    growth_metrics,
    lay_out_cells,
    suppress_noise,
)
from hexgrowth.operators.tagging import project_points, tag_levels

#: Columns identifying a stored tag row; the cell ids follow from the coordinates.
ROW_KEY = ("gnaf_pid", "alias_principal", "year_added", "latitude", "longitude")

COUNT_COLUMNS = ("level", "x", "y", "count_baseline", "count_current")


def release_changes(old_rows: DataFrame, new_rows: DataFrame, key: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """Rows whose multiplicity differs between the releases, with the signed difference as ``change``.

    Grouping treats NULLs as equal, so rows with NULL fields are matched
    like any other.  Partial aggregation folds repeated rows before the
    exchange.
    """
    signed = old_rows.select(*key, F.lit(-1).alias("__sign")).unionByName(
        new_rows.select(*key, F.lit(1).alias("__sign"))
    )
    diff = signed.groupBy(*key).agg(F.sum("__sign").cast("long").alias("change"))
    return diff.filter(F.col("change") != 0)


def count_changes(
    changes: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Signed baseline and current count changes per cell from changed rows (``change`` = multiplicity)."""
    pts = project_points(changes.select("year_added", "latitude", "longitude", "change"))
    tagged = tag_levels(pts.drop("latitude", "longitude"), levels)
    base = F.when(F.col("year_added") <= F.lit(baseline_year), F.col("change")).otherwise(F.lit(0))
    delta = tagged.groupBy("level", "x", "y").agg(
        F.sum(base).cast("long").alias("count_baseline"),
        F.sum("change").cast("long").alias("count_current"),
        F.count("x").alias("__tagged"),
    )
    return delta.filter(F.col("__tagged") > 0).drop("__tagged")


def merge_counts(counts: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored counts plus signed changes; cells left with no address drop out."""
    both = counts.select(*COUNT_COLUMNS).unionByName(delta.select(*COUNT_COLUMNS))
    merged = both.groupBy("level", "x", "y").agg(
        F.sum("count_baseline").cast("long").alias("count_baseline"),
        F.sum("count_current").cast("long").alias("count_current"),
    )
    return merged.filter(F.col("count_current") > 0)


def pyramid_from_counts(
    counts: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS, base: int = 1, growth: int = 4
) -> DataFrame:
    """The growth table (kept cells with metrics and polygons) from stored counts of every occupied cell."""
    kept = suppress_noise(growth_metrics(counts.select(*COUNT_COLUMNS)), base, growth)
    return cell_geometry(lay_out_cells(kept), levels).select(*PYRAMID_COLUMNS)
