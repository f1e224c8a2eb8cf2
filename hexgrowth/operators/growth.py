"""Growth per cell: join addresses to geocodes, count per cell against a baseline year, filter noise.

The multi-resolution table is one aggregation over ``(level, x, y)``: every
address is tagged at every level in the map-side pipeline, partial
aggregation collapses hot cells before the exchange, and polygons are only
computed for the cells that survive the noise filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgrowth.functions.albers import unproject_all
from hexgrowth.functions.cells import VERTEX_OFFSETS
from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel, cell_size, level_param
from hexgrowth.operators.tagging import project_points, tag_levels

#: Addresses created up to and including this year form the baseline.
BASELINE_YEAR = 2012


def join_addresses(detail: DataFrame, principals: DataFrame) -> DataFrame:
    """Inner equi-join of address records with their geocodes on the exact id; nothing is deduplicated.

    Output: ``gid, gnaf_pid, alias_principal, date_created, latitude, longitude``
    with coordinates as doubles.
    """
    d = detail.select(F.col("address_detail_pid").alias("gnaf_pid"), "date_created")
    p = principals.select(
        "gid",
        "gnaf_pid",
        "alias_principal",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )
    return p.join(d, "gnaf_pid", "inner").select(
        "gid", "gnaf_pid", "alias_principal", "date_created", "latitude", "longitude"
    )


def add_year(df: DataFrame, date_col: str = "date_created", out: str = "year_added") -> DataFrame:
    """Add the calendar year of the creation date; NULL stays NULL, odd dates keep their own year."""
    return df.withColumn(out, F.year(F.col(date_col)))


def cell_counts(tagged: DataFrame, baseline_year: int = BASELINE_YEAR, keys=("level", "x", "y")) -> DataFrame:
    """Per occupied cell: points up to the baseline year and all points (a NULL year counts as growth).

    Untagged points fall in one NULL-key group per level, dropped after the
    aggregation by a test on an aggregate: that costs one extra row per
    level, and unlike a filter on ``x`` Spark cannot push it below the
    aggregation, where it would re-evaluate the whole tag arithmetic.
    """
    return (
        tagged.groupBy(*keys)
        .agg(
            F.count_if(F.col("year_added") <= F.lit(baseline_year)).alias("count_baseline"),
            F.count(F.lit(1)).alias("count_current"),
            F.count("x").alias("__tagged"),
        )
        .filter(F.col("__tagged") > 0)
        .drop("__tagged")
    )


def growth_metrics(df: DataFrame) -> DataFrame:
    """Add ``difference = current - baseline`` and ``percent``, rounded half to even.

    ``percent`` is ``round(current / baseline * 100.0) - 100`` in double
    arithmetic in that order, or ``current * 100`` for an empty baseline.
    """
    b = F.col("count_baseline")
    c = F.col("count_current")
    ratio = c.cast("double") / b.cast("double") * F.lit(100.0)
    return df.withColumns(
        {
            "difference": c - b,
            "percent": F.when(b > 0, F.bround(ratio, 0).cast("long") - F.lit(100)).otherwise(c * F.lit(100)),
        }
    )


def noise_threshold(base: int = 1, growth: int = 4) -> Column:
    """``base * growth^level``: differences up to it may come from renamed addresses."""
    return (F.lit(base) * F.pow(F.lit(float(growth)), F.col("level").cast("double"))).cast("long")


def suppress_noise(df: DataFrame, base: int = 1, growth: int = 4) -> DataFrame:
    """Keep cells whose difference strictly exceeds the level's :func:`noise_threshold`."""
    return df.filter(F.col("difference") > noise_threshold(base, growth))


def period_counts(tagged: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Per occupied cell ``(x, y)``: points up to the baseline year and after it; a NULL year is in neither."""
    return (
        tagged.groupBy("x", "y")
        .agg(
            F.count_if(F.col("year_added") <= F.lit(baseline_year)).alias("count_baseline"),
            F.count_if(F.col("year_added") > F.lit(baseline_year)).alias("count_new"),
            F.count("x").alias("__tagged"),
        )
        .filter(F.col("__tagged") > 0)
        .drop("__tagged")
    )


def new_share(df: DataFrame) -> DataFrame:
    """Add ``percent``: new addresses as a rounded share of all dated ones; NULL when none is dated."""
    b = F.col("count_baseline")
    n = F.col("count_new")
    share = n.cast("double") / (b + n).cast("double") * F.lit(100.0)
    return df.withColumn("percent", F.when(b + n > 0, F.bround(share, 0).cast("long")))


def min_new_filter(df: DataFrame, more_than: int = 4) -> DataFrame:
    """Keep cells with more than ``more_than`` new addresses."""
    return df.filter(F.col("count_new") > F.lit(more_than))


def _geometry_columns(df: DataFrame, q, h) -> DataFrame:
    """Add ``ring`` and the bounding box from the six vertices, unprojected as one array.

    The plan holds a single copy of the inverse projection, applied per
    vertex, instead of six inlined copies, so the generated code stays small.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in VERTEX_OFFSETS])
    x, y = F.col("x"), F.col("y")

    def vertex(o: Column) -> Column:
        return F.struct((x + q * o["dx"]).cast("double").alias("px"), (y + h * o["dy"]).cast("double").alias("py"))

    staged = df.withColumn("__verts", unproject_all(F.transform(offsets, vertex)))
    v = F.col("__verts")
    lons = F.transform(v, lambda p: p["lon"])
    lats = F.transform(v, lambda p: p["lat"])
    out = staged.withColumns(
        {
            "ring": F.concat(v, F.slice(v, 1, 1)),
            "west": F.array_min(lons),
            "south": F.array_min(lats),
            "east": F.array_max(lons),
            "north": F.array_max(lats),
        }
    )
    return out.drop("__verts")


def cell_geometry(df: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Add each cell's lon/lat ``ring`` (seven points, closed) and its bounding box ``west..north``."""
    lv = F.col("level")
    return _geometry_columns(df, level_param(lv, levels, "q"), level_param(lv, levels, "h"))


def cell_geometry_at(df: DataFrame, width_km: float) -> DataFrame:
    """:func:`cell_geometry` for cells of one width, without a ``level`` column."""
    q, h = cell_size(width_km)
    return _geometry_columns(df, F.lit(q), F.lit(h))


PYRAMID_COLUMNS = (
    "level",
    "x",
    "y",
    "count_baseline",
    "count_current",
    "difference",
    "percent",
    "ring",
    "west",
    "south",
    "east",
    "north",
)


def tagged_points(points: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Joined points (``year_added``, ``latitude``, ``longitude``) tagged at every level."""
    slim = points.select("year_added", "latitude", "longitude")
    return tag_levels(project_points(slim).drop("latitude", "longitude"), levels)


def growth_cells(
    points: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Counts and metrics of every occupied cell at every level, before the noise filter."""
    return growth_metrics(cell_counts(tagged_points(points, levels), baseline_year))


def growth_pyramid(
    points: DataFrame,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    baseline_year: int = BASELINE_YEAR,
    base: int = 1,
    growth: int = 4,
) -> DataFrame:
    """The growth table at every resolution: kept cells with counts, metrics, ring and bounding box.

    ``points`` needs ``year_added``, ``latitude`` and ``longitude``.  Plan:
    project, fan out to the levels, tag, partial aggregate, one exchange on
    ``(level, x, y)``, final aggregate, metrics, threshold, a range exchange
    of the few kept cells for the stored layout, then polygons.
    """
    kept = suppress_noise(growth_cells(points, levels, baseline_year), base, growth)
    return cell_geometry(lay_out_cells(kept), levels).select(*PYRAMID_COLUMNS)


def lay_out_cells(cells: DataFrame) -> DataFrame:
    """Range-partition cells on ``(level, y, x)`` so each partition is a narrow north-south band of one level.

    Done before the polygons are added: the range partitioner samples its
    input in a separate job, so anything computed below it runs twice.  The
    anchor northing ``y`` orders cells the way latitude does, so the stored
    files keep tight ``south``/``north`` statistics for bounding-box scans.
    """
    return cells.repartitionByRange("level", "y", "x")


def share_table(
    points: DataFrame, width_km: float = 0.3, baseline_year: int = BASELINE_YEAR, more_than: int = 4
) -> DataFrame:
    """Cells of one width with more than ``more_than`` new addresses, the new share, and the ring."""
    q, h = cell_size(width_km)
    one = (HexLevel(0, float(width_km), "", q, h, 0),)
    slim = project_points(points.select("year_added", "latitude", "longitude"))
    tagged = tag_levels(slim, one)
    kept = min_new_filter(new_share(period_counts(tagged, baseline_year)), more_than)
    return cell_geometry_at(kept, width_km).select("x", "y", "count_baseline", "count_new", "percent", "ring")
