"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They compose the readers, operators and writers of this package into the
reports and tables a growth-mapping team runs: tagging, the multi-resolution
growth table, viewport answers, exports, checks and spot lookups.  Jobs that
store a table write it under the shared work folder (``spark.checkpoint.dir``)
and return the stored copy, which also cuts the lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexgrowth.functions.albers import project, unproject, valid_point
from hexgrowth.functions.cells import ring_metres
from hexgrowth.functions.hexgrid import (
    DEFAULT_LEVELS,
    HexLevel,
    hex_levels,
    level_param,
    levels_array,
    levels_frame,
    with_hex_anchors,
)
from hexgrowth.functions.sql import register_sql_functions
from hexgrowth.operators import audit, growth, release, reports, tagging
from hexgrowth.plans.inputs import answerable_requests, build_pyramid, dated_points, geocodes, growth_table, joined_addresses
from hexgrowth.sources.sinks import new_output_path, read_pyramid, write_geojson, write_pyramid, write_table, write_tags
from hexgrowth.sources.tables import check_schema, read_geocodes, read_places, read_table, table_path
from hexgrowth.sources.versions import publish, replace_table, table_folder

LEVELS = DEFAULT_LEVELS
LOCALITY = "SOUTH BELINDRIDGE"
LOCALITY_WIDTH_KM = 0.15


# ---------------------------------------------------------------- sources


def read_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded addresses with only the tagging columns, coordinates as doubles."""
    return read_geocodes(spark, tables_dir)


def key_bounds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest ``gid`` and the row count, for planning range scans."""
    return audit.key_bounds(read_table(spark, tables_dir, "address_principals", ["gid"]))


def read_key_ranges_query(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """Every geocode row with the disjoint ``gid`` range (of ``n``) that holds it."""
    df = read_table(spark, tables_dir, "address_principals", ["gid"])
    return audit.assign_key_ranges(df, "gid", n).select("gid", "range_id", "lower_bound", "upper_bound")


def read_places_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named map bookmarks with longitude and latitude split out."""
    return read_places(spark, table_path(tables_dir, "places"))


# ---------------------------------------------------------------- tagging


def project_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albers metres of every geocode."""
    return tagging.project_points(geocodes(spark, tables_dir)).select("gid", "px", "py")


def unproject_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse projection of every projected geocode in the latitude band -60..0."""
    g = geocodes(spark, tables_dir)
    g = g.filter(valid_point(F.col("longitude"), F.col("latitude")) & F.col("latitude").between(-60.0, 0.0))
    return tagging.unproject_points(tagging.project_points(g)).select("gid", "lon", "lat")


def tag_points_query(spark: SparkSession, tables_dir: str, width_km: float = 0.3) -> DataFrame:
    """The 0.3 km hexagon of every geocode."""
    pts = tagging.project_points(geocodes(spark, tables_dir))
    return tagging.tag_points(pts, width_km).select("gid", "x", "y", "hex_pid")


def tag_levels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every geocode tagged at every level, one row per geocode and level."""
    pts = tagging.project_points(geocodes(spark, tables_dir))
    return tagging.tag_levels(pts, LEVELS).select("gid", "level", "x", "y")


def _occupied_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = tagging.project_points(geocodes(spark, tables_dir).select("latitude", "longitude"))
    tagged = tagging.tag_levels(pts, LEVELS)
    cells = tagged.groupBy("level", "x", "y").agg(F.count("x").alias("__tagged"))
    return cells.filter(F.col("__tagged") > 0).select("level", "x", "y")


def encode_cell_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text id of every occupied cell."""
    return tagging.encode_cell_ids(_occupied_cells(spark, tables_dir))


def cell_rings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed metre ring of every occupied cell."""
    cells = _occupied_cells(spark, tables_dir)
    lv = F.col("level")
    ring = ring_metres(F.col("x"), F.col("y"), level_param(lv, LEVELS, "q"), level_param(lv, LEVELS, "h"))
    return cells.withColumn("ring", ring)


def cell_geometry_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lon/lat polygon and bounding box of every occupied cell."""
    return growth.cell_geometry(_occupied_cells(spark, tables_dir), LEVELS).select(
        "level", "x", "y", "ring", "west", "south", "east", "north"
    )


def containment_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each geocode's 0.3 km hexagon found by the 18-candidate search."""
    pts = tagging.project_points(geocodes(spark, tables_dir))
    return tagging.containment_join(pts, 0.3).select("gid", "x", "y")


def tag_agreement_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: geocodes tagged by the closed form, found by the search, and disagreements.

    Every (geocode, level) row carries its closed-form anchor into the
    18-candidate fan-out, and one aggregation per level compares them, with
    no shuffle of points.  The open hexagons are disjoint, so a point has at
    most one hit; a row disagrees when exactly one side has a cell or the
    two cells differ: ``tagged - agree + searched - agree - hit_elsewhere``.
    """
    pts = tagging.project_points(geocodes(spark, tables_dir).select("latitude", "longitude"))
    fanned = pts.select("px", "py", F.inline(levels_array(LEVELS)))
    fanned = with_hex_anchors(fanned, "px", "py", {"closed": (F.col("q"), F.col("h"))})
    cands = tagging.search_candidates(fanned, "px", "py", F.col("q"), F.col("h"))
    same = (F.col("closed.x") == F.col("cx")) & (F.col("closed.y") == F.col("cy"))
    stats = cands.groupBy("level").agg(
        F.count_if(F.col("closed").isNotNull() & (F.col("candidate") == 0)).alias("tagged"),
        F.count_if(F.col("inside")).alias("searched"),
        F.count_if(F.col("inside") & same).alias("agree"),
        F.count_if(F.col("inside") & F.col("closed").isNotNull() & ~same).alias("elsewhere"),
    )
    stats = stats.select(
        "level",
        "tagged",
        "searched",
        (F.col("tagged") + F.col("searched") - F.col("agree") * 2 - F.col("elsewhere")).alias("disagreements"),
    )
    return audit.per_level(spark, stats, LEVELS).select("level", "tagged", "searched", "disagreements")


def cell_centre_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: occupied cells and those whose centre, unprojected and tagged again, lands elsewhere."""
    cells = _occupied_cells(spark, tables_dir)
    lv = F.col("level")
    q, h = level_param(lv, LEVELS, "q"), level_param(lv, LEVELS, "h")
    centre = cells.withColumns({"cx": (F.col("x") + q * 2).cast("double"), "cy": F.col("y").cast("double")})
    lon, lat = unproject(F.col("cx"), F.col("cy"))
    back = centre.withColumns({"lon": lon, "lat": lat})
    px, py = project(F.col("lon"), F.col("lat"))
    back = back.withColumns({"px": px, "py": py})
    back = with_hex_anchors(back, "px", "py", {"again": (q, h)})
    same = F.col("again.x").eqNullSafe(F.col("x")) & F.col("again.y").eqNullSafe(F.col("y"))
    stats = back.groupBy("level").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(~same).alias("mismatches")
    )
    return audit.per_level(spark, stats, LEVELS).select("level", "cells", "mismatches")


def cell_id_round_trip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: cell ids, how many decode, how many cannot, and decoded ids off their anchor."""
    ids = tagging.encode_cell_ids(_occupied_cells(spark, tables_dir))
    dec = tagging.decode_cell_ids(ids.withColumnsRenamed({"x": "ax", "y": "ay"}))
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = dec.groupBy("level").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(ok).alias("decoded"),
        F.count_if(~ok).alias("undecodable"),
        F.count_if(ok & ((F.col("x") != F.col("ax")) | (F.col("y") != F.col("ay")))).alias("mismatched"),
    )
    return audit.per_level(spark, stats, LEVELS).select("level", "ids", "decoded", "undecodable", "mismatched")


# ---------------------------------------------------------------- joins and growth


def join_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address records paired with their geocodes."""
    return joined_addresses(spark, tables_dir)


def add_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth year of each joined address."""
    return dated_points(spark, tables_dir).select("gid", "gnaf_pid", "date_created", "year_added")


def _tag_table(spark: SparkSession, tables_dir: str, levels: tuple[HexLevel, ...] = LEVELS) -> DataFrame:
    pts = tagging.project_points(dated_points(spark, tables_dir))
    wide = tagging.tag_wide(pts, levels)
    return wide.select(
        "gnaf_pid", "alias_principal", "year_added", "latitude", "longitude", *[lv.column for lv in levels]
    )


def tag_addresses_query(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the wide tag table (every joined address with its id at every level), replacing that in ``table_dir``."""
    for name in ("address_detail", "address_principals"):
        check_schema(spark, tables_dir, name)
    return replace_table(_tag_table(spark, tables_dir), table_dir or table_folder(spark, "address_hexes"))


def decode_cell_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors decoded from every distinct (level, id) of the tag table."""
    wide = _tag_table(spark, tables_dir)
    ids = wide.select(
        F.inline(
            F.array(*[F.struct(F.lit(lv.level).alias("level"), F.col(lv.column).alias("hex_pid")) for lv in LEVELS])
        )
    )
    ids = ids.distinct().filter(F.col("hex_pid").isNotNull())
    return tagging.decode_cell_ids(ids)


def _tagged_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = tagging.project_points(dated_points(spark, tables_dir).select("year_added", "latitude", "longitude"))
    return tagging.tag_levels(pts, LEVELS)


def cell_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline and current address counts of every occupied cell at every level."""
    return growth.cell_counts(_tagged_joined(spark, tables_dir))


def growth_metrics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difference and percent of every occupied cell, before the noise filter."""
    return growth.growth_cells(dated_points(spark, tables_dir), LEVELS)


def suppress_noise_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells kept by a flat threshold (difference of at least 2 at every level)."""
    return growth.suppress_noise(growth.growth_cells(dated_points(spark, tables_dir), LEVELS), base=1, growth=1)


def growth_pyramid_query(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The multi-resolution growth table; stored, replacing that in ``table_dir``."""
    table_dir = table_dir or table_folder(spark, "growth_pyramid")
    return read_pyramid(spark, publish(spark, table_dir, lambda path: build_pyramid(spark, tables_dir, path)))


def count_untagged_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: joined addresses without a cell, invalid or on an edge."""
    return audit.count_untagged(spark, _tagged_joined(spark, tables_dir), LEVELS)


def count_conservation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: joined rows against counted plus untagged points."""
    cells = _tagged_joined(spark, tables_dir).groupBy("level", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    stats = cells.groupBy("level").agg(
        F.sum(F.when(F.col("x").isNotNull(), F.col("n"))).alias("counted"),
        F.sum(F.when(F.col("x").isNull(), F.col("n"))).alias("untagged"),
    )
    joined = joined_addresses(spark, tables_dir).agg(F.count(F.lit(1)).alias("joined"))  # one row
    return audit.per_level(spark, stats, LEVELS).crossJoin(joined).select(
        "level", "joined", "counted", "untagged", (F.col("joined") == F.col("counted") + F.col("untagged")).alias("balanced")
    ).orderBy("level")


def level_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: occupied and kept cells, kept totals, and tagged points."""
    cells = growth.growth_cells(dated_points(spark, tables_dir), LEVELS)
    kept = F.col("difference") > growth.noise_threshold()
    stats = cells.groupBy("level").agg(
        F.count(F.lit(1)).alias("occupied"),
        F.count_if(kept).alias("kept"),
        F.sum(F.when(kept, F.col("difference"))).alias("kept_difference"),
        F.count_if(kept & (F.col("count_baseline") == 0)).alias("kept_zero_baseline"),
        F.count_if(kept & (F.col("x") < 0)).alias("kept_negative_x"),
        F.sum("count_current").alias("points"),
    )
    return audit.per_level(spark, stats, LEVELS)


def period_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline and post-baseline counts of every occupied 0.3 km cell."""
    pts = tagging.project_points(dated_points(spark, tables_dir).select("year_added", "latitude", "longitude"))
    return growth.period_counts(tagging.tag_levels(pts, LEVELS[:1]))


def new_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-address share of every occupied 0.3 km cell, before the filter."""
    return growth.new_share(period_counts_query(spark, tables_dir))


def share_table_query(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The 0.3 km share table; stored, replacing that in ``table_dir``."""
    return replace_table(growth.share_table(dated_points(spark, tables_dir)), table_dir or table_folder(spark, "share_table"))


def preview_cells_query(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """First ``n`` cells of the share table in key order."""
    share = share_table_query(spark, tables_dir)
    return share.orderBy("x", "y").limit(n).select("x", "y", "count_baseline", "count_new", "percent")


# ---------------------------------------------------------------- growth reports


def growth_by_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell at every level, the addresses added in each year after the baseline."""
    return reports.growth_by_year(dated_points(spark, tables_dir), LEVELS)


def tag_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, how many cells hold how many addresses, and how many of them the noise filter keeps."""
    return reports.tag_histogram(growth.growth_cells(dated_points(spark, tables_dir), LEVELS))


def locality_growth_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of every locality, with the day that added most addresses, which gives away renamed ones."""
    detail = read_table(spark, tables_dir, "address_detail", ["address_detail_pid", "locality_pid", "date_created"])
    return reports.locality_growth(detail, read_table(spark, tables_dir, "address_principals", ["gnaf_pid", "locality_name"]))


def net_growth_query(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Growth of every cell with retired addresses in its baseline; stored, replacing that in ``table_dir``."""
    cells = reports.net_growth(dated_points(spark, tables_dir), read_table(spark, tables_dir, "retired_addresses"), LEVELS)
    return replace_table(cells, table_dir or table_folder(spark, "net_growth"))


def cell_views_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """How often the map showed each growth cell; ``cells`` is a stored growth table, built if not given."""
    cells = growth_table(spark, tables_dir, cells)
    return reports.cell_views(cells, answerable_requests(spark, tables_dir, LEVELS))


# ---------------------------------------------------------------- SQL functions


def sql_get_hex_pid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``get_hex_pid`` at 0.3 and 0.15 km for every geocode, through Spark SQL."""
    register_sql_functions(spark)
    g = read_table(spark, tables_dir, "address_principals", ["gid", "latitude", "longitude"])
    return g.selectExpr(
        "gid",
        "get_hex_pid(0.3, longitude, latitude) AS hex_pid_0_3",
        "get_hex_pid(0.15, longitude, latitude) AS hex_pid_0_15",
    )


def sql_get_hex_by_coords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``get_hex_by_coords(0.3, x, y)`` for every share-table cell, through Spark SQL."""
    register_sql_functions(spark)
    return share_table_query(spark, tables_dir).selectExpr("x", "y", "get_hex_by_coords(0.3, x, y) AS ring")


# ---------------------------------------------------------------- spot checks and lookups


def tag_locality_query(
    spark: SparkSession,
    tables_dir: str,
    locality: str = LOCALITY,
    width_km: float = LOCALITY_WIDTH_KM,
    table_dir: str | None = None,
) -> DataFrame:
    """One locality's geocodes tagged at ``width_km``, replacing those in ``table_dir``, and how many got no cell."""
    g = geocodes(spark, tables_dir, ("gnaf_pid", "alias_principal", "address", "locality_name"))
    sel = g.filter(F.col("locality_name") == F.lit(locality))
    tagged = tagging.tag_points(tagging.project_points(sel), width_km)
    rows = tagged.select("gid", "gnaf_pid", "alias_principal", "address", "hex_pid", "latitude", "longitude")
    stored = replace_table(rows, table_dir or table_folder(spark, "locality_tags"))
    untagged = stored.filter(F.col("hex_pid").isNull()).count()
    return stored.withColumn("untagged", F.lit(untagged).cast("long"))


def first_addresses_query(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` locality spot-check rows by address text (code-point order, NULL last), then gid."""
    rows = tag_locality_query(spark, tables_dir).drop("untagged")
    top = rows.orderBy(F.col("address").asc_nulls_last(), F.col("gid").asc()).limit(n)
    order = Window.orderBy(F.col("address").asc_nulls_last(), F.col("gid").asc())
    return top.withColumn("position", F.row_number().over(order)).select(
        "position", "gid", "gnaf_pid", "address", "hex_pid", "latitude", "longitude"
    )


def lookup_address_query(spark: SparkSession, tables_dir: str, gnaf_pid: str | None = None) -> DataFrame:
    """Geocodes with one exact id and their 0.3 km cell; by default the id of the smallest gid."""
    g = geocodes(spark, tables_dir, ("gnaf_pid", "alias_principal", "address"))
    if gnaf_pid is None:
        first = g.orderBy("gid").select("gnaf_pid").first()
        gnaf_pid = first["gnaf_pid"] if first else None
    hit = g.filter(F.col("gnaf_pid") == F.lit(gnaf_pid))
    tagged = tagging.tag_points(tagging.project_points(hit), 0.3)
    return tagged.select("gid", "gnaf_pid", "alias_principal", "address", "hex_pid", "latitude", "longitude")


def lookup_street_address_query(
    spark: SparkSession, tables_dir: str, address: str | None = None, locality_name: str | None = None
) -> DataFrame:
    """Geocodes with exactly this street address and locality, and their 0.3 km cell; by default those of the smallest gid."""
    g = geocodes(spark, tables_dir, ("gnaf_pid", "alias_principal", "address", "locality_name"))
    if address is None:
        first = g.filter(F.col("locality_name").isNotNull()).orderBy("gid").select("address", "locality_name").first()
        address, locality_name = first or (None, None)
    hit = g.filter((F.col("address") == F.lit(address)) & (F.col("locality_name") == F.lit(locality_name)))
    return tagging.tag_points(tagging.project_points(hit), 0.3).select(
        "gid", "gnaf_pid", "alias_principal", "address", "locality_name", "hex_pid", "latitude", "longitude"
    )


def lookup_cell_query(
    spark: SparkSession, tables_dir: str, level: int = 0, x: int | None = None, y: int | None = None, cells: DataFrame | None = None
) -> DataFrame:
    """One growth cell by key; by default the level-0 cell with the largest difference."""
    pyr = growth_table(spark, tables_dir, cells)
    if x is None or y is None:
        best = (
            pyr.filter(F.col("level") == level)
            .orderBy(F.col("difference").desc(), F.col("x").asc(), F.col("y").asc())
            .select("x", "y")
            .first()
        )
        x, y = (best["x"], best["y"]) if best else (None, None)
    key = (F.col("level") == level) & (F.col("x") == F.lit(x)) & (F.col("y") == F.lit(y))
    return pyr.filter(key).select(
        "level", "x", "y", "count_baseline", "count_current", "difference", "percent"
    )


def validate_address_inputs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts on the two address tables, after checking their schemas."""
    for name in ("address_detail", "address_principals"):
        check_schema(spark, tables_dir, name)
    detail = read_table(spark, tables_dir, "address_detail")
    principals = read_table(spark, tables_dir, "address_principals", ["gnaf_pid", "latitude", "longitude"])
    return audit.validate_address_inputs(detail, principals)


def audit_cells_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Key rules of the stored growth table, per level."""
    return audit.audit_cells(spark, growth_table(spark, tables_dir, cells), LEVELS)


# ---------------------------------------------------------------- cell classes and exports


def _cells_without_geometry(pyr: DataFrame) -> DataFrame:
    return pyr.select("level", "x", "y", "count_baseline", "count_current", "difference", "percent")


# ---------------------------------------------------------------- viewports


# ---------------------------------------------------------------- named places


def place_anchors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected point and containing cell of every named place at every level."""
    places = read_places(spark, table_path(tables_dir, "places"))
    pts = tagging.project_points(places, lon="lon", lat="lat")
    return tagging.tag_levels(pts, LEVELS).select("id", "level", "px", "py", "x", "y")


def place_growth_query(spark: SparkSession, tables_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Growth of the cell holding each named place, at every level."""
    places = read_places(spark, table_path(tables_dir, "places")).select("id", "name")
    anchors = place_anchors_query(spark, tables_dir).join(places, "id")
    pyr = _cells_without_geometry(growth_table(spark, tables_dir, cells))
    keys = ["level", "x", "y"]
    # The places side is a fixed handful of rows: find their kept cells with a broadcast join.
    hits = pyr.join(F.broadcast(anchors.select(*keys).filter(F.col("x").isNotNull()).distinct()), keys)
    out = anchors.join(hits, keys, "left")
    return out.select(
        "id",
        "name",
        "level",
        "x",
        "y",
        F.col("count_current").isNotNull().alias("kept"),
        "count_baseline",
        "count_current",
        "difference",
        "percent",
    )



# ---------------------------------------------------------------- the batch run


def hex_tag_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_km: float = 0.3,
    multiplier: float = 2.0,
    max_km: float = 200.0,
    baseline_year: int = growth.BASELINE_YEAR,
) -> DataFrame:
    """Tag every address, then build the growth table of every resolution; report rows per table.

    The grid options are checked before anything is written.  The tag table
    ``address_hexes`` is written first and completely; the growth tables are
    then computed from the stored tags (no second join) and written as one
    table partitioned by level, each ``level=L`` partition being the table
    ``address_counts_<label>``.  Any failure stops the run with an error.
    """
    levels = hex_levels(min_km, multiplier, max_km)
    out = out_dir or new_output_path(spark, "hex_tag_run")
    tags_path = f"{out}/address_hexes"
    write_tags(_tag_table(spark, tables_dir, levels), tags_path)
    tags = spark.read.parquet(tags_path)
    counts_path = f"{out}/address_counts"
    write_pyramid(growth.growth_pyramid(tags, levels, baseline_year), counts_path)
    per = read_pyramid(spark, counts_path).groupBy("level").agg(F.count(F.lit(1)).alias("rows"))
    lv = levels_frame(spark, levels).select("level", "label")
    tables = lv.join(F.broadcast(per), "level", "left").select(
        F.concat(F.lit("address_counts_"), F.col("label")).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    tag_rows = tags.count()
    first = spark.createDataFrame([("address_hexes", tag_rows)], "table_name string, rows bigint")
    return first.unionByName(tables)


def hex_tag_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch run with default grid options."""
    return hex_tag_run(spark, tables_dir)


# ---------------------------------------------------------------- release merges


def build_release_state(spark: SparkSession, points: DataFrame, state_dir: str) -> None:
    """Store a release's wide tag table and its counts of every occupied cell under ``state_dir``.

    ``points`` are joined addresses with ``year_added`` (see
    :func:`hexgrowth.plans.inputs.dated_points`).  This is the first load
    that :func:`release_upsert` later merges new releases into.
    """
    tags = tagging.tag_wide(tagging.project_points(points), LEVELS).select(
        "gnaf_pid", "alias_principal", "year_added", "latitude", "longitude", *[lv.column for lv in LEVELS]
    )
    write_tags(tags, f"{state_dir}/address_hexes")
    counts = growth.cell_counts(growth.tagged_points(points, LEVELS))
    write_table(counts, f"{state_dir}/cell_counts", partition_by=("level",))


def release_upsert(spark: SparkSession, tables_dir: str, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the release in ``tables_dir`` into the state stored by :func:`build_release_state`."""
    return merge_release(spark, dated_points(spark, tables_dir), state_dir, out_dir)


def merge_release(spark: SparkSession, new_points: DataFrame, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge a release's joined, dated addresses into the state stored by :func:`build_release_state`.

    Writes a new state (tags and counts) and growth table under ``out_dir``
    and returns the stored growth table, which equals a full rebuild.
    The stored state is only read, so a failed merge leaves it intact and
    can simply be run again.
    """
    out = out_dir or new_output_path(spark, "release")
    old_tags = spark.read.parquet(f"{state_dir}/address_hexes")
    old_counts = read_pyramid(spark, f"{state_dir}/cell_counts")
    changes = release.release_changes(old_tags, new_points)
    path = f"{out}/changes"
    write_table(changes, path)
    changes = spark.read.parquet(path)

    # New tag table: stored rows minus the removed ones, plus the added ones, each with its multiplicity.
    # Only changed rows are tagged; stored rows keep their ids, since an id depends only on its point.
    tag_cols = [*release.ROW_KEY, *[lv.column for lv in LEVELS]]

    def tagged_copies(rows: DataFrame) -> DataFrame:
        copies = rows.select(*release.ROW_KEY, F.explode(F.sequence(F.lit(1), F.abs(F.col("change")))))
        return tagging.tag_wide(tagging.project_points(copies), LEVELS).select(*tag_cols)

    removed = changes.filter(F.col("change") < 0)
    kept_rows = old_tags.select(*tag_cols)
    if not removed.isEmpty():
        kept_rows = kept_rows.exceptAll(tagged_copies(removed))
    write_tags(kept_rows.unionByName(tagged_copies(changes.filter(F.col("change") > 0))), f"{out}/address_hexes")

    counts = release.merge_counts(old_counts, release.count_changes(changes, LEVELS))
    write_table(counts, f"{out}/cell_counts", partition_by=("level",))
    stored_counts = read_pyramid(spark, f"{out}/cell_counts")
    write_pyramid(release.pyramid_from_counts(stored_counts, LEVELS), f"{out}/address_counts")
    return read_pyramid(spark, f"{out}/address_counts").select(*growth.PYRAMID_COLUMNS)
