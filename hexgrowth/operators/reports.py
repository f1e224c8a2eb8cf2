"""Reports on growth: by year, by size of cell, by locality, net of retired addresses, and by map views."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel
from hexgrowth.operators.growth import BASELINE_YEAR, growth_metrics, noise_threshold, tagged_points
from hexgrowth.operators.shown import MapCells, boxes
from hexgrowth.operators.tagging import project_points, tag_levels
from hexgrowth.operators.viewport import CORNERS, SHAPE, answer_tiles

CELL = ("level", "x", "y")


def growth_by_year(
    points: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Per cell and year after the baseline: addresses ``added``, and ``added_to_date`` since the baseline.

    Years without additions have no row, and addresses without a year appear nowhere.
    """
    later = tagged_points(points.filter(F.col("year_added") > baseline_year), levels)
    added = later.groupBy(*CELL, F.col("year_added").alias("year")).agg(F.count("x").alias("added")).filter("added > 0")
    # a cell has one row per year, so its window stays small
    to_date = F.sum("added").over(Window.partitionBy(*CELL).orderBy("year"))
    return added.withColumn("added_to_date", to_date)


def tag_histogram(cells: DataFrame) -> DataFrame:
    """Per level and size class (1, 2-4, 5-16, ...): its cells, their addresses, and how many cells the noise filter keeps.

    ``cells`` are all occupied cells with ``count_current`` and ``difference``.
    """
    binary_digits = F.when(F.col("count_current") > 1, F.length(F.bin(F.col("count_current") - 1))).otherwise(0)
    at_most = F.pow(F.lit(4.0), F.ceil(binary_digits / 2)).cast("long")
    return (
        cells.groupBy("level", at_most.alias("at_most"))
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("count_current").alias("addresses"),
            F.count_if(F.col("difference") > noise_threshold()).alias("kept"),
        )
        .select("level", F.expr("at_most div 4 + 1").alias("at_least"), "at_most", "cells", "addresses", "kept")
    )


def locality_growth(detail: DataFrame, principals: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Growth of every locality, its most frequent name, and the day after the baseline that added most addresses.

    Names are compared without case, outer blanks and kind of apostrophe.  Addresses without a date count as
    growth.  Ties go to the first name and the earliest day.
    """
    name = F.upper(F.translate(F.trim("locality_name"), "’", "'"))
    pairs = detail.join(principals, detail["address_detail_pid"] == principals["gnaf_pid"]).select(
        "locality_pid",
        F.when(name != "", name).alias("name"),
        F.col("date_created").alias("day"),
        F.coalesce(F.year("date_created") <= baseline_year, F.lit(False)).alias("old"),
    )
    pid, by_name, by_day = F.col("locality_pid"), F.col("name"), F.col("day")
    sets = pairs.groupingSets([[pid], [pid, by_name], [pid, by_day]], pid, by_name, by_day).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("old").alias("n_old"),
        F.grouping("name").alias("no_name"),
        F.grouping("day").alias("no_day"),
    )
    whole = (F.col("no_name") == 1) & (F.col("no_day") == 1)
    named = (F.col("no_name") == 0) & by_name.isNotNull()
    later = (F.col("no_day") == 0) & (F.year("day") > baseline_year)
    out = sets.groupBy("locality_pid").agg(
        F.max(F.when(whole, F.col("n_old"))).alias("count_baseline"),
        F.max(F.when(whole, F.col("n"))).alias("count_current"),
        F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "name"))).alias("top"),
        F.min(F.when(later, F.struct((-F.col("n")).alias("n"), "day"))).alias("peak"),
    )
    return growth_metrics(out).select(
        "locality_pid",
        F.col("top.name").alias("locality_name"),
        "count_baseline",
        "count_current",
        "difference",
        "percent",
        F.col("peak.day").alias("peak_date"),
        F.coalesce(-F.col("peak.n"), F.lit(0)).cast("long").alias("peak_count"),
    )


def net_growth(
    points: DataFrame,
    retired: DataFrame,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Growth per cell with the addresses retired since the baseline counted in it, so that a renamed address adds nothing.

    ``points`` are current addresses with ``year_added``; ``retired`` has ``date_created`` and ``date_retired``.
    A retired address without either date counts nowhere.
    """
    place = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    since = retired.filter((F.year("date_created") <= baseline_year) & (F.year("date_retired") > baseline_year))
    old = F.coalesce(F.col("year_added") <= baseline_year, F.lit(False))
    both = points.select(*place, old.alias("old"), F.lit(True).alias("current")).unionAll(
        since.select(*place, F.lit(True), F.lit(False))
    )
    tagged = tag_levels(project_points(both).drop("latitude", "longitude"), levels)
    counts = tagged.groupBy(*CELL).agg(
        F.count_if("old").alias("count_baseline"), F.count_if("current").alias("count_current"), F.count("x").alias("tagged")
    )
    return growth_metrics(counts.filter("tagged > 0").drop("tagged"))


VIEWS = "level int, x long, y long, requests long, sessions long"


def cell_views(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """How many requests and sessions showed each growth cell, 0 for a cell never shown.

    ``requests`` holds ``viewport_id, session_id, level`` and the corners of every answered request.  They are counted
    beside the cells, session by session, so no pair of a request and a cell ever leaves its task.
    """

    def count(around: MapCells, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown_by, sessions, latest = np.zeros((3, around.rows.num_rows), "i8")
        session, turn = None, 0
        for rows in batches:
            for asked_by, box in zip(rows.column("session_id").to_pylist(), boxes(rows)):
                shown = around.shown(*box)
                shown_by[shown] += 1
                if asked_by is not None:
                    turn += asked_by != session
                    session = asked_by
                    sessions[shown] += latest[shown] != turn
                    latest[shown] = turn
        keys = [around.rows.column(c).combine_chunks() for c in CELL]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(shown_by), pa.array(sessions)], [c.split()[0] for c in VIEWS.split(", ")])

    asked = requests.select("viewport_id", "session_id", "level", *CORNERS)
    views = answer_tiles(cells.select(*SHAPE), asked, "session_id", count, VIEWS)
    views = views.groupBy(*CELL).agg(F.sum("requests").alias("requests"), F.sum("sessions").alias("sessions"))
    return cells.select(*CELL).join(views, list(CELL), "left").fillna(0, ["requests", "sessions"])
