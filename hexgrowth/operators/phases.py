"""Phases of building in each growth cell: the months in which its rate changed."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel
from hexgrowth.operators.tagging import project_points, tag_levels

#: Totals that differ by less count as equal.
EQUAL = 1e-6

#: Cells whose series are split at once.
CELLS = 2048


def split_series(counts: np.ndarray) -> np.ndarray:
    """For each row of monthly ``counts`` and each month, the month after the end of the best phase that starts there.

    A phase of n months with s points costs s * ln(n / s), the least number of nats that tell when they came, and
    each further phase costs ln(months).  Going back from the last month, the best split of the rest is known at
    every start.  Of equal totals that with fewer phases wins, then that with the shorter phase.
    """
    rows, months = counts.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, axis=1)], axis=1)
    total, phases = np.zeros((rows, months + 1)), np.zeros((rows, months + 1), int)
    ends = np.full((rows, months), months)
    for start in reversed(range(months)):
        points = sums[:, start + 1 :] - sums[:, start, None]
        length = np.arange(1, months - start + 1)
        costs = points * np.log(length / np.where(points > 0, points, length))
        costs += total[:, start + 1 :] + np.where(length < months - start, np.log(months), 0)
        fewest = np.where(costs <= costs.min(axis=1, keepdims=True) + EQUAL, phases[:, start + 1 :], months + 1)
        best = fewest.argmin(axis=1)  # the first of equals is the shortest
        every = np.arange(rows)
        total[:, start], phases[:, start] = costs[every, best], fewest[every, best] + 1
        ends[:, start] = start + 1 + best
    return ends


PHASES = "level int, x long, y long, from_month date, to_month date, added long"


def growth_phases(
    points: DataFrame,
    cells: DataFrame,
    first: datetime.date,
    last: datetime.date,
    levels: tuple[HexLevel, ...] = DEFAULT_LEVELS,
) -> DataFrame:
    """The phases of each of ``cells`` from the month of ``first`` to that of ``last``, with the addresses ``added`` in each.

    ``points`` have ``date_created, latitude, longitude``.  They are counted by cell and month before the shuffle,
    so a cell's series is at most one row per month.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    month = (F.year("date_created") - first.year) * 12 + F.month("date_created") - first.month
    dated = points.select(month.alias("month"), "latitude", "longitude").where(F.col("month").between(0, months - 1))
    tagged = tag_levels(project_points(dated).drop("latitude", "longitude"), levels)
    keys = ["level", "x", "y"]
    counts = tagged.groupBy(*keys, "month").agg(F.count("*").alias("n"))
    series = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("months"))
    every = F.sequence(F.lit(0), F.lit(months - 1))
    filled = F.transform(every, lambda m: F.coalesce(F.try_element_at("months", m), F.lit(0)))
    starts = np.array([np.datetime64(first, "M") + i for i in range(months)])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CELLS):
                part = batch.slice(at, CELLS)
                counts = part.column(3).flatten().to_numpy().reshape(-1, months)
                ends = split_series(counts)
                row, begin = np.arange(len(counts)), np.zeros(len(counts), int)
                while len(row):
                    end = ends[row, begin]
                    added = [int(counts[r, b:e].sum()) for r, b, e in zip(row, begin, end)]
                    cells = [part.column(i).take(pa.array(row)) for i in range(3)]
                    dates = [pa.array(starts[i].astype("datetime64[D]")) for i in (begin, end - 1)]
                    yield pa.RecordBatch.from_arrays([*cells, *dates, pa.array(added, pa.int64())], [c.split()[0] for c in PHASES.split(", ")])
                    row, begin = row[end < months], end[end < months]

    wanted = cells.select(*keys).join(series, keys, "left").select(*keys, filled.alias("counts"))
    return wanted.mapInArrow(split, PHASES)
