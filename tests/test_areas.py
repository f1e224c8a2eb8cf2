"""Growth areas, tiles, nearest cells, phases and renames against plain searches on small made-up grids and tables."""

from __future__ import annotations

import datetime
import itertools
import json
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexgrowth.functions.albers import AUSTRALIAN_ALBERS
from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, ORIGIN_X, ORIGIN_Y
from hexgrowth.operators import growth, nearest, phases, regions, renames, tiles
from hexgrowth.plans import areas, queries

CELLS = "level int, x long, y long, count_baseline long, count_current long, difference long, percent long"


def anchor(level: int, column: int, row: int) -> tuple[int, int]:
    q, h = DEFAULT_LEVELS[level].q, DEFAULT_LEVELS[level].h
    return ORIGIN_X + 3 * q * column, ORIGIN_Y + column % 2 * h + 2 * h * row


def beside(level: int, x: int, y: int) -> list[tuple[int, int]]:
    q, h = DEFAULT_LEVELS[level].q, DEFAULT_LEVELS[level].h
    return [(x + a * q, y + b * h) for a, b in ((0, 2), (0, -2), (3, 1), (3, -1), (-3, 1), (-3, -1))]


@pytest.fixture(scope="module")
def grid():
    """Half-filled grids at two levels, a ring around a lone cell, and a winding chain of 150 cells."""
    rng = random.Random(5)
    places = {(level, c, r) for level in (0, 3) for c in range(1000, 1016) for r in range(700, 716) if rng.random() < 0.55}
    island = (1, 1100, 800)
    q = {(1, *p) for p in beside(1, *anchor(*island))}
    ring = {p for p in itertools.product([1], range(1096, 1105), range(796, 805)) if any(b in {a[1:] for a in q} for b in beside(1, *anchor(*p)))}
    ring = {p for p in ring if (1, *anchor(*p)) not in q and p != island}
    chain = {(2, 1000 + i // 6 * 2 + (i % 6 == 5), 500 + (i % 5 if i // 6 % 2 else 4 - i % 5)) for i in range(150)}
    rows = []
    for level, c, r in sorted(places | ring | {island} | chain):
        rows.append((level, *anchor(level, c, r), n := rng.randrange(5), n + (more := rng.randrange(1, 50)), more, 0))
    return rows


def plain_regions(rows) -> dict:
    left, found = {r[:3] for r in rows}, {}
    while left:
        open_cells, region = [left.pop()], set()
        while open_cells:
            cell = open_cells.pop()
            region.add(cell)
            near = {(cell[0], *p) for p in beside(*cell)} & left
            left -= near
            open_cells += near
        found |= {c: min(region) for c in region}
    return found


@pytest.fixture(scope="module")
def labelled(spark, grid):
    found = regions.cell_regions(spark.createDataFrame(grid, CELLS))
    return spark.createDataFrame(found.collect(), found.schema)


def test_regions_equal_a_plain_search(grid, labelled):
    found = {(r.level, r.x, r.y): (r.level, r.region_x, r.region_y) for r in labelled.collect()}
    assert found == plain_regions(grid)
    sums = regions.region_growth(labelled).agg(F.sum("cells"), F.sum("difference")).first()
    assert tuple(sums) == (len(grid), sum(r[5] for r in grid))


def test_outlines(grid, labelled):
    outlines = {(r.level, r.region_x, r.region_y): r.rings for r in regions.region_outlines(labelled).collect()}
    sizes = {(r.level, r.region_x, r.region_y): r.cells for r in regions.region_growth(labelled).collect()}
    assert outlines.keys() == sizes.keys()
    alone = {(r.level, r.x, r.y): r.ring for r in growth.cell_geometry(labelled).collect()}
    for key, rings in outlines.items():
        level = DEFAULT_LEVELS[key[0]]
        metres = [[tuple(round(c) for c in AUSTRALIAN_ALBERS.forward(p.lon, p.lat)) for p in ring] for ring in rings]
        areas_ = [sum(bx * ay - ax * by for (ax, ay), (bx, by) in zip(ring, ring[1:])) / 2 for ring in metres]
        assert areas_[0] > 0 and all(a < 0 for a in areas_[1:])  # clockwise, then anticlockwise
        assert sum(areas_) == sizes[key] * 6 * level.q * level.h
        assert all(ring[0] == ring[-1] == min(ring) for ring in metres)
        assert [ring[0] for ring in metres] == sorted(ring[0] for ring in metres)
        if sizes[key] == 1:
            assert [c for p in rings[0] for c in p] == pytest.approx([c for p in alone[key] for c in p])
    assert any(len(r) > 2 for r in outlines.values())


def test_region_jobs_add_up_and_store_geojson(spark, odd_tables):
    cells = queries.growth_pyramid_query(spark, odd_tables)
    outlines = areas.region_outlines_query(spark, odd_tables, cells)
    sums = {r.level: tuple(r)[1:] for r in outlines.groupBy("level").agg(F.sum("cells"), F.sum("difference")).collect()}
    assert sums == {r.level: tuple(r)[1:] for r in cells.groupBy("level").agg(F.count("*"), F.sum("difference")).collect()}
    feature = json.loads(outlines.select(regions.outline_geojson(3)).first()[0])
    assert feature["geometry"]["type"] == "Polygon" and feature["properties"]["cells"] >= 1
    assert all(round(c, 3) == c for p in feature["geometry"]["coordinates"][0] for c in p)


def test_hotspots_equal_a_direct_calculation(spark, grid):
    rows = grid + [(9, *anchor(9, 30, 20), 0, 0, 0, 0)]  # a level without any growth has no scores
    found = {(r.level, r.x, r.y): r for r in regions.growth_hotspots(spark.createDataFrame(rows, CELLS)).collect()}
    assert len(found) == len(rows)
    values = {r[:3]: r[5] for r in rows}
    for level in {r[0] for r in rows}:
        own = {c for c in values if c[0] == level}
        area = own | {(level, *p) for c in own for p in beside(*c)}
        n, m = len(area), statistics.fmean(values.get(c, 0) for c in area)
        s = statistics.pstdev(values.get(c, 0) for c in area)
        for c in own:
            nearby = values[c] + sum(values.get((level, *p), 0) for p in beside(*c))
            assert (found[c].difference, found[c].nearby) == (values[c], nearby)
            expected = None if s == 0 or n == 7 else (nearby - 7 * m) / (s * math.sqrt(7 * (n - 7) / (n - 1)))
            assert found[c].score == (None if expected is None else pytest.approx(expected))


def test_nearest_cells_equal_a_full_search(spark, grid):
    rng = random.Random(2)
    cells = spark.createDataFrame(grid + [(8, *anchor(8, 9, 9), 0, 1, 1, 0)], CELLS)
    starts = [(i, level, *(c + rng.choice([0.0, rng.uniform(-9e5, 9e5)]) for c in anchor(level, 1005, 705))) for i, level in enumerate([0, 1, 2, 3] * 12)]
    starts += [(900, 8, 1e6, -3e6), (901, 7, 1e6, -3e6), (902, 0, None, None)]
    starts += [(903, 0, *(float(c) for c in anchor(0, 1003, 709)))]
    found = nearest.nearest_cells(spark.createDataFrame(starts, "viewport_id long, level int, px double, py double"), cells)
    expected = []
    for i, level, px, py in starts:
        own = [r for r in grid if r[0] == level] if level != 8 else [(8, *anchor(8, 9, 9))]
        near = sorted((math.hypot(r[1] + 2 * DEFAULT_LEVELS[level].q - px, r[2] - py), r[1], r[2]) for r in own if px is not None)
        expected += [(i, k + 1, level, x, y, pytest.approx(d)) for k, (d, x, y) in enumerate(near[:3])]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_phases_equal_trying_every_split():
    rng = np.random.default_rng(3)
    months = 9
    counts = np.concatenate([rng.poisson(rng.choice([0, 1, 9], (60, months))), np.eye(months, dtype=int), np.zeros((1, months), int), np.ones((1, months), int)])
    ends = phases.split_series(counts)

    def cost(row, cuts):
        spans = list(zip((0, *cuts), (*cuts, months)))
        points = [(b - a, row[a:b].sum()) for a, b in spans]
        return sum(s * math.log(n / s) for n, s in points if s) + len(cuts) * math.log(months)

    splits = [c for k in range(months) for c in itertools.combinations(range(1, months), k)]
    for row, end in zip(counts, ends):
        least = min(cost(row, c) for c in splits)
        best = min((len(c), c) for c in splits if cost(row, c) <= least + 1e-6)[1]
        found, at = [], 0
        while (at := int(end[at])) < months:
            found.append(at)
        assert tuple(found) == best


def test_phases_of_cells(spark):
    here = (-33.7, 150.8)
    first, last = datetime.date(2013, 1, 1), datetime.date(2018, 2, 1)
    later = [datetime.date(2013 + m // 12, m % 12 + 1, 9) for m in range(31, 62)]
    rows = [(d, *here) for d in later * 2] + [(datetime.date(2012, 12, 31), *here), (datetime.date(2018, 3, 1), *here), (None, *here)]
    points = spark.createDataFrame(rows, "date_created date, latitude double, longitude double")
    cells = growth.tagged_points(points.withColumn("year_added", F.year("date_created"))).select("level", "x", "y").distinct()
    cells = cells.unionByName(spark.createDataFrame([(0, 1, 2)], "level int, x long, y long"))
    found = phases.growth_phases(points, cells, first, last)
    by_cell = {}
    for r in found.collect():
        by_cell.setdefault((r.level, r.x, r.y), []).append((r.from_month, r.to_month, r.added))
    assert by_cell.pop((0, 1, 2)) == [(first, last, 0)]
    split = [(first, datetime.date(2015, 7, 1), 0), (datetime.date(2015, 8, 1), last, 62)]
    assert len(by_cell) == 10 and all(sorted(p) == split for p in by_cell.values())


def test_renames_equal_taking_pairs_in_order(spark):
    rng = random.Random(8)
    days = [datetime.date(2015, 1, d) for d in (1, 2, 3)]
    place = lambda: (-33.7 + rng.randrange(6) * 0.0002, 150.8 + rng.randrange(6) * 0.0002)
    street = lambda: f" {rng.randrange(40)} {rng.choice(['OAK', 'OAKS', 'ELM'])} ST " if rng.random() < 0.8 else "1 A ST"
    retired = [(900 + i, f"R{i % 55}", None if i % 9 == 0 else days[0], rng.choice(days), street(), *place()) for i in range(60)]
    new = [(i, f"N{i % 75}", street(), *place()) for i in range(80)] + [(99, "N99", "1 A ST", None, 150.8), (98, "R3", "1 A ST", *place())]
    detail = [(p, rng.choice([*days, None])) for p in {n[1] for n in new}]
    coordinates = "latitude double, longitude double"
    found = renames.renamed_addresses(
        spark.createDataFrame(detail + detail[:30], "address_detail_pid string, date_created date"),
        spark.createDataFrame(new, f"gid long, gnaf_pid string, address string, {coordinates}"),
        spark.createDataFrame(retired, f"gid long, gnaf_pid string, date_created date, date_retired date, address string, {coordinates}"),
    )

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    created, pairs = dict(detail), []
    for former in retired:
        for n in new:
            if n[3] is None or created[n[1]] != former[3] or n[1] == former[1]:
                continue
            (ax, ay), (bx, by) = (map(round, AUSTRALIAN_ALBERS.forward(lon, lat)) for lat, lon in (former[5:], n[3:]))
            if (square := (ax - bx) ** 2 + (ay - by) ** 2) <= 2500:
                pairs.append((square, edits(former[4].strip(" "), n[2].strip(" ")), former[0], n[0], former, n))
    used, expected = set(), []
    for *_, former, n in sorted(pairs):
        if not {("old", former[1]), ("new", n[1])} & used:
            used |= {("old", former[1]), ("new", n[1])}
            expected.append((former[0], former[1], former[2], former[3], n[0], n[1]))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 15
