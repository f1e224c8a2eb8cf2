"""Jobs over a tables folder against plain calculations in Python on the same rows."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hexgrowth.functions.albers import AUSTRALIAN_ALBERS
from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, ORIGIN_X, ORIGIN_Y, cell_size
from hexgrowth.plans import queries as q
from hexgrowth.plans.inputs import build_pyramid
from hexgrowth.sources.tables import key_range_predicates, read_table
from hexgrowth.sources.versions import current_version, table_folder
from hexgrowth.streaming import jobs


@pytest.fixture(scope="module")
def cells(spark, odd_tables):
    return build_pyramid(spark, odd_tables)


@pytest.fixture(scope="module")
def principals(spark, odd_tables):
    return read_table(spark, odd_tables, "address_principals").collect()


def plain_cell(lon, lat, width_km=0.3):
    """The hexagon around a point, by trying those nearby; None on an edge or without a valid point."""
    if lon is None or lat is None:
        return None
    px, py = AUSTRALIAN_ALBERS.forward(float(lon), float(lat))
    quarter, half = cell_size(width_km)
    for column in range(math.floor((px - ORIGIN_X) / (3 * quarter)) - 1, math.floor((px - ORIGIN_X) / (3 * quarter)) + 2):
        base = ORIGIN_Y + column % 2 * half
        for row in range(math.floor((py - base) / (2 * half)), math.floor((py - base) / (2 * half)) + 2):
            x, y = ORIGIN_X + 3 * quarter * column, base + 2 * half * row
            across, up = abs(px - x - 2 * quarter), abs(py - y)
            if up < half and half * across + quarter * up < 2 * quarter * half:
                return x, y


def pid(cell):
    return None if cell is None else f"{cell[0]}{cell[1]}"


def test_sql_functions_equal_a_search(spark, odd_tables, principals):
    found = {r.gid: r for r in q.sql_get_hex_pid_query(spark, odd_tables).collect()}
    assert len(found) == len(principals)
    for r in principals[::7]:
        expected = [pid(plain_cell(r.longitude, r.latitude, w)) for w in (0.3, 0.15)]
        assert [found[r.gid].hex_pid_0_3, found[r.gid].hex_pid_0_15] == expected
    rings = {(r.x, r.y): r.ring for r in q.sql_get_hex_by_coords_query(spark, odd_tables).collect()}
    stored = q.share_table_query(spark, odd_tables).collect()
    assert rings.keys() == {(r.x, r.y) for r in stored} and rings
    for r in stored:
        assert [c for p in rings[r.x, r.y] for c in p] == pytest.approx([c for p in r.ring for c in p], abs=1e-7)


def test_share_table_and_preview(spark, odd_tables):
    old, new = Counter(), Counter()
    for r in q.dated_points(spark, odd_tables).collect():
        if r.year_added and (cell := plain_cell(r.longitude, r.latitude)):
            (old if r.year_added <= 2012 else new)[cell] += 1
    expected = [(*c, old[c], n, round(n / (old[c] + n) * 100)) for c, n in sorted(new.items()) if n > 4]
    assert sorted(tuple(r)[:5] for r in q.share_table_query(spark, odd_tables).collect()) == expected and expected
    assert [tuple(r) for r in q.preview_cells_query(spark, odd_tables, 3).collect()] == expected[:3]


def test_locality_check(spark, odd_tables, principals):
    name = Counter(r.locality_name for r in principals if r.locality_name).most_common(1)[0][0]
    found = q.tag_locality_query(spark, odd_tables, name).collect()
    own = {r.gid: pid(plain_cell(r.longitude, r.latitude, 0.15)) for r in principals if r.locality_name == name}
    assert {r.gid: r.hex_pid for r in found} == own
    assert {r.untagged for r in found} == {sum(v is None for v in own.values())}
    first = [(r.position, r.address, r.gid) for r in q.first_addresses_query(spark, odd_tables, 5).collect()]
    rows = sorted((r.address, r.gid) for r in principals if r.locality_name == q.LOCALITY)[:5]
    assert first == [(i + 1, *r) for i, r in enumerate(rows)]


def test_lookups(spark, odd_tables, principals, cells):
    wanted = min(principals, key=lambda r: r.gid).gnaf_pid
    found = {r.gid: r.hex_pid for r in q.lookup_address_query(spark, odd_tables).collect()}
    assert found == {r.gid: pid(plain_cell(r.longitude, r.latitude)) for r in principals if r.gnaf_pid == wanted}
    assert q.lookup_address_query(spark, odd_tables, "nowhere").isEmpty()
    best = min((r for r in cells.collect() if r.level == 0), key=lambda r: (-r.difference, r.x, r.y))
    assert [tuple(r) for r in q.lookup_cell_query(spark, odd_tables, cells=cells).collect()] == [tuple(best)[:7]]
    assert q.lookup_cell_query(spark, odd_tables, 0, 1, 2, cells=cells).isEmpty()


def test_cell_rings(spark, odd_tables):
    for r in q.cell_rings_query(spark, odd_tables).orderBy("x", "y").limit(50).collect():
        w, h = DEFAULT_LEVELS[r.level].q, DEFAULT_LEVELS[r.level].h
        offsets = [(0, 0), (w, h), (3 * w, h), (4 * w, 0), (3 * w, -h), (w, -h), (0, 0)]
        assert [tuple(p) for p in r.ring] == [(r.x + a, r.y + b) for a, b in offsets]


def meets(ring, west, south, east, north) -> bool:
    """Whether a polygon and a box share a point: a corner of one lies in the other, or edges cross."""
    points = [(p.lon, p.lat) for p in ring]
    box = [(west, south), (west, north), (east, north), (east, south), (west, south)]
    side = lambda a, b, c: (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    if any(west <= x <= east and south <= y <= north for x, y in points):
        return True
    if any(all(side(a, b, c) <= 0 for a, b in zip(points, points[1:])) for c in box):
        return True
    return any(
        side(a, b, c) * side(a, b, d) <= 0 and side(c, d, a) * side(c, d, b) <= 0 for a, b in zip(points, points[1:]) for c, d in zip(box, box[1:])
    )


def test_batch_run_and_stream_equal_the_growth_table(spark, odd_tables, cells, tmp_path):
    rows = {r.table_name: r.rows for r in q.hex_tag_run_query(spark, odd_tables).collect()}
    kept = Counter(r.level for r in cells.collect())
    assert rows == {"address_hexes": q.joined_addresses(spark, odd_tables).count(), **{f"address_counts_{lv.label}": kept[lv.level] for lv in DEFAULT_LEVELS}}
    with pytest.raises(ValueError):
        q.hex_tag_run(spark, odd_tables, multiplier=1.5)
    stream = jobs.stream_growth_pyramid(spark, odd_tables, str(tmp_path / "stream"))
    assert stream.exceptAll(cells).isEmpty() and stream.count() == cells.count()


@pytest.mark.parametrize(
    "job,name",
    [
        (q.tag_addresses_query, "address_hexes"),
        (q.growth_pyramid_query, "growth_pyramid"),
        (q.share_table_query, "share_table"),
        (q.tag_locality_query, "locality_tags"),
        (q.net_growth_query, "net_growth"),
    ],
)
def test_a_second_run_replaces_the_stored_table(spark, odd_tables, small_tables, job, name):
    job(spark, odd_tables)
    last = job(spark, small_tables)
    stored = spark.read.parquet(current_version(spark, table_folder(spark, name)))
    assert stored.count() == last.count() and last.inputFiles() and set(last.inputFiles()) == set(stored.inputFiles())


def test_each_key_is_in_one_range(spark):
    rows = spark.createDataFrame([(k,) for k in [*range(3, 80), None]], "k int")
    conditions = key_range_predicates("k", 3, 79, 6)
    hits = sum((F.when(F.expr(c), 1).otherwise(0) for c in conditions), F.lit(0))
    assert {r[0] for r in rows.select(hits).collect()} == {1} and len(conditions) == 6
