"""The hexagon grid on small rows built here: sizes, labels, projection, tagging and ids."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexgrowth.functions.albers import AUSTRALIAN_ALBERS, unproject, unproject_all
from hexgrowth.functions.hexgrid import (
    DEFAULT_LEVELS,
    ORIGIN_X,
    ORIGIN_Y,
    cell_size,
    decode_hex_pid,
    hex_levels,
    width_label,
)
from hexgrowth.operators import growth, tagging


def test_default_levels_sizes_labels_thresholds():
    assert [lv.width_km for lv in DEFAULT_LEVELS] == [0.3 * 2**k for k in range(10)]
    assert [lv.label for lv in DEFAULT_LEVELS] == [
        "0_3", "0_6", "1_2", "2_4", "4_8", "9_6", "19_2", "38_4", "76_8", "153_6",
    ]
    assert (DEFAULT_LEVELS[0].q, DEFAULT_LEVELS[0].h) == (75, 130)
    assert (DEFAULT_LEVELS[4].q, DEFAULT_LEVELS[4].h) == (1200, 2079)
    assert [lv.threshold for lv in DEFAULT_LEVELS] == [4**k for k in range(10)]


def test_level_options_are_checked():
    with pytest.raises(ValueError):
        hex_levels(multiplier=1.5)
    with pytest.raises(ValueError):
        hex_levels(min_km=0.001)
    assert len(hex_levels(0.15, 2, 1.0)) == 3
    assert width_label(0.15) == "0_15"
    assert cell_size(0.15) == (37, 65)


def test_grid_origin_and_projection_spot_values():
    assert (ORIGIN_X, ORIGIN_Y) == (-3906146, -5549514)
    x, y = AUSTRALIAN_ALBERS.forward(144.96, -37.81)
    assert x == pytest.approx(1146236.064, abs=1e-3)
    assert y == pytest.approx(-4191696.396, abs=1e-3)


def test_projection_columns_and_invalid_points(spark):
    # Made-up points: two real ones, then NULL, NaN and out-of-range coordinates.
    rows = [(1, 144.96, -37.81), (2, 84.0, -44.0), (3, None, -30.0), (4, float("nan"), -30.0), (5, 181.0, -30.0),
            (6, 150.0, -91.0)]
    df = spark.createDataFrame(rows, "id int, longitude double, latitude double")
    out = {r.id: (r.px, r.py) for r in tagging.project_points(df).collect()}
    assert out[1][0] == pytest.approx(1146236.064, abs=1e-3)
    assert out[2][1] == pytest.approx(-5549513.810, abs=1e-3)
    for k in (3, 4, 5, 6):
        assert out[k] == (None, None)


def test_unproject_inverts_project(spark):
    rng = np.random.default_rng(7)
    lon = rng.uniform(110, 155, 400)
    lat = rng.uniform(-45, -9, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lon, lat)], "longitude double, latitude double")
    back = tagging.unproject_points(tagging.project_points(df)).collect()
    for r in back:
        assert r.lon == pytest.approx(r.longitude, abs=1e-9)
        assert r.lat == pytest.approx(r.latitude, abs=1e-9)


def _brute_force_anchor(px: float, py: float, q: int, h: int):
    """Anchor of the open hexagon holding the point, by testing every lattice anchor near it."""
    hits = []
    i0 = math.floor((px - ORIGIN_X) / (6 * q))
    j0 = math.floor((py - ORIGIN_Y) / (2 * h))
    for i in range(i0 - 2, i0 + 3):
        for j in range(j0 - 2, j0 + 3):
            for s in (0, 1):
                ax = ORIGIN_X + 6 * q * i + 3 * q * s
                ay = ORIGIN_Y + 2 * h * j + h * s
                dx, dy = px - ax - 2 * q, abs(py - ay)
                if dy < h and h * abs(dx) + q * dy < 2 * q * h:
                    hits.append((ax, ay))
    assert len(hits) <= 1
    return hits[0] if hits else None


@pytest.mark.parametrize("width_km", [0.3, 4.8, 153.6])
def test_closed_form_tag_matches_brute_force(spark, width_km):
    q, h = cell_size(width_km)
    rng = np.random.default_rng(11)
    pts = [(float(x), float(y)) for x, y in zip(rng.uniform(-2e6, 2e6, 3000), rng.uniform(-5e6, -1e6, 3000))]
    # Points exactly on vertices and edges of one hexagon get no cell.
    ax, ay = ORIGIN_X + 6 * q * 100, ORIGIN_Y + 2 * h * 300
    edge = [(float(ax), float(ay)), (float(ax + q), float(ay + h)), (float(ax + 2 * q), float(ay + h)),
            (float(ax + 4 * q), float(ay)), (float(ax + 0.5 * q), float(ay + 0.5 * h))]
    df = spark.createDataFrame(pts + edge, "px double, py double")
    got = tagging.tag_points(df, width_km).collect()
    for r in got:
        expected = _brute_force_anchor(r.px, r.py, q, h)
        assert (None if r.x is None else (r.x, r.y)) == expected
    assert all(r.x is None for r in got[-len(edge):])


def test_tag_levels_gives_every_level_and_agrees_with_wide(spark):
    df = spark.createDataFrame([(1, 144.96, -37.81), (2, None, None)], "gid long, longitude double, latitude double")
    pts = tagging.project_points(df)
    long_form = {(r.gid, r.level): (r.x, r.y) for r in tagging.tag_levels(pts).collect()}
    assert len(long_form) == 20
    assert long_form[(1, 0)] == (1146004, -4191794)
    wide = {r.gid: r for r in tagging.tag_wide(pts).collect()}
    assert wide[1]["hex_pid_0_3"] == "1146004-4191794"
    for lv in DEFAULT_LEVELS:
        x, y = long_form[(1, lv.level)]
        assert wide[1][lv.column] == f"{x}{y}"
        assert wide[2][lv.column] is None
        assert long_form[(2, lv.level)] == (None, None)


def test_cell_ids_decode_only_when_they_split(spark):
    ids = ["1146004-4191794", "-1508546-3577154", "11460044191794", None, "abc", "12-"]
    df = spark.createDataFrame([(i,) for i in ids], "hex_pid string")
    x, y = decode_hex_pid(F.col("hex_pid"))
    got = [(r.a, r.b) for r in df.select(x.alias("a"), y.alias("b")).collect()]
    assert got == [(1146004, -4191794), (-1508546, -3577154), (None, None), (None, None), (None, None), (None, None)]


def test_search_and_closed_form_agree(spark):
    rng = np.random.default_rng(3)
    pts = [(int(k), float(x), float(y)) for k, (x, y) in enumerate(zip(rng.uniform(-2e6, 2e6, 2000),
                                                                       rng.uniform(-5e6, -1e6, 2000)))]
    df = spark.createDataFrame(pts, "gid long, px double, py double")
    closed = {r.gid: (r.x, r.y) for r in tagging.tag_points(df, 0.3).collect() if r.x is not None}
    searched = {r.gid: (r.x, r.y) for r in tagging.containment_join(df, 0.3).collect()}
    assert closed == searched


def test_cell_polygon_and_bounding_box(spark):
    from hexgrowth.operators.growth import cell_geometry

    df = spark.createDataFrame([(0, 1146004, -4191794)], "level int, x long, y long")
    row = cell_geometry(df).first()
    expected = [(144.9575057, -37.8110932), (144.9581993, -37.8098520), (144.9598836, -37.8097143),
                (144.9608744, -37.8108178), (144.9601808, -37.8120590), (144.9584964, -37.8121967)]
    expected.append(expected[0])
    assert len(row.ring) == 7
    for p, (lon, lat) in zip(row.ring, expected):
        assert p.lon == pytest.approx(lon, abs=1e-7)
        assert p.lat == pytest.approx(lat, abs=1e-7)
    assert row.west == min(p.lon for p in row.ring) and row.north == max(p.lat for p in row.ring)


def test_points_are_unprojected_alike_in_an_array_and_alone(spark):
    made = [(1146004.0 + 170_000.5 * i, -4191794.0 + 130_000.25 * i) for i in range(-12, 13)]
    points = spark.createDataFrame(made, "px double, py double")
    alone = F.struct(*[c.alias(n) for c, n in zip(unproject(F.col("px"), F.col("py")), ("lon", "lat"))])
    both = points.select(alone.alias("alone"), unproject_all(F.array(F.struct("px", "py")))[0].alias("in_array")).collect()
    assert len(both) == 25 and all(r.alone == r.in_array for r in both)


def test_a_polygon_takes_each_step_of_the_projection_once(spark):
    cells = spark.createDataFrame([(0, 1146004, -4191794)], "level int, x long, y long")
    plan = growth.cell_geometry(cells).select("ring")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ASIN(") == 1
