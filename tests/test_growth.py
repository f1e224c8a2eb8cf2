"""Growth counts, metrics, thresholds and shares on small rows built here."""

from __future__ import annotations

import datetime

from hexgrowth.operators import growth


def test_growth_metrics_rounding_and_zero_baseline(spark):
    pairs = [(16, 18, 12), (16, 22, 38), (40, 49, 23), (40, 51, 27), (0, 3, 300), (1000, 1002, 0)]
    df = spark.createDataFrame([(i, b, c) for i, (b, c, _) in enumerate(pairs)],
                               "x long, count_baseline long, count_current long")
    got = {r.x: (r.difference, r.percent) for r in growth.growth_metrics(df).collect()}
    for i, (b, c, percent) in enumerate(pairs):
        assert got[i] == (c - b, percent)


def test_suppress_noise_is_strict_per_level(spark):
    rows = [(1, 0, 4), (1, 1, 5), (0, 2, 1), (0, 3, 2), (2, 4, 16), (2, 5, 17)]
    df = spark.createDataFrame(rows, "level int, x long, difference long")
    kept = sorted(r.x for r in growth.suppress_noise(df).collect())
    assert kept == [1, 3, 5]
    flat = sorted(r.x for r in growth.suppress_noise(df, base=1, growth=1).collect())
    assert flat == [0, 1, 3, 4, 5]


def test_cell_counts_treat_null_year_as_growth_and_skip_untagged(spark):
    # Made-up tagged points: a NULL year, sentinel and future years, and two untagged points.
    rows = [(0, 1, 1, 2012), (0, 1, 1, None), (0, 1, 1, 1900), (0, 1, 1, 2081), (0, None, None, 2000),
            (1, None, None, None), (1, 5, 5, 2013)]
    df = spark.createDataFrame(rows, "level int, x long, y long, year_added int")
    got = {(r.level, r.x, r.y): (r.count_baseline, r.count_current) for r in growth.cell_counts(df).collect()}
    assert got == {(0, 1, 1): (2, 4), (1, 5, 5): (0, 1)}


def test_period_counts_and_new_share(spark):
    rows = [(1, 1, 2012), (1, 1, 2013), (1, 1, None), (2, 2, None), (3, 3, 2020), (3, 3, 2019), (3, 3, 2010)]
    df = spark.createDataFrame(rows, "x long, y long, year_added int")
    counts = growth.period_counts(df)
    got = {r.x: (r.count_baseline, r.count_new, r.percent) for r in growth.new_share(counts).collect()}
    assert got == {1: (1, 1, 50), 2: (0, 0, None), 3: (1, 2, 67)}


def test_join_keeps_every_pair_and_matches_exactly(spark):
    detail = spark.createDataFrame(
        [("A", datetime.date(2010, 1, 1)), ("A", datetime.date(2015, 1, 1)), ("B ", datetime.date(2011, 1, 1)),
         ("b", None)],
        "address_detail_pid string, date_created date",
    )
    principals = spark.createDataFrame(
        [(1, "A", "P", 10.0, -30.0), (2, "A", "A", 11.0, -31.0), (3, "B", "P", 12.0, -32.0)],
        "gid long, gnaf_pid string, alias_principal string, latitude double, longitude double",
    )
    out = growth.add_year(growth.join_addresses(detail, principals))
    got = sorted((r.gid, r.year_added) for r in out.collect())
    assert got == [(1, 2010), (1, 2015), (2, 2010), (2, 2015)]
