"""Growth reports on small made-up rows, and their sums against the growth table."""

from __future__ import annotations

from datetime import date

from hexgrowth.operators import reports
from hexgrowth.plans import queries as q

HERE, AWAY = (-33.7, 150.8), (-37.8, 144.9)
POINTS = "year_added int, latitude double, longitude double"


def test_growth_by_year(spark):
    rows = [(y, *HERE) for y in (2012, 2013, 2013, 2016, None)] + [(2014, None, None)]
    got = reports.growth_by_year(spark.createDataFrame(rows, POINTS)).filter("level = 0").collect()
    assert sorted((r.year, r.added, r.added_to_date) for r in got) == [(2013, 2, 2), (2016, 1, 3)]


def test_tag_histogram_at_the_bounds(spark):
    sizes = [1, 1, 2, 4, 5, 16, 17, 64, 65]
    cells = spark.createDataFrame([(0, n, n - 1) for n in sizes], "level int, count_current long, difference long")
    got = sorted(tuple(r)[1:] for r in reports.tag_histogram(cells).collect())
    assert got == [(1, 1, 2, 2, 0), (2, 4, 2, 6, 1), (5, 16, 2, 21, 2), (17, 64, 2, 81, 2), (65, 256, 1, 65, 1)]


def test_locality_growth(spark):
    days = [date(2010, 1, 1), date(2015, 2, 1), date(2015, 2, 1), date(2014, 1, 1), date(2014, 1, 1), None]
    names = ["O’Hara ", "o'hara", "Beta", "BETA", None, " "]
    detail = [(str(i), "L1", d) for i, d in enumerate(days)] + [("9", "L2", date(2012, 12, 31)), ("10", "L3", None)]
    principals = [(str(i), n) for i, n in enumerate(names)] + [("9", None)]
    got = reports.locality_growth(
        spark.createDataFrame(detail, "address_detail_pid string, locality_pid string, date_created date"),
        spark.createDataFrame(principals, "gnaf_pid string, locality_name string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("L1", "BETA", 1, 6, 5, 500, date(2014, 1, 1), 2),
        ("L2", None, 1, 1, 0, 0, None, 0),
    ]


def test_net_growth_ignores_renamed_addresses(spark):
    points = spark.createDataFrame([(2015, *HERE), (2010, *HERE), (None, *HERE)], POINTS)
    retired = [(date(2005, 1, 1), date(2015, 1, 1), *HERE), (None, date(2015, 1, 1), *HERE), (date(2005, 1, 1), date(2012, 1, 1), *HERE)]
    retired += [(date(2001, 1, 1), date(2016, 1, 1), *AWAY)] * 2
    retired = spark.createDataFrame(retired, "date_created date, date_retired date, latitude double, longitude double")
    got = reports.net_growth(points, retired).filter("level = 0").collect()
    assert sorted((r.count_baseline, r.count_current, r.difference, r.percent) for r in got) == [(2, 0, -2, -100), (2, 3, 1, 50)]


def test_lookup_by_street_and_locality(spark, odd_tables):
    every = q.geocodes(spark, odd_tables, ("address", "locality_name")).filter("locality_name IS NOT NULL")
    first = every.orderBy("gid").first()
    same = {r.gid for r in every.collect() if (r.address, r.locality_name) == (first.address, first.locality_name)}
    assert {r.gid for r in q.lookup_street_address_query(spark, odd_tables).collect()} == same
    assert q.lookup_street_address_query(spark, odd_tables, first.address, "nowhere").count() == 0
