"""Clean addresses on small made-up rows with repeats, corrections, blanks and bad points."""

from __future__ import annotations

import random
from datetime import date

from hexgrowth.operators.cleaning import clean_addresses

DETAIL = "address_detail_pid string, date_created date, date_last_modified date, date_retired date"


def test_each_address_has_one_row(spark):
    old, new, later, gone = date(2010, 1, 1), date(2015, 1, 1), date(2016, 1, 1), date(2017, 1, 1)
    detail = [
        ("A", old, new, None), ("A ", new, later, None), ("A", new, None, gone),  # the last correction counts
        ("B", None, later, None), ("B", new, later, None), ("B", old, later, gone), ("B", old, later, None),  # earliest created, then retired
        ("C", date(2081, 1, 1), new, None), ("D", old, new, None), ("E", old, new, None), ("F", old, new, gone), ("a", old, new, None),
    ]
    principals = [
        (1, " A", -33.0, 150.0), (3, "A", -34.0, 151.0), (9, "A", 34.0, 151.0), (4, "B", -33.0, 150.0), (5, "C", -90.0, 180.0),
        (6, "E", None, 150.0), (7, "E", 0.0, 0.0), (8, "G", -33.0, 150.0), (10, "a", -33.0, 0.0),
    ]
    expected = {
        "A": (3, new, -34.0, 151.0, None),
        "B": (4, old, -33.0, 150.0, "retired"),
        "C": (5, None, -90.0, 180.0, None),
        "D": (None, old, None, None, "no_geocode"),
        "E": (None, old, None, None, "bad_point"),
        "F": (None, old, None, None, "retired"),
        "G": (8, None, -33.0, 150.0, "no_detail"),
        "a": (None, old, None, None, "bad_point"),
    }
    for seed in range(2):
        random.Random(seed).shuffle(detail)
        found = clean_addresses(
            spark.createDataFrame(detail + detail[:3], DETAIL),
            spark.createDataFrame(principals[::-1], "gid long, gnaf_pid string, latitude double, longitude double"),
            date(2018, 2, 28),
        ).collect()
        assert {r.gnaf_pid: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
