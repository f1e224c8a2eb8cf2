"""Viewport requests: levels by zoom, the spatial join against a plain search, and a growth table without cells."""

from __future__ import annotations

import random

import pytest
from hexgrowth.plans import queries
from hexgrowth.sources.sinks import new_output_path, read_pyramid, write_pyramid


def test_growth_table_without_cells_can_be_read(spark, small_tables):
    path = new_output_path(spark, "empty")
    write_pyramid(queries.growth_pyramid_query(spark, small_tables).where("false"), path)
    assert read_pyramid(spark, path).count() == 0
