"""Hexagonal growth analytics on Spark.

Tags dated address points with cells of a flat-topped hexagon grid laid on the
Australian Albers equal-area projection, at several resolutions, counts the
addresses per cell against a baseline year, drops small changes, attaches
cell polygons, and answers map viewport requests with GeoJSON.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst can prune, push down and code-generate it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
