"""Checks and spot lookups: key bounds and ranges, untagged points, table rules, input quality, summaries.

Per-level reports are small aggregations joined onto the literal levels
table, so levels without rows still appear with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.functions.albers import valid_point
from hexgrowth.functions.hexgrid import DEFAULT_LEVELS, HexLevel, levels_frame
from hexgrowth.sources.tables import key_range_plan


def key_bounds(df: DataFrame, key: str = "gid") -> DataFrame:
    """One row: smallest and largest key, and the row count."""
    return df.agg(
        F.min(key).cast("long").alias("min_key"),
        F.max(key).cast("long").alias("max_key"),
        F.count(F.lit(1)).alias("rows"),
    )


def assign_key_ranges(df: DataFrame, key: str = "gid", n: int = 6) -> DataFrame:
    """Add ``range_id``, ``lower_bound``, ``upper_bound`` of the disjoint key range holding each row.

    One small aggregate fetches the bounds (as a range scan plan needs them);
    the assignment itself is arithmetic on each row.
    """
    b = key_bounds(df, key).first()
    if b is None or b["min_key"] is None:
        return df.withColumns(
            {"range_id": F.lit(None).cast("int"), "lower_bound": F.lit(None).cast("long"), "upper_bound": F.lit(None).cast("long")}
        )
    lo, hi = int(b["min_key"]), int(b["max_key"])
    width, _count = key_range_plan(lo, hi, n)
    rid = F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("int")
    lower = F.lit(lo - 1) + F.col("range_id").cast("long") * F.lit(width)
    return df.withColumn("range_id", rid).withColumns({"lower_bound": lower, "upper_bound": lower + F.lit(width)})


def per_level(spark: SparkSession, stats: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Left-join per-level stats onto every level, filling missing counts with 0."""
    lv = levels_frame(spark, levels).select("level")
    # Both sides hold at most one row per level.
    out = lv.join(F.broadcast(stats), "level", "left")
    fills = {c: 0 for c in stats.columns if c != "level"}
    return out.fillna(fills).orderBy("level")


def count_untagged(
    spark: SparkSession, tagged: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS
) -> DataFrame:
    """Per level: points without a cell, split into invalid points and points on an edge."""
    stats = tagged.groupBy("level").agg(
        F.count_if(F.col("px").isNull()).alias("invalid"),
        F.count_if(F.col("px").isNotNull() & F.col("x").isNull()).alias("on_edge"),
    )
    out = per_level(spark, stats, levels)
    return out.select("level", (F.col("invalid") + F.col("on_edge")).alias("untagged"), "invalid", "on_edge")


def audit_cells(spark: SparkSession, cells: DataFrame, levels: tuple[HexLevel, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Per level: rows, NULL keys, duplicate keys and rows with a NULL count of a stored growth table."""
    null_count = (
        F.col("count_baseline").isNull()
        | F.col("count_current").isNull()
        | F.col("difference").isNull()
        | F.col("percent").isNull()
    )
    per_key = cells.groupBy("level", "x", "y").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_count).alias("nulls"),
    )
    stats = per_key.groupBy("level").agg(
        F.sum("n").cast("long").alias("cells"),
        F.sum(F.when(F.col("x").isNull() | F.col("y").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_keys"),
        F.sum(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col("n") - 1).otherwise(0))
        .cast("long")
        .alias("duplicate_keys"),
        F.sum("nulls").cast("long").alias("null_counts"),
    )
    return per_level(spark, stats, levels).select("level", "cells", "null_keys", "duplicate_keys", "null_counts")


def validate_address_inputs(detail: DataFrame, principals: DataFrame) -> DataFrame:
    """Ten data-quality counts on the address tables before tagging, one row per check.

    Each table is grouped by id once, the two meet once on the exact id, and all counts come from that join.
    """
    versions = detail.groupBy(*detail.columns).agg(F.count(F.lit(1)).alias("n"))
    d = versions.groupBy(F.col("address_detail_pid").alias("pid")).agg(
        F.sum("n").alias("d_rows"),
        F.count(F.lit(1)).alias("d_versions"),
        F.sum(F.when(F.col("date_created").isNull(), F.col("n"))).alias("d_undated"),
    )
    valid = valid_point(F.col("longitude").cast("double"), F.col("latitude").cast("double"))
    p = principals.groupBy(F.col("gnaf_pid").alias("pid")).agg(
        F.count(F.lit(1)).alias("p_rows"), F.count_if(~valid).alias("p_invalid")
    )
    counts = {
        "detail_rows": F.sum("d_rows"),
        "detail_repeated_rows": F.sum(F.col("d_rows") - F.col("d_versions")),
        "detail_conflicting_ids": F.count_if(F.col("d_versions") >= 2),
        "detail_null_date_created": F.sum("d_undated"),
        "principals_rows": F.sum("p_rows"),
        "principals_repeated_pids": F.count_if(F.col("p_rows") >= 2),
        "principals_invalid_points": F.sum("p_invalid"),
        "unmatched_detail_rows": F.sum(F.when(F.col("p_rows").isNull(), F.col("d_rows"))),
        "unmatched_principals_rows": F.sum(F.when(F.col("d_rows").isNull(), F.col("p_rows"))),
        "joined_rows": F.sum(F.col("d_rows") * F.col("p_rows")),
    }
    row = d.join(p, "pid", "full_outer").agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(k) for k, c in counts.items()])
    return row.select(F.inline(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("value")) for k in counts])))
