"""Small helpers shared by the text operators: words, intermediate results and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.sources.sinks import new_output_path, work_root


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes: runs without ASCII white space, with A-Z lower-cased; none for NULL."""
    return (text or "").encode("utf-8", "replace").lower().split()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_groups(links: DataFrame) -> DataFrame:
    """Connected groups of a graph given as links ``(a, b)``: one row ``(node, root)`` per node, ``root`` its group's least node.

    Alternating star contraction: each node hangs its larger neighbours, then its smaller ones, on the least
    node that it knows, until nothing changes.  Every step is an aggregation and a join on the node, so a node
    with very many links costs one pre-aggregated row per task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionAll(least.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared work folder, read back: Spark then knows its size when it plans a join."""
    path = new_output_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
