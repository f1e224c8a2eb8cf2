"""Sharding documents by a k-d tree over their metadata, with equal texts kept together and bytes shared out evenly.

A node of the tree is split at the weighted median of its widest dimension.  The median is found exactly, from
histograms that Spark aggregates: each round fixes further digits of the cut, whatever the number of documents.
Only DataFrame operations are used; the driver sees one row per node and the few texts too heavy for a cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexgrowth.llm.text import stored

#: Bits of a coordinate that one histogram round fixes, and rounds; a tie-breaking hash fills the lower half.
ROUND_BITS, ROUNDS = 14, 3
HALF = ROUND_BITS * ROUNDS // 2

#: Equal texts heavier than this part of a shard are dealt out before the tree, so at most 100 for each shard.
HEAVY = 0.01

#: Documents of a shard are numbered within so many parts, side by side.
PARTS = 1024


def pick(values: list, node: str = "node") -> Column:
    """The entry of ``values`` for the row's node."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col(node) + 1)


def kd_leaves(points: DataFrame, shares: list[float], dimensions: list[str]) -> DataFrame:
    """Add ``leaf``: the points ``(weight, tie, *dimensions)`` split so that leaf ``i`` weighs in proportion to ``shares[i]``.

    Dimensions lie between 0 and 1.  ``tie`` (long) parts points that are equal in a dimension.
    """
    leaves = [(0, len(shares))]
    points = points.withColumn("node", F.lit(0))
    while any(b - a > 1 for a, b in leaves):
        spans = {r["node"]: r for r in points.groupBy("node").agg(
            F.sum("weight").alias("weight"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()}
        axis = [max(range(len(dimensions)), key=lambda i: spans[n][dimensions[i]]) if n in spans else 0 for n in range(len(leaves))]
        middles = [(a + b + 1) // 2 for a, b in leaves]
        left = [sum(shares[a:m]) / max(sum(shares[a:b]), 1e-9) for (a, b), m in zip(leaves, middles)]
        target = [float(left[n] * spans[n]["weight"]) if n in spans else 0.0 for n in range(len(leaves))]
        place = F.element_at(F.array(*dimensions), pick(axis) + 1)
        place = F.floor(place * (2**HALF - 1)).cast("long") * 2**HALF + F.pmod("tie", F.lit(2**HALF))
        points = stored(points.withColumn("place", place))
        cut, below = [0] * len(leaves), [0.0] * len(leaves)
        for digits in range(ROUNDS - 1, -1, -1):
            low = digits * ROUND_BITS
            within = points.where(F.shiftright("place", low + ROUND_BITS) == pick(cut).cast("long"))
            bins = within.groupBy("node", F.shiftright("place", low).alias("bin")).agg(F.sum("weight").alias("weight"))
            upto = F.sum("weight").over(Window.partitionBy("node").orderBy("bin")) + pick(below)
            crossed = bins.withColumn("upto", upto).where(F.col("upto") >= pick(target)).groupBy("node")
            rows = crossed.agg(F.min_by(F.struct("bin", "upto", "weight"), "bin").alias("at")).collect()
            cut = [c << ROUND_BITS | (2**ROUND_BITS - 1) for c in cut]  # nothing crosses: all to the left
            for node, (at, total, weight) in rows:
                cut[node], below[node] = at, float(total - weight)
        points = stored(points.withColumn("node", 2 * F.col("node") + (F.col("place") > pick(cut).cast("long")).cast("int")))
        leaves = [half for (a, b), m in zip(leaves, middles) for half in ((a, m), (m, b))]
    return points.withColumn("leaf", pick([a for a, _ in leaves])).drop("node", "place")


def shard_documents(docs: DataFrame, shards: int, metadata: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Put every document ``(doc_id, text, *metadata)`` into a shard; sizes in bytes are nearly equal.

    One row per document: ``doc_id, size`` (UTF-8 bytes of its text plus 1), ``text_crc32, shard`` and ``slot``,
    its number within the shard, without gaps.  Documents of equal text share a shard; NULL counts as empty, also
    in metadata.  The tree's dimensions are the size on a log scale and hashes of the metadata columns.
    """
    text, hashed = F.coalesce(F.col("text"), F.lit("")), lambda c: F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit(2**20)) / 2**20
    names = [f"dimension_{i}" for i in range(len(metadata) + 1)]
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("tie"),
        *[hashed(c).alias(n) for c, n in zip(metadata, names[1:])],
    )
    rows = stored(rows.withColumn(names[0], F.log2("size") / 40))
    key = ["tie", "text_crc32", "size"]
    points = rows.groupBy(*key).agg(
        F.sum("size").alias("weight"), F.min_by(F.struct(*names), "doc_id").alias("of")
    ).select(*key, "weight", "of.*")
    points = stored(points)

    target = (points.agg(F.sum("weight")).first()[0] or 0) / shards
    load, dealt = [0] * shards, ["(0L, 0L, 0L, -1)"]
    heavy = points.where(F.col("weight") > HEAVY * target).select(*key, "weight").collect()
    for tie, crc, size, weight in sorted(heavy, key=lambda r: (-r["weight"], r["tie"])):
        emptiest = load.index(min(load))
        load[emptiest] += weight
        dealt.append(f"({tie if tie > -(2**63) else tie + 1}L, {crc}L, {size}L, {emptiest})")
    dealt = docs.sparkSession.sql(f"SELECT * FROM VALUES {', '.join(dealt)} AS t(tie, text_crc32, size, leaf)")
    light = kd_leaves(points.where(F.col("weight") <= HEAVY * target), [max(target - x, 0.0) for x in load], names)
    placed = light.select(*key, "leaf").unionAll(dealt.select(*key, "leaf"))

    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    out = rows.select("doc_id", *key).join(placed, key).withColumn("part", part)
    out = stored(out.select("doc_id", "size", "text_crc32", F.col("leaf").cast("int").alias("shard"), "part"))
    counts = out.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return out.join(counts.select("shard", "part", before.alias("before")), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + number - 1).cast("long").alias("slot")
    )
