"""A Merkle manifest of a dataset: one digest that fixes every row, and a short proof for each.

Rows are the leaves of one tree per group, in the order of their ids, and the groups' roots are the leaves of the
tree above.  No leaf is sorted to find its place: the ids of a group are gathered in a bitmap of which only occupied
64-bit words are kept, with a directory of the rows before each word, and a leaf's place is the popcount before its
own bit.  Leaves then meet in arrays of neighbouring slots, each of which is reduced by several levels at once, so
that a tree of any size takes few shuffles and no task holds more than an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexgrowth.llm.text import written

#: Nodes that are hashed together.
RUN = 3

#: Levels that one array of slots is reduced by.
LEVELS = 6

SLOTS = RUN**LEVELS

#: The bitmap word of rows without an id, before all others.
NO_ID = -(2**62)


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row as lowercase hex: each value as its byte count, a colon and its text, NULL as a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_total_before(df: DataFrame, order: list[str], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over all rows that come earlier in the order of the columns ``order``.

    Rows are laid out by range and summed within each part; each part then adds what the parts before it hold,
    for which one task reads one row per part.
    """
    laid = written(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    def earlier(window):
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = laid.groupBy("part").agg(F.sum(value).alias(value))
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("offset"))
    within = laid.withColumn("before", earlier(Window.partitionBy("part").orderBy(*order)))
    return within.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("offset")).drop("part", "offset")


def with_places(leaves: DataFrame) -> DataFrame:
    """Leaves ``(tree, id, digest, ...)`` with their place ``at`` in the tree, from 0, and the tree's ``size``.

    Leaves with one id are told apart by their digests.  Only their words are sorted.
    """
    word = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)).alias("word")
    bit = F.expr("cast(coalesce(id, 0) & 63 AS int)").alias("bit")
    leaves = leaves.select("*", word, bit)
    words = leaves.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("n"))
    directory = with_total_before(words, ["tree", "word"], "n")
    trees = directory.groupBy("tree").agg(F.min("before").alias("first"), F.sum("n").alias("size"))
    directory = written(directory.join(trees, "tree").withColumn("before", F.col("before") - F.col("first")).drop("first"))
    repeats = F.col("n") > F.bit_count("bits")
    single = leaves.join(directory.where(~repeats), ["tree", "word"])
    single = single.withColumn("at", F.col("before") + F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)")))
    order = Window.partitionBy("tree", "word").orderBy("id", "digest")
    several = leaves.join(directory.where(repeats), ["tree", "word"])
    several = several.withColumn("at", F.col("before") + F.row_number().over(order) - 1)
    return single.unionByName(several).drop("word", "bit", "bits", "n", "before")


def reduced(nodes: DataFrame) -> DataFrame:
    """Nodes ``(tree, size, at, digest, ...)`` in arrays of neighbours, with the node ``top`` that each array comes to.

    ``l0`` to ``l6`` are the digests level by level; a tree that fits one array has ``depth`` levels above the leaves.
    """
    own = [c for c in nodes.columns if c not in ("tree", "size", "at", "digest")]
    block = F.floor(F.col("at") / SLOTS).alias("block")
    blocks = nodes.groupBy("tree", "size", block).agg(F.array_sort(F.collect_list(F.struct("at", "digest", *own))).alias("nodes"))
    depth = sum((F.when(F.col("size") > RUN**k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
    blocks = blocks.withColumns({"depth": depth, "l0": F.col("nodes.digest")})
    for k in range(LEVELS):
        below = F.col(f"l{k}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * RUN + 1, RUN), ""), 256))
        blocks = blocks.withColumn(f"l{k + 1}", F.when(F.col("depth") > k, above).otherwise(below))
    return blocks.withColumn("top", F.col(f"l{LEVELS}")[0])


def siblings(slot: Column) -> Column:
    """For each level of an array, the digests before and after that of ``slot`` or its ancestor in their run."""
    steps = []
    for k in range(LEVELS):
        place = F.floor(slot / RUN**k).cast("int")
        own = place % RUN
        left = F.array_join(F.slice(F.col(f"l{k}"), place - own + 1, own), "")
        right = F.array_join(F.slice(F.col(f"l{k}"), place + 2, RUN - 1 - own), "")
        steps.append(F.struct(left.alias("left"), right.alias("right")))
    return F.slice(F.array(*steps), F.lit(1), F.col("depth"))


def levels_of(nodes: DataFrame) -> list[DataFrame]:
    """The stored arrays of all trees from the leaves up; those of the last level hold one root each."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while True:
        levels.append(written(reduced(nodes)))
        if largest <= SLOTS:
            return levels
        largest = -(-largest // SLOTS)
        nodes = levels[-1].select("tree", F.ceil(F.col("size") / SLOTS).alias("size"), F.col("block").alias("at"), F.col("top").alias("digest"))


def with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with the columns of ``roots`` ``(tree, path, ...)``, each path led down to its leaf."""
    found = roots.withColumn("block", F.lit(0).cast("long"))
    above = [c for c in roots.columns if c not in ("tree", "path")]
    for blocks in reversed(levels):
        slot = lambda node: (node["at"] % SLOTS).cast("int")
        path = F.transform("nodes", lambda node: F.struct(node.alias("node"), F.concat(siblings(slot(node)), F.col("path")).alias("path")))
        found = blocks.join(found, ["tree", "block"]).select("tree", *above, F.inline(path))
        found = found.select("tree", *above, "node.*", "path").withColumnRenamed("at", "block")
    return found.drop("block")


def merkle_manifest(docs: DataFrame, columns: list[str], group: str = "source", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row ``(doc_id, <group>, *carry, leaf, subroot, root, path)`` for each row of ``docs``.

    A leaf is the :func:`row_digest` of ``columns``.  The leaves of a group, by ascending ``doc_id``, are hashed in
    runs of three, level by level, to the group's ``subroot``; the subroots, by ascending group, NULL first, are
    hashed to the ``root`` in the same way.  A group of one row has its leaf as subroot.  ``path`` holds the digests
    beside a leaf and its ancestors, from which :func:`folded_root` gives the root again.  Rows without an id come
    first in their group, and rows with one id in the order of their leaves, so repeated rows are leaves of their own.
    No rows give no rows.  ``carry`` names further columns of ``docs`` to return.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit(""))  # keeps the order, and NULL apart
    own = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    digest = row_digest([F.col(c) for c in columns]).alias("digest")
    leaves = written(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), digest, *own))
    levels = levels_of(with_places(leaves))
    subroots = levels[-1].select("tree", F.col("top").alias("digest"), F.lit(1).alias("one"))
    subroots = with_total_before(subroots, ["tree"], "one")
    size = subroots.agg(F.count("*").alias("size"))
    forest = subroots.crossJoin(size).select(F.lit("").alias("tree"), "size", F.col("before").alias("at"), "digest", F.col("tree").alias("grown"))
    upper = levels_of(forest)
    root = upper[-1].select("tree", F.col("top").alias("root"), F.expr("slice(array(struct('' AS left, '' AS right)), 1, 0)").alias("path"))
    roots = with_paths(upper, root).select(F.col("grown").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = with_paths(levels, roots)
    return found.select(
        F.col("id").alias("doc_id"),
        F.expr("CASE WHEN tree <> '' THEN substring(tree, 2) END").alias(group),
        *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)],
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "path",
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests on its path come to; it differs from the true one if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all digests on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
