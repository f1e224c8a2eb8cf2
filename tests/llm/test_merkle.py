"""The manifest against plain loops, for groups from one row to more than an array of slots holds."""

from __future__ import annotations

import hashlib
import random

import pytest

from hexgrowth.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and, for each, the digests beside it and its ancestors."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for place, proof in zip(places, proofs):
            proof += [nodes[i] for i in range(place - place % 3, min(len(nodes), place - place % 3 + 3)) if i != place]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        group = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((group, *plain_tree([leaf(r) for r in group])))
    root, above = plain_tree([t[1] for t in trees])
    out = []
    for (group, subroot, proofs), upper in zip(trees, above):
        out += [(r[0], r[1], leaf(r), subroot, root, sha(*p, *upper)) for r, p in zip(group, proofs)]
    return sorted(out, key=str)


ROWS = "doc_id long, source string, text string, leaf string"


@pytest.mark.parametrize("sizes", [[1], [1500, 729, 730, 1, 10]])
def test_manifest_equals_plain_loops(spark, sizes):
    rng = random.Random(1)
    names = [None, "", "b", "a", "é"]
    rows = [(rng.randrange(-(2**40), 2**40) if k % 2 else i * 3, names[k], f"text {i} é" * (i % 4), "own") for k, n in enumerate(sizes) for i in range(n)]
    rows += [(None, "a", None, "own"), (None, "a", "x", "own"), (5, "a", "x", "own"), (5, "a", "x", "own"), (5, "a", "y", "own")]
    df = spark.createDataFrame(rows, ROWS).repartition(3)
    found = merkle.merkle_manifest(df, ["doc_id", "source", "text"])
    found = found.withColumn("proof", merkle.proof_digest(found.path)).withColumn("again", merkle.folded_root(found.leaf, found.path)).collect()
    assert all(r.again == r.root for r in found)
    plain = plain_manifest([r[:3] for r in rows])
    assert sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, r.proof) for r in found), key=str) == plain


def test_a_changed_row_does_not_verify(spark):
    df = spark.createDataFrame([(i, "s", f"text {i}") for i in range(20)], "doc_id long, source string, text string")
    received = merkle.row_digest([df.doc_id, df.text.substr(1, 6)])  # only texts from 10 on lose a character
    found = merkle.merkle_manifest(df.withColumn("received", received), ["doc_id", "text"], carry=("received",))
    again = merkle.folded_root(found.received, found.path)
    assert {r.doc_id: r.same for r in found.select("doc_id", (again == found.root).alias("same")).collect()} == {i: i < 10 for i in range(20)}


def test_no_rows(spark):
    none = spark.createDataFrame([], ROWS)
    assert merkle.merkle_manifest(none, ["doc_id", "text"]).count() == 0
