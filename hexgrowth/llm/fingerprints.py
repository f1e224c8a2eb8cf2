"""Fingerprints of whole documents that stay alike under edits, and near copies found by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgrowth.llm.edit_embedding import PLACES, digits
from hexgrowth.llm.text import stored

#: Digits in a band; two fingerprints are compared if they agree in a whole band.
BAND = 8

#: Share of equal digits from which a document counts as a near copy.
NEAR = 0.8

#: Members of a band that a document is compared with in one task; larger bands are searched in several parts.
PART = 2_000


def fingerprint(text: str | None) -> str:
    """128 hexadecimal digits, sampled from the edit embedding of the whole text; equal texts have equal ones."""
    return digits(text).tobytes().hex()[1::2]


def likeness(a: Column, b: Column) -> Column:
    """Share of places at which two fingerprints have the same digit, from 0 to 1."""
    equal = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda n, x: n + x) / F.lit(float(PLACES))


def with_fingerprints(docs: DataFrame, keep: Sequence[str] = (), **columns: str) -> DataFrame:
    """One row per document: ``doc_id``, the columns to ``keep``, and for each ``name=text_column`` its fingerprint.

    NULL texts count as empty; their fingerprint is all zeros.  Other columns are ignored.
    """
    kept = 1 + len(keep)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([fingerprint(t.as_py()) for t in c], pa.string()) for c in batch.columns[kept:]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *found], ["doc_id", *keep, *columns])

    rows = docs.select(F.col("doc_id").cast("long"), *keep, *[F.col(text).cast("string").alias(name) for name, text in columns.items()])
    return rows.mapInArrow(prints, rows.schema)


def digit_planes(prints: pa.ChunkedArray) -> np.ndarray:
    """Fingerprints as bits: two words for each of the four bits of a digit, a row per fingerprint."""
    packed = np.frombuffer(b"".join(prints.to_pylist()), "u1")
    nibbles = np.stack([packed >> 4, packed & 15], axis=1).reshape(-1, PLACES)
    return np.concatenate([np.packbits(nibbles >> bit & 1, axis=1) for bit in range(4)], axis=1).view("u8").reshape(-1, 4, PLACES // 64)


def search_earlier(near: float) -> Callable[[pa.Table], pa.Table]:
    """Function that finds, among rows ``(doc_id, fingerprint, open, member)``, the most alike earlier member of each open document."""

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids, planes = rows["doc_id"].to_numpy(), digit_planes(rows["fingerprint"])
        members = np.flatnonzero(rows["member"].to_numpy())
        found = []
        for at in np.flatnonzero(rows["open"].to_numpy()):
            earlier = members[: np.searchsorted(members, at)]
            if len(earlier):
                unlike = np.bitwise_count(np.bitwise_or.reduce(planes[earlier] ^ planes[at], axis=1)).sum(axis=1)
                best = int(unlike.argmin())  # the earliest of equals
                if (alike := (PLACES - int(unlike[best])) / PLACES) >= near:
                    found.append((ids[at], ids[earlier[best]], alike))
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "copy_of", "likeness"])

    return search


def near_copies(prints: DataFrame, near: float = NEAR) -> DataFrame:
    """Pairs ``(doc_id, copy_of, likeness)`` from ``(doc_id, fingerprint)``: each document with an earlier one like it.

    A document whose fingerprint an earlier one has is a copy of the first with it.  Different fingerprints are
    candidates if they agree in a band of digits, and are verified on all digits.  They are first compared with the
    earliest of each band, which settles most of a large group of copies.  Whatever finds no copy there is compared
    with all earlier ones of its bands, large bands in parts, so a document goes without a copy only if none of
    them is like it.
    """
    prints = prints.select("doc_id", F.unhex("fingerprint").alias("fingerprint"))  # half as long
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    equal = prints.select("doc_id", "fingerprint").join(firsts.withColumnRenamed("doc_id", "copy_of"), "fingerprint")
    equal = equal.where("doc_id > copy_of").select("doc_id", "copy_of", F.lit(1.0).alias("likeness"))

    bands = [F.xxhash64(F.lit(i), F.substring("fingerprint", i * BAND // 2 + 1, BAND // 2)) for i in range(PLACES // BAND)]
    banded = firsts.select("doc_id", F.explode(F.array(*bands)).alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n")).where("n > 1")
    banded = stored(banded.join(shared, "band"))

    met = banded.where("doc_id > copy_of").select("doc_id", "copy_of").distinct().join(firsts, "doc_id")
    met = met.join(firsts.select(F.col("doc_id").alias("copy_of"), F.col("fingerprint").alias("first")), "copy_of")
    met = met.withColumn("likeness", likeness(F.hex("fingerprint"), F.hex("first"))).where(F.col("likeness") >= near)
    met = stored(met.select("doc_id", "copy_of", "likeness"))

    crowded = banded.where("n > 2").join(met.select("doc_id", F.lit(True).alias("met")).distinct(), "doc_id", "left")
    crowded = crowded.withColumn("open", F.col("met").isNull() & (F.col("doc_id") > F.col("copy_of")))
    searched = crowded.where("open").select("band").distinct()
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    # every part of the open documents meets every part of the members
    every = F.sequence(F.lit(0), parts - 1)
    asked = F.when(F.col("open"), F.transform(every, lambda part: F.struct(own.alias("a"), part.alias("b"), (part == own).alias("member"))))
    others = F.filter(every, lambda part: ~F.col("open") | (part != own))
    met_by = F.transform(others, lambda part: F.struct(part.alias("a"), own.alias("b"), F.lit(True).alias("member")))
    places = F.concat(F.coalesce(asked, F.array()), met_by)
    crowded = crowded.join(searched, "band").select("doc_id", "band", own.alias("own"), "open", F.inline(places))
    crowded = crowded.withColumn("open", F.col("open") & (F.col("a") == F.col("own"))).drop("own").join(firsts, "doc_id")
    later = crowded.groupBy("band", "a", "b").applyInArrow(search_earlier(near), "doc_id long, copy_of long, likeness double")

    best = F.max_by(F.struct("copy_of", "likeness"), F.struct("likeness", -F.col("copy_of")))
    return equal.unionAll(met.unionAll(later).groupBy("doc_id").agg(best.alias("best")).select("doc_id", "best.*"))
