"""Removing lines that repeat, exactly or but for one word, across a corpus; the earliest copy stays.

Lines one word apart are found by a deletion-neighbourhood join: each line gives the hashes of itself and of itself
without each word, and lines with an equal hash are compared.  A single edit leaves one half of a line as it was.  So
only lines that share a half with another line take part, and only the words outside that half are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.llm.text import words, written

#: Shorter lines always stay: headings, list marks and single words say nothing about copying.
SHORTEST = 4

#: Shorter lines must be equal, longer ones may differ in one word.
SHORTEST_NEAR = 10


def hashed(parts: list[bytes], *seed: int) -> int:
    """64-bit hash of a run of words, as a signed number."""
    return xxhash.xxh3_64_intdigest(b" ".join(parts), hash(seed) & 0xFFFFFFFF) - 2**63


def halves(line: list[bytes]) -> list[int]:
    """Hashes of the halves that a line shares with any line one word away.

    First those that a line as long shares, or one with a word more; then those that a line with a word less shares.
    """
    found = []
    for n in (len(line), len(line) - 1):
        found += [hashed(line[: n // 2], n, 0), hashed(line[len(line) - (n - n // 2) :], n, 1)]
    return found


#: The line itself, among the variants that are wanted of it; bits 0 to 3 stand for the halves that others share.
WHOLE = 16


def neighbourhood(line: list[bytes], wanted: int) -> list[tuple[int, bool]]:
    """Hashed variants ``(variant, whole)`` of a line within one edit outside the halves that it shares.

    Lines that differ in the word at one place share the hash of the rest with that place.  A line with one word
    more shares the hash of its rest with the whole shorter line.
    """
    n = len(line)
    half, less = n // 2, (n - 1) // 2
    outside = (range(half, n), range(half), range(less, n), range(less + 1))
    replaced, deleted = ({i for k in ks if wanted >> k & 1 for i in outside[k]} for ks in ((0, 1), (2, 3)))
    found = [(hashed(line[:i] + line[i + 1 :], i + 1), False) for i in sorted(replaced)]
    found += [(v, False) for v in sorted({hashed(line[:i] + line[i + 1 :]) for i in deleted})]
    return found + [(hashed(line), True)] * (wanted >= WHOLE)


def one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one inserted, deleted or replaced word at most turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def batch(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


#: A line's number is kept with the checksum of its whole text above this bit, which tells texts with one id apart.
CHECKSUM_BIT = 32


def checksum(text: str) -> int:
    return zlib.crc32(text.encode()) & 0x7FFFFFFF


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines ``(doc_id, line)`` of documents ``(doc_id, text)`` for which an earlier copy exists.

    Earlier means a smaller document id, or a smaller line number (from 0) in the same document.  Lines are
    compared by their words, with A-Z in lower case.  Lines of under 4 words are never returned.  Different texts
    with one id come in the order of their checksums; rows repeated whole count once.
    """
    return repeated_places(docs).select("doc_id", F.col("line").bitwiseAND(2**CHECKSUM_BIT - 1).cast("int").alias("line"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """:func:`repeated_lines` with the checksum of its text in each line's number."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, lines, keys, parts = [], [], [], []
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                text = text.as_py()
                for i, line in enumerate(text.split("\n"), checksum(text) << CHECKSUM_BIT):
                    if len(ws := words(line)) >= SHORTEST:
                        ids.append(doc_id)
                        lines.append(i)
                        keys.append(xxhash.xxh3_128_digest(b" ".join(ws)))
                        parts.append(halves(ws) if len(ws) >= SHORTEST_NEAR else [])
            yield batch({"doc_id": (ids, pa.int64()), "line": (lines, pa.int64()), "key": (keys, pa.binary()), "halves": (parts, pa.list_(pa.int64()))})

    lines = written(texts.mapInArrow(split, "doc_id long, line long, key binary, halves array<long>"))
    place = F.struct("doc_id", "line")
    firsts = written(lines.groupBy("key").agg(F.min(place).alias("at"), F.first("halves").alias("halves")))
    copies = lines.join(firsts.select("key", "at"), "key").where(place != F.col("at")).select("doc_id", "line")

    parts = firsts.select("at", F.posexplode("halves").alias("k", "half"))
    shared = parts.groupBy("half").agg(F.count_if(F.col("k") < 2).alias("short"), F.count_if(F.col("k") >= 2).alias("long"))
    shared = shared.where("short > 1 OR short > 0 AND long > 0")
    wanted = F.when((F.col("k") >= 2) | (F.col("short") > 1), F.expr("shiftleft(1, k)")).otherwise(0)
    wanted = wanted.bitwiseOR(F.when((F.col("k") < 2) & (F.col("long") > 0), WHOLE).otherwise(0))
    near = parts.join(shared, "half").groupBy("at").agg(F.bit_or(wanted).alias("wanted"))
    near = near.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line", "wanted")).alias("lines"))
    near = written(near)  # its size then tells Spark whether the texts need a shuffle to meet it

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, lines, wanted, found = [], [], [], []
            for doc_id, text, picked in zip(rows.column(0).to_pylist(), rows.column(1), rows.column(2).to_pylist()):
                text = text.as_py()
                first, every = checksum(text) << CHECKSUM_BIT, text.split("\n")
                for c in picked:
                    if not 0 <= c["line"] - first < len(every):
                        continue  # a line of another text with this id
                    ids.append(doc_id)
                    lines.append(c["line"])
                    wanted.append(c["wanted"])
                    found.append(every[c["line"] - first])
            yield batch({"doc_id": (ids, pa.int64()), "line": (lines, pa.int64()), "wanted": (wanted, pa.int32()), "text": (found, pa.string())})

    near = written(texts.join(near, "doc_id").mapInArrow(chosen, "doc_id long, line long, wanted int, text string"))

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, 1000):
                part = rows.slice(at, 1000)
                out = [(v, w, d, n) for d, n, k, t in zip(*(c.to_pylist() for c in part.columns)) for v, w in neighbourhood(words(t), k)]
                variant, whole, ids, lines = map(list, zip(*out)) if out else ([], [], [], [])
                yield batch({"variant": (variant, pa.int64()), "whole": (whole, pa.bool_()), "doc_id": (ids, pa.int64()), "line": (lines, pa.int64())})

    variants = near.mapInArrow(vary, "variant long, whole boolean, doc_id long, line long")
    # among lines without a word, all but the whole line of that hash are two edits apart: they meet only the whole one
    met = variants.groupBy("variant").agg(
        F.min(place).alias("first"), F.min(F.when(F.col("whole"), place)).alias("first_whole"), F.count("*").alias("n")
    ).where("n > 1")
    earlier = F.when(F.col("whole") | F.col("first_whole").isNull(), F.col("first")).otherwise(F.col("first_whole"))
    pairs = variants.join(met, "variant").withColumn("earlier", earlier).where(F.col("earlier") < place)
    pairs = pairs.select("doc_id", "line", F.col("earlier.doc_id").alias("doc_id_2"), F.col("earlier.line").alias("line_2")).distinct()
    other = near.select(F.col("doc_id").alias("doc_id_2"), F.col("line").alias("line_2"), F.col("text").alias("text_2"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.select([0, 1]).filter(pa.array([one_edit(words(a), words(b)) for a, b in zip(*(c.to_pylist() for c in rows.columns[2:]))], pa.bool_()))

    pairs = pairs.join(near.drop("wanted"), ["doc_id", "line"]).join(other, ["doc_id_2", "line_2"]).select("doc_id", "line", "text", "text_2")
    return copies.unionAll(pairs.mapInArrow(verify, "doc_id long, line long").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` less its repeated lines; other columns stay, ``lines_dropped`` and ``lines_kept`` are added.

    No document is dropped: one whose lines all go has an empty text.  NULL texts stay NULL, with no lines.  Of
    different texts with one id each loses its own repeated lines.
    """
    gone = written(repeated_places(docs).groupBy("doc_id").agg(F.collect_set("line").alias("_gone")))
    first = F.shiftleft(F.crc32("text").bitwiseAND(0x7FFFFFFF), CHECKSUM_BIT)
    own = F.filter(F.transform("_gone", lambda line: line - first), lambda line: line.between(0, 2**CHECKSUM_BIT - 1))
    every = F.split("text", "\n")
    kept = F.filter(every, lambda x, i: ~F.array_contains("_gone", i.cast("long")))
    return (
        docs.join(gone.hint("merge"), "doc_id", "left")  # both grow with the corpus
        .withColumn("_gone", own)
        .withColumn("lines_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn("lines_dropped", F.greatest("lines_dropped", F.lit(0)))
        .withColumn("lines_kept", (F.coalesce(F.when(F.col("text").isNotNull(), F.size(every)), F.lit(0)) - F.col("lines_dropped")).cast("long"))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("_gone")
    )
