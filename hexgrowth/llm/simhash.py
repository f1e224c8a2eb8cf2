"""Near-duplicate documents by 64-bit SimHash, found through the Golay code.

Two fingerprints link when few bits differ.  A fingerprint is cut into three segments.  Each segment is decoded
in the perfect binary Golay code to the code words near it, at most six, so that any two segments up to two bits
apart share a code word.  Of up to four differing bits, at most one segment can hold more than two, so linked
fingerprints share code words in at least two segments: a pair of code words is a join key, and every pair that
meets under a key is verified on all its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.llm.text import connected_groups, stored, words

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Where each segment starts, and its length in bits (at most 23, the length of the code).
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

#: Groups under one key of up to so many fingerprints are compared by shifting columns, larger ones by search.
SMALL_GROUP = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if it is in over half of their hashes."""
    ws = words(text)
    if not ws:
        return 0
    shingles = map(b" ".join, zip(*(ws[i:] for i in range(shingle_words)))) if len(ws) >= shingle_words else [b" ".join(ws)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, "i8")
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def remainder(value: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials on division by the generator: 0 for a code word."""
    value = value.copy()
    for shift in range(11, -1, -1):
        value ^= np.where(value >> (shift + 11) & 1, GENERATOR << shift, 0)
    return value


def near_errors() -> np.ndarray:
    """For each of the 2048 remainders, up to six error patterns that lead to the nearest code words; -1 fills up.

    A word within two bits of a code word has that one alone.  One that is three bits off also has the five code
    words four bits off, which a single further wrong bit can bring within three.
    """
    found = np.full((2048, 6), -1, "i8")
    filled = np.zeros(2048, "i8")
    weight = np.full(2048, 9)
    for size in range(5):
        places = np.array(list(combinations(range(23), size)), "i8").reshape(comb(23, size), size)
        for pattern, rest in zip(patterns := (1 << places).sum(axis=1), remainder(patterns)):
            if size < 4 or weight[rest] == 3:
                found[rest, filled[rest]] = pattern
                filled[rest] += 1
                weight[rest] = min(weight[rest], size)
    return found


def golay_keys(prints: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Join keys of unsigned fingerprints, 108 columns: segment pair and two code word numbers; -1 for none."""
    numbers = []
    for start, length in SEGMENTS:
        segment = (prints >> np.uint64(start)).astype("i8") & ((1 << length) - 1)
        near = errors[remainder(segment)]
        numbers.append(np.where(near < 0, -1, (segment[:, None] ^ near) >> 11))
    keys = []
    for pair, (a, b) in enumerate(combinations(numbers, 2)):
        a, b = a[:, :, None], b[:, None, :]
        keys.append(np.where((a < 0) | (b < 0), -1, pair << 24 | a << 12 | b).reshape(len(prints), -1))
    return np.concatenate(keys, axis=1)


def tree_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what any links within ``max_bits`` connect, one less than its members for each group."""
    found, rest = [], np.arange(len(prints))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            reached += (new := rest[near]).tolist()
            found += [(at, b) for b in new]
            rest = rest[~near]
    return found


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``fingerprint``, long) that differ in up to 4 bits.

    Within a key whose fingerprints crowd together, only links that keep them connected are returned, so the
    result grows in proportion to the fingerprints and not with the square of a group.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys reach fingerprints up to 4 bits apart")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = near_errors()
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                column = batch.column(0).slice(at, 10_000).to_numpy()
                found = golay_keys(column.view("u8"), errors)
                row, place = np.nonzero(found >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(found[row, place].astype("i4")), pa.array(column[row])], ["key", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(key: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[begins, len(key)])
            small = np.repeat(sizes <= SMALL_GROUP, sizes)
            a, b = [], []
            for shift in range(1, min(SMALL_GROUP, sizes.max())):
                met = (key[shift:] == key[:-shift]) & small[shift:]
                met &= np.bitwise_count(own[shift:] ^ own[:-shift]) <= max_bits
                a.append(own[:-shift][met])
                b.append(own[shift:][met])
            for at in np.flatnonzero(sizes > SMALL_GROUP):
                group = own[begins[at] : begins[at] + sizes[at]]
                pairs = np.array(tree_links(group, max_bits), "i8").reshape(-1, 2)
                a.append(group[pairs[:, 0]])
                b.append(group[pairs[:, 1]])
            both = [np.concatenate([*x, np.zeros(0, "u8")]).view("i8") for x in (a, b)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in both], ["a", "b"])

        key, own = np.zeros(0, "i4"), np.zeros(0, "u8")
        for batch in batches:  # a key's rows may go on in the next batch
            key = np.concatenate([key, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy().view("u8")])
            if whole := int(np.searchsorted(key, key[-1])) if len(key) else 0:
                yield near(key[:whole], own[:whole])
                key, own = key[whole:], own[whole:]
        if len(key):
            yield near(key, own)

    keyed = prints.select("fingerprint").distinct().mapInArrow(keys, "key int, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per document ``(doc_id, text)``; other columns are ignored.

    ``component_id`` is the least ``doc_id`` that can be reached over links.  A text with fewer words than a
    shingle is one shingle; NULL and blank texts have fingerprint 0, which links like any other.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, "u8").view("i8"))], ["doc_id", "fingerprint"])

    prints = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = stored(prints.mapInArrow(prints_of, "doc_id long, fingerprint long"))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_groups(fingerprint_links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    firsts = firsts.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(firsts.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
