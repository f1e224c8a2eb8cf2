"""Finding passages of benchmark items in documents, also after small edits.

Windows of an item's size are embedded by random walks that turn edit distance into Hamming distance.  A window and
an item that agree in one of many samples of the embedding are verified by their exact edit distance.  Windows are
embedded where a text shares enough runs of characters with an item, in nearly the item's order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgrowth.llm.edit_embedding import digits
from hexgrowth.llm.text import words

#: Shorter items are no evidence: their words come together by chance.
SHORTEST = 8

#: A passage matches if its edit distance is at most this part of the item's length.
MOST_EDITS = 0.2

#: Characters in a run, and the runs that a window shares with an item at least, as a part of the item's length.
#: With a fifth of an item's characters edited at random, 98 of 100 items keep more.  The length is a power of two.
RUN, LEAST_SHARED = 8, 0.1

#: Independent walks, and digits in a sample: each walk gives 32 samples.
WALKS, SAMPLE = 6, 4

#: A verified passage may begin so many words before or after the window that was embedded.
AROUND = 2

#: Items are looked for in blocks of about so many, which bounds what is sent to each task.
BLOCK = 20_000

#: Characters of a text that are compared with the items at once, which bounds a task's memory.
PART = 100_000


def embedded(text: str) -> np.ndarray:
    """A text's samples, one in each row; texts a few edits apart have some in common."""
    return np.concatenate([digits(text, seed) for seed in range(WALKS)]).reshape(-1, SAMPLE)


def hashed_runs(text: str) -> np.ndarray:
    """Hashes of all runs of characters in a text, in order; each step doubles the length of the runs."""
    found = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype("u8")
    if len(found) < RUN:
        return found[:0]
    length, odd = 1, 0x9E3779B97F4A7C15
    while length < RUN:
        found = found[:-length] * np.uint64(odd) + found[length:]
        length, odd = 2 * length, odd * odd % 2**64
    return (found ^ found >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def prefix_distances(a: str, b: str) -> list[int]:
    """Edit distance from ``a`` to the first 0, 1, 2 ... characters of ``b``, by bit-parallel columns."""
    if not a:
        return list(range(len(b) + 1))
    full, last, found = (1 << len(a)) - 1, 1 << (len(a) - 1), [len(a)]
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(a):
        places[c] |= 1 << i
    up, down = full, 0
    for c in b:
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        across_up, across_down = down | ~(diagonal | up) & full, up & diagonal
        found.append(found[-1] + bool(across_up & last) - bool(across_down & last))
        across_up = (across_up << 1 | 1) & full
        up = across_down << 1 & full | ~(diagonal | across_up) & full
        down = across_up & diagonal
    return found


def edit_distance(a: str, b: str) -> int:
    """Least number of inserted, deleted or replaced characters between two texts."""
    return 0 if a == b else prefix_distances(a, b)[-1]


class Items:
    """Benchmark items with what is needed to find them."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        kept = {(item_id, b" ".join(ws).decode()): None for item_id, text in items if len(ws := words(text)) >= SHORTEST}
        self.ids, self.texts = [i for i, _ in kept], [t for _, t in kept]
        self.samples = [embedded(t) for t in self.texts]
        self.lengths = np.array([len(t) for t in self.texts], "i8")
        self.most, self.least = (MOST_EDITS * self.lengths).astype("i8"), np.ceil(LEAST_SHARED * self.lengths).astype("i8")
        runs = [hashed_runs(t) for t in self.texts] or [np.zeros(0, "u8")]
        order = np.argsort(np.concatenate(runs), kind="stable")
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.place = np.concatenate([np.arange(len(r)) for r in runs])[order]
        self.runs, self.many = np.unique(np.concatenate(runs), return_counts=True)
        self.first = np.cumsum(self.many) - self.many
        bits = min(len(order).bit_length() + 5, 26)
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)  # most runs of a text are in no item, which this tells at once
        self.seen[self.runs >> self.shift] = True

    def candidates(self, text: str) -> set[tuple[int, int]]:
        """Items and the places in a text where they may begin ``(item, character)``.

        A run shared with an item says where the item would begin.  Enough different runs must say nearly the same;
        the middle one of them is taken.
        """
        runs, found = hashed_runs(text), set()
        overlap = int((self.lengths + self.most).max())
        for first in range(0, len(runs), PART):
            part = runs[first : first + PART + overlap]
            at = np.flatnonzero(self.seen[part >> self.shift])
            if len(at) < self.least.min():
                continue
            row = np.minimum(np.searchsorted(self.runs, part[at]), len(self.runs) - 1)
            same = self.runs[row] == part[at]
            at, row = at[same], row[same]
            many = self.many[row]
            entry = np.arange(many.sum()) + np.repeat(self.first[row] - np.cumsum(many) + many, many)
            item, place = self.item[entry], self.place[entry]
            begins = np.repeat(at + first, many) - place
            if len(self.agreeing(item, begins)[0]):
                enough = self.in_full_bands(item, place, begins)
                found.update(zip(*(x.tolist() for x in self.agreeing(item[enough], begins[enough]))))
        return found

    def agreeing(self, item: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where enough shared runs say nearly the same: the item and the middle one of their beginnings."""
        order = np.lexsort((begins, item))
        item, begins = item[order], begins[order]
        last = np.arange(len(item)) + self.least[item] - 1
        fits = np.flatnonzero(last < len(item))
        last = last[fits]
        near = (item[last] == item[fits]) & (begins[last] - begins[fits] <= 2 * self.most[item[fits]])
        first, last = fits[near], last[near]
        return item[first], begins[(first + last) // 2]

    def in_full_bands(self, item: np.ndarray, place: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Which shared runs lie in a band of beginnings that holds enough different runs of their item.

        Bands are twice as wide as beginnings may differ and overlap by half, so none that counts is cut.
        """
        if not len(item):
            return np.zeros(0, bool)
        band = begins // (2 * self.most[item] + 1)
        band -= band.min() - 1
        bands, places = int(band.max()) + 1, int(self.lengths.max())
        band += item * bands
        different = np.unique(np.concatenate([band, band - 1]) * places + np.tile(place, 2)) // places
        start = np.flatnonzero(np.diff(different, prepend=-1))
        full = different[start][np.diff(start, append=len(different)) >= self.least[different[start] // bands]]
        return np.isin(band, full) | np.isin(band - 1, full) if len(full) else np.zeros(len(item), bool)

    def passages(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """The items found in a text ``(item_id, edits, first word, words)``, each where its edit distance is least."""
        ws = words(text)
        joined = b" ".join(ws).decode()
        if not self.texts or not (candidates := self.candidates(joined)):
            return []
        spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), "<u4") == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
        best: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for item, word in sorted({(item, int(np.abs(starts - at).argmin())) for item, at in candidates}):
            own, length, most = self.texts[item], int(self.lengths[item]), int(self.most[item])
            end = ends[np.abs(ends - starts[word] - length).argmin()]
            if not (embedded(joined[starts[word] : end]) == self.samples[item]).all(axis=1).any():
                continue
            for start in sorted(range(max(0, word - AROUND), min(len(ws), word + AROUND + 1)), key=lambda w: abs(w - word)):
                if (item, start) in tried or best.get(item, (1,))[0] == 0:
                    continue
                tried.add((item, start))
                at = int(starts[start])
                if joined.startswith(own, at) and at + length in ends[start : start + length]:
                    best[item] = (0, start, own.count(" ") + 1)
                    continue
                distances = prefix_distances(own, joined[at : at + length + most])
                for last in range(start, int(np.searchsorted(ends, at + length + most, "right"))):
                    if (edits := distances[ends[last] - at]) <= most:
                        best[item] = min(best.get(item, (edits, start, last - start + 1)), (edits, start, last - start + 1))
        return [(self.ids[item], *place) for item, place in sorted(best.items())]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of items ``(item_id, text)`` in documents ``(doc_id, text)``; one row per document and item found.

    The columns are ``doc_id, item_id, edits`` (exact edit distance), ``first_word`` and ``n_words``.  Texts are
    compared by their words, with A-Z in lower case.  NULL and empty texts, and items of under 8 words, match
    nothing.  Different items with one id each give a row, equal ones one; so does every row of a document that
    repeats.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = max(1, -(-benchmark.count() // BLOCK))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = docs.sparkSession.sparkContext.broadcast(Items([(r[0], r[1]) for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (doc_id, *found)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for found in items.value.passages(text.as_py())
                ]
                columns = list(zip(*hits)) or [()] * 5
                names = ["doc_id", "item_id", "edits", "first_word", "n_words"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        part = texts.mapInArrow(search, "doc_id long, item_id long, edits long, first_word long, n_words long")
        found = part if found is None else found.unionAll(part)
    return found
