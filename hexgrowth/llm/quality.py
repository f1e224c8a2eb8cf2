"""Quality by ordinal regression on graded ratings, a cumulative-link model over hashed text.

All grades share one weight per hashed feature; ordered thresholds part the grades.  The model gives each
document its expected grade and the chance of reaching each grade, for selection by either.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rated documents that the model is fitted on at most, those with the least hash of their id.
EXAMPLES = 4_000

#: Hashed features: word shapes in the lower half, words in the upper.
FEATURES = 2**17

PASSES, RATE, SHRINK = 8, 0.5, 1e-6

#: Words whose features a Python worker remembers.
REMEMBERED = 300_000

SHAPES = ((re.compile(r"[^\W\d_]*[a-zà-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0"))

_known: dict[str, tuple[int, int]] = {}


def word_features(word: str) -> tuple[int, int]:
    """Hashed features of a word: its shape, with letters and digits collapsed, and the word in lower case."""
    shape = word
    for pattern, letter in SHAPES:
        shape = pattern.sub(letter, shape)
    half = FEATURES // 2
    return crc32(shape.encode()) % half, half + crc32(word.lower().encode()) % half


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and their weights; shapes, words and repetition count alike."""
    counts, total = Counter((text or "").split()), Counter()
    for word, n in counts.items():
        if (found := _known.get(word)) is None:
            if len(_known) >= REMEMBERED:
                _known.clear()
            found = _known[word] = word_features(word)
        total[found[0]] += n
        total[found[1]] += n
    at = np.fromiter(total.keys(), "i8", len(total))
    weight = np.fromiter(total.values(), "f8", len(total))
    shape = at < FEATURES // 2
    for part in (shape, ~shape):
        weight[part] /= max(np.sqrt((weight[part] ** 2).sum()), 1e-9)
    words = sum(counts.values())
    repeated = 1 - len(counts) / words if words else 1.0
    return np.append(at, FEATURES), np.append(weight, repeated)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel:
    """Chance that a text's grade is at least k: ``logistic(weights . features - threshold[k - 1])``."""

    def __init__(self, examples: list[tuple[str | None, int]], grades: int):
        self.weights, self.thresholds = np.zeros(FEATURES + 1), np.linspace(-1, 1, grades - 1)
        squares, threshold_squares = np.full(FEATURES + 1, 1e-2), np.full(grades - 1, 1e-2)
        rows = [(*features(text), grade) for text, grade in examples]
        order = np.random.default_rng(0)
        for _ in range(PASSES):
            for i in order.permutation(len(rows)):
                at, weight, grade = rows[i]
                reached = logistic(self.weights[at] @ weight - self.thresholds)
                # with c[k] the chance of grade k or more, the text's own grade has c[grade] - c[grade + 1]
                chance = np.concatenate([[1.0], reached, [0.0]])
                slope = chance * (1 - chance)
                own = max(chance[grade] - chance[grade + 1], 1e-6)
                pull = np.zeros(grades + 1)
                pull[grade], pull[grade + 1] = slope[grade] / own, -slope[grade + 1] / own
                step = pull.sum() * weight - SHRINK * self.weights[at]
                squares[at] += step**2
                self.weights[at] += RATE * step / np.sqrt(squares[at])
                step = -pull[1:-1]
                threshold_squares += step**2
                self.thresholds = np.sort(self.thresholds + RATE * step / np.sqrt(threshold_squares))

    def chances(self, text: str | None) -> np.ndarray:
        """Chance of reaching each grade from 1 on."""
        at, weight = features(text)
        return logistic(self.weights[at] @ weight - self.thresholds)


def grade_documents(docs: DataFrame, ratings: DataFrame, grades: int, examples: int = EXAMPLES) -> DataFrame:
    """Grade every document ``(doc_id, text)``: one row ``(doc_id, expected_grade, at_least)``, other columns ignored.

    ``ratings`` holds ``(doc_id, grade)`` with whole grades from 0 to ``grades - 1``; NULL grades are left out, and
    the model is fitted on up to ``examples`` of the others.  ``at_least[k]`` is the chance of grade ``k + 1`` or
    more.  NULL texts count as empty, which has a grade like any other text.
    """
    chosen = ratings.where("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["grade"]))
    model = docs.sparkSession.sparkContext.broadcast(OrdinalModel([(r["text"], r["grade"]) for r in rows], grades))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.chances(t.as_py()) for t in batch.column(1)]
            expected = pa.array([float(c.sum()) for c in found], pa.float64())
            chances = pa.array([c.tolist() for c in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), expected, chances], ["doc_id", "expected_grade", "at_least"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(grade, "doc_id long, expected_grade double, at_least array<double>")
