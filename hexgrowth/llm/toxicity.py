"""Toxicity by the nearest labelled examples, with exact TF-IDF cosine over a block-max inverted index.

Texts are compared by all their words.  A word weighs more, the more often toxic examples have it than others
(relevance weighting), as most words say nothing about toxicity.  Examples are
kept in blocks with the largest weight of each term per block, which bounds a block's cosine; blocks that cannot reach
the nearest examples found so far are skipped.  The neighbours vote by their squared cosine, and a logistic curve turns
the votes into a chance.  The curve is fitted to examples that were left out of the index in turn.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the index is made from at most, those with the least hash of their id.
EXAMPLES = 6_000

#: Near copies with one label count as one example: those with so large a share of their different words in common.
#: They are looked for among the examples that have the same long word of least checksum.
COPY, RARE_LENGTH = 0.8, 10

NEIGHBOURS = 15
BLOCK = 32

#: Terms that more than one in so many examples has are common: they bound nothing, so they are multiplied out for
#: all examples and a group of texts at once.
COMMON, TEXTS_AT_ONCE = 16, 64

#: Blocks of greatest bound that are compared first; they set the cosine that other blocks must reach.
FIRST_BLOCKS = 4

#: Examples that must have a term for it to be indexed; one that a single example has links it to no other.
LEAST_EXAMPLES = 2

#: Examples with the usual share of toxic ones that are added to those with a term before its relevance is judged.
DOUBT = 3

#: Weight of the rate of toxic examples, beside the neighbours' votes.
PRIOR_WEIGHT = 0.3

#: How strongly the fitted curve is drawn to leaving the votes as they are; it matters for few examples.
PULL = 0.01

#: Parts of the examples that are left out in turn to fit the chances.
FOLDS = 3

#: Words whose terms a Python worker remembers.
REMEMBERED = 300_000

EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def term_of(word: str) -> str:
    """A word without punctuation around it."""
    return word if word.isalnum() else EDGES.sub("", word)


def without_copies(examples: list[tuple[int, str | None, int]]) -> list[tuple[int, str | None, int]]:
    """The first of each group of near copies that have one label."""
    kept = []
    families: dict[object, list[set[str]]] = defaultdict(list)
    for example in examples:
        ws = set((example[1] or "").lower().split())
        family = families[min((crc32(w.encode()) for w in ws if len(w) >= RARE_LENGTH), default=example[1]), example[2]]
        if not any(len(ws & other) >= COPY * len(ws | other) for other in family):
            family.append(ws)
            kept.append(example)
    return kept


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several runs, given where each starts and its length."""
    before = np.cumsum(lengths, dtype="i4") - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum(), dtype="i4")


class Terms(dict):
    """Numbers of the terms that enough examples have, looked up by word; -1 for other words."""

    def __init__(self, texts: list[str | None]):
        had = Counter(t for text in texts for t in {term_of(word) for word in set((text or "").lower().split())} if t)
        self.number = {t: i for i, t in enumerate(sorted(t for t, n in had.items() if n >= LEAST_EXAMPLES))}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.number.get(term_of(word), -1)
        return found

    def counted(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The different terms of a text in rising order, and the damped number of times that it has each."""
        found = np.array(list(map(self.__getitem__, (text or "").lower().split())), "i4")
        terms, times = np.unique(found[found >= 0], return_counts=True)
        return terms, 1 + np.log(times)


class BlockMaxIndex:
    """Labelled vectors of term weights in blocks, searched by cosine.

    ``vectors`` holds each example's terms and damped counts, ``labels`` a 1 for a toxic one and else a 0.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, terms: int):
        sizes = np.array([len(t) for t, _ in vectors], "i8")
        owner = np.repeat(np.arange(len(vectors)), sizes)
        term = np.concatenate([np.zeros(0, "i8"), *(t for t, _ in vectors)])
        times = np.concatenate([np.zeros(0), *(c for _, c in vectors)])
        every = np.bincount(term, minlength=terms)
        toxic = np.bincount(term, weights=labels[owner], minlength=terms)
        usual = (labels.sum() + 1) / (len(labels) + 2)
        toxic_rate = (toxic + DOUBT * usual) / (labels.sum() + DOUBT)
        other_rate = (every - toxic + DOUBT * (1 - usual)) / ((1 - labels).sum() + DOUBT)
        relevance = np.log2(2 + np.maximum(toxic_rate / other_rate - 1, 0))
        self.weight = (np.log((1 + len(vectors)) / (1 + every)) + 1) * relevance
        self.rate = (labels.sum() + 1) / (len(labels) + 20)  # one toxic in twenty to begin with

        value = times * self.weight[term]
        value /= np.sqrt(np.bincount(owner, weights=value**2, minlength=len(vectors)))[owner]
        heaviest = np.full(len(vectors), -1)
        rising = np.lexsort((value, owner))
        heaviest[owner[rising]] = term[rising]  # the last one written is the heaviest
        self.order = np.lexsort((np.arange(len(vectors)), heaviest))  # alike examples share blocks
        self.labels = labels[self.order]
        place = np.empty(len(vectors), "i8")
        place[self.order] = np.arange(len(vectors))

        # postings by term and place; each run of one term in one block has its largest value
        rising = np.lexsort((place[owner], term))
        term, self.place, self.value = term[rising], place[owner][rising].astype("i4"), value[rising].astype("f4")
        block = self.place // BLOCK
        starts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])][: len(term)])
        self.run_start = np.r_[starts, len(term)].astype("i4")
        self.run_block = block[starts].astype("i4")
        self.run_most = np.maximum.reduceat(self.value, starts) if len(starts) else np.zeros(0, "f4")
        self.first_run = np.searchsorted(term[starts], np.arange(terms + 1)).astype("i4")

        self.common = np.flatnonzero(every > len(vectors) / COMMON)
        self.column = np.full(terms, -1, "i4")
        self.column[self.common] = np.arange(len(self.common))

    @cached_property
    def common_values(self) -> np.ndarray:
        """Values of the common terms in all examples; made where it is used, not sent."""
        values = np.zeros((len(self.common), len(self.labels)), "f4")
        for row, term in zip(values, self.common):
            own = slice(self.run_start[self.first_run[term]], self.run_start[self.first_run[term + 1]])
            row[self.place[own]] = self.value[own]
        return values

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the places of the examples with the greatest cosines above 0, and these; ties go to the earlier place."""
        weighted = [times * self.weight[terms] for terms, times in texts]
        weighted = [w / max(math.sqrt(w @ w), 1e-12) for w in weighted]
        common = np.zeros((len(texts), len(self.common)), "f4")
        for row, (terms, _), weights in zip(common, texts, weighted):
            own = self.column[terms] >= 0
            row[self.column[terms[own]]] = weights[own]
        for cosines, (terms, _), weights in zip(common @ self.common_values, texts, weighted):
            rare = self.column[terms] < 0
            yield self.nearest_with(cosines, terms[rare], weights[rare])

    def nearest_with(self, cosines: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of a text, given what common terms add to every cosine, and its other terms."""
        first = self.first_run[terms]
        count = self.first_run[terms + 1] - first
        runs, weights = spans(first, count), np.repeat(weights, count)
        blocks = self.run_block[runs]
        edges = np.arange(0, len(cosines), BLOCK)
        bounds = np.maximum.reduceat(cosines, edges) + np.bincount(blocks, weights=weights * self.run_most[runs], minlength=len(edges))
        done, chosen, least = np.zeros(len(edges), bool), np.zeros(len(edges), bool), 0.0
        chosen[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        for _ in range(2):
            own = chosen[blocks]
            begin = self.run_start[runs[own]]
            length = self.run_start[runs[own] + 1] - begin
            at = spans(begin, length)
            cosines = cosines + np.bincount(self.place[at], weights=np.repeat(weights[own], length) * self.value[at], minlength=len(cosines))
            done |= chosen
            compared = cosines[np.repeat(done, BLOCK)[: len(cosines)]]
            if len(compared) > NEIGHBOURS:
                least = np.partition(compared, -NEIGHBOURS)[-NEIGHBOURS]
            chosen = (bounds >= least - 1e-6) & ~done
        found = np.flatnonzero((cosines >= least) & (cosines > 0) & np.repeat(done, BLOCK)[: len(cosines)])
        found = found[np.lexsort((found, -cosines[found]))][:NEIGHBOURS]
        return found, cosines[found]

    def votes(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray]]:
        """For each text the share of votes for toxic, and the toxic ones among its nearest examples, nearest first."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            for near, cosines in self.nearest(texts[at : at + TEXTS_AT_ONCE]):
                votes = cosines**2
                share = (votes @ self.labels[near] + PRIOR_WEIGHT * self.rate) / (votes.sum() + PRIOR_WEIGHT)
                yield float(share), self.order[near[self.labels[near] == 1]]


def log_odds(share: float | np.ndarray) -> float | np.ndarray:
    return np.log(share / (1 - share))


def fitted_curve(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Offset and slope of the logistic curve from log odds to labels, drawn a little to leaving them as they are."""
    inputs, start = np.stack([np.ones(len(odds)), odds], axis=1), np.array([0.0, 1.0])
    curve = start
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (labels - chance) - PULL * (curve - start)
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + PULL * np.eye(2), slope)
        curve = curve + np.clip(step, -1, 1)
    return curve


class ToxicityModel:
    """Scores texts by labelled examples ``(id, text, label)``."""

    def __init__(self, examples: list[tuple[int, str | None, int]]):
        examples = without_copies(examples)
        self.ids, labels = [e[0] for e in examples], np.array([e[2] for e in examples], float)
        self.terms = Terms([e[1] for e in examples])
        vectors = [self.terms.counted(e[1]) for e in examples]
        self.terms.clear()
        fold, odds = np.empty(len(examples), "i8"), np.zeros(len(examples))
        mixed = np.random.default_rng(0).permutation(len(examples))
        fold[np.lexsort((mixed, labels))] = np.arange(len(examples)) % FOLDS  # each has its share of either label
        for k in range(FOLDS):
            rest = BlockMaxIndex([v for v, f in zip(vectors, fold) if f != k], labels[fold != k], len(self.terms.number))
            odds[fold == k] = [log_odds(share) for share, _ in rest.votes([v for v, f in zip(vectors, fold) if f == k])]
        self.curve = fitted_curve(odds, labels)
        self.index = BlockMaxIndex(vectors, labels, len(self.terms.number))

    def scores(self, texts: Iterator[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text its chance from 0 to 1 to be toxic, and the toxic examples nearest to it."""
        for share, toxic in self.index.votes([self.terms.counted(text) for text in texts]):
            chance = 1 / (1 + math.exp(-(self.curve[0] + self.curve[1] * log_odds(share))))
            yield chance, [self.ids[i] for i in toxic[:3]]


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Score every document ``(doc_id, text)``: one row ``(doc_id, score, evidence)``, other columns ignored.

    ``labels`` holds ``(doc_id, toxic)`` for some documents; those with a NULL label are left out, and up to
    ``examples`` of the others make the index.  A text without any term of the index, as an empty or NULL one,
    is scored by the rate of toxic examples alone.  ``evidence`` lists up to three toxic examples nearest to it.
    """
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    model = ToxicityModel(sorted(((r["doc_id"], r["text"], r["label"]) for r in rows), key=lambda r: (r[0], r[2])))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = zip(*shared.value.scores(t.as_py() for t in batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double, evidence array<long>")
