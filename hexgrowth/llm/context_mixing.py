"""Predicting text bit by bit with online logistic context mixing.

A document is a run of words.  Each frequent word has a code of a few bits; any other word is an escape code and then
the bits of its bytes.  Each bit is predicted from several hashed contexts: the words before it in the document, or
the bytes before it in a spelled word.  A gate, how many of the contexts have been seen, picks the weights that combine
the predictions.  The weights are learned online, and so is a last refinement of the mixed chance by what came true
when it was given before.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of context for each predictor of a spelled word.
ORDERS = (1, 2, 3, 4, 5, 6)

#: Least and most slots of a predictor's table, as powers of two.
LEAST_SLOTS, MOST_SLOTS = 16, 20

#: Bytes of words that are handled at once, and between two updates of the weights.
AT_ONCE, UPDATED = 40_000, 4_000

RATE, PASSES, REFINED_SHARE, STEPS = 0.2, 6, 0.5, 33

#: Hashed contexts of a word's code: the word before, the two before, the last common word, which tells the language.
CONTEXTS = 3

#: A word is common if its code has at most so many bits.
COMMON_BITS = 8

#: Tokens of running text that are handled at once, and between two updates of the weights.
TOKENS_AT_ONCE, TOKENS_UPDATED = 4_000, 1_000

#: Longer documents are read in pieces of so many tokens, each without the words before it.
LONGEST = 50_000

#: The code of the words that have none of their own.
ESCAPE = 0


def portions(words: list[bytes], at_once: int = AT_ONCE) -> Iterator[list[bytes]]:
    """The words in lists of about ``at_once`` bytes."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word) + 1
        if size >= at_once:
            yield part
            part, size = [], 0
    if part:
        yield part


def table_slots(bits: int) -> int:
    """Slots of a predictor's table that learns from so many bits."""
    return 1 << min(MOST_SLOTS, max(LEAST_SLOTS, int(bits).bit_length()))


def contexts(words: list[bytes], slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each bit of the words, each closed by a line end: its slot for each order, the bit; and where words begin."""
    letters = np.frombuffer(b"\n".join(words) + b"\n", "u1").astype("u8")
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
    first = np.zeros(len(letters), bool)
    first[starts] = True
    before, history = np.roll(letters, 1) + np.uint64(1), [np.zeros(len(letters), "u8")]
    for _ in range(max(ORDERS)):
        longer = np.roll(history[-1], 1) * np.uint64(0x100000001B3) + before
        history.append(np.where(first, np.uint64(0), longer))
    shifts = np.arange(8, dtype="u8")
    nodes = (np.uint64(1) << shifts) | (letters[:, None] >> (np.uint64(8) - shifts))
    shift = np.uint64(65 - slots.bit_length())
    found = [((history[o][:, None] * np.uint64(256) + nodes) * np.uint64(0x9E3779B97F4A7C15)) >> shift for o in ORDERS]
    bits = (letters[:, None] >> (np.uint64(7) - shifts)) & np.uint64(1)
    return np.array(found).reshape(len(ORDERS), -1).astype("i8"), bits.ravel().astype("i8"), starts * 8


def bit_counts(words: list[bytes], slots: int) -> np.ndarray:
    """How often each bit value came in each slot of each predictor: an array of orders, slots and two values."""
    counts = np.zeros((len(ORDERS), 2 * slots), "u4")
    for part in portions(words):
        found, bits, _ = contexts(part, slots)
        for order, at in enumerate(found):
            np.add.at(counts[order], 2 * at + bits, np.uint32(1))
    return counts.reshape(len(ORDERS), slots, 2)


class Mixer:
    """Chance of bits from counts by context and online training on further parts, which ``contexts`` turns into slots."""

    def __init__(self, counts: np.ndarray, training: Iterable, more: int = 0):
        self.leaning = np.log((counts[..., 1] + 0.4) / (counts[..., 0] + 0.4)).astype("f4")
        n = len(counts) + more
        self.weights = np.full((n + 1, n), 1.5 / n)
        middle = 1 / (1 + np.exp(-np.linspace(-12, 12, STEPS)))
        self.outcomes = np.stack([20 * (1 - middle), 20 * middle], axis=1)[None].repeat(n + 1, axis=0)
        parts = []  # kept for all passes, so in few bytes
        for part in training:
            inputs, gate, bits, _ = self.inputs(part)
            parts.append((inputs, gate.astype("u1"), bits.astype("i1")))
        for turn, (inputs, gate, bits) in itertools.product(range(PASSES), parts):
            mixed = self.mix(inputs, gate)
            if turn == PASSES - 1:
                np.add.at(self.outcomes, (gate, self.step(mixed), bits), 1)
            error = bits.astype("i8") - 1 / (1 + np.exp(-mixed))
            for g in range(len(self.weights)):
                if (own := gate == g).any():
                    self.weights[g] += RATE * (inputs[:, own] @ error[own]) / (own.sum() + 50)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "leaning": self.leaning.astype("f2")}  # half the bytes to send

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, leaning=state["leaning"].astype("f4"))

    def contexts(self, part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raise NotImplementedError

    def inputs(self, part) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        slots, bits, starts = self.contexts(part)
        inputs = np.stack([table[at] for table, at in zip(self.leaning, slots)])
        return inputs, np.count_nonzero(inputs, axis=0), bits, starts

    def mix(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(gate), "f4")
        for given, weights in zip(inputs, self.weights.T.astype("f4")):
            mixed += given * weights[gate]
        return np.clip(mixed, -12, 12)

    @staticmethod
    def step(mixed: np.ndarray) -> np.ndarray:
        return np.rint((mixed + 12) * (STEPS - 1) / 24).astype("i8")

    def part_chances(self, part) -> np.ndarray:
        """Logarithm of the chance of each word of a part."""
        inputs, gate, bits, starts = self.inputs(part)
        mixed = self.mix(inputs, gate)
        refined = (REFINED_SHARE * self.outcomes[..., 1] / self.outcomes.sum(axis=2)).astype("f4").ravel()
        one = np.float32(1 - REFINED_SHARE) / (1 + np.exp(-mixed)) + refined[gate * STEPS + self.step(mixed)]
        return np.add.reduceat(np.log10(np.where(bits == 1, one, 1 - one)), starts, dtype="f8")


class Speller(Mixer):
    """Chance of a word's spelling, from bit counts and online training on further words."""

    def __init__(self, counts: np.ndarray, training: list[bytes]):
        super().__init__(counts, portions(training, UPDATED))

    def contexts(self, part: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return contexts(part, self.leaning.shape[1])

    def log10_chances(self, words: list[bytes]) -> np.ndarray:
        """Logarithm of the chance of each word among all byte strings without a line end."""
        return np.concatenate([np.zeros(0), *map(self.part_chances, portions(words))])


class Codes:
    """Huffman codes of at least two numbers from 0 on, given how often each comes: nodes of the tree and turns there."""

    def __init__(self, counts: list[int]):
        n = len(counts)
        heap = [(c, i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        parent, turn = np.zeros(2 * n, "i4"), np.zeros(2 * n, "i1")
        for node in range(n, 2 * n - 1):
            (c, left), (d, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left], parent[right], turn[right] = node, node, 1
            heapq.heappush(heap, (c + d, node))
        sums = np.concatenate([np.array(counts, "f8"), np.zeros(n - 1)])
        sides = np.zeros((n, 2))
        for i in range(2 * n - 2):
            sides[parent[i] - n, turn[i]] = sums[i]
            sums[parent[i]] += sums[i]
        self.__setstate__((parent, turn, np.log((sides[:, 1] + 0.4) / (sides[:, 0] + 0.4)).astype("f4")))

    def __getstate__(self) -> tuple[np.ndarray, ...]:
        """The tree alone is sent to the tasks."""
        return self.parent, self.turn, self.leaning

    def __setstate__(self, state: tuple[np.ndarray, ...]) -> None:
        self.parent, self.turn, self.leaning = state
        parent, turn, n = self.parent, self.turn, len(self.leaning)
        root, at, number, steps = 2 * n - 2, np.arange(n), np.arange(n), []
        while len(number := number[at != root]):
            at = at[at != root]
            steps.append((number, parent[at] - n, turn[at]))
            at = parent[at]
        numbers, nodes, turns = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(numbers, kind="stable")
        self.nodes, self.bits = nodes[order].astype("i4"), turns[order].astype("i1")
        self.length = np.bincount(numbers.astype("i8"), minlength=n)
        self.start = np.cumsum(self.length) - self.length


def text_portions(docs: Iterable[np.ndarray], at_once: int = TOKENS_AT_ONCE) -> Iterator[list[np.ndarray]]:
    """Documents, as arrays of codes, in lists of about ``at_once`` tokens."""
    part, size = [], 0
    for doc in docs:
        for at in range(0, len(doc), LONGEST):
            part.append(doc[at : at + LONGEST])
            size += len(part[-1])
            if size >= at_once:
                yield part
                part, size = [], 0
    if part:
        yield part


def text_contexts(codes: Codes, docs: list[np.ndarray], slots: int) -> tuple[np.ndarray, ...]:
    """For each bit of the documents' codes: its slot for each context, the bit, its node, its document; and where tokens begin."""
    tokens, lengths = np.concatenate(docs).astype("i8"), [len(d) for d in docs]
    doc = np.repeat(np.arange(len(docs)), lengths)
    first = np.cumsum([0, *lengths[:-1]])[doc]
    at = np.arange(len(tokens))
    word = np.r_[0, tokens + 1].astype("u8")
    before = np.where(at > first, word[at], 0)
    before_that = np.where(at > first + 1, word[np.maximum(at - 1, 0)], 0)
    common = np.maximum.accumulate(np.r_[0, np.where((codes.length[tokens] <= COMMON_BITS) & (tokens != ESCAPE), at + 1, 0)])[:-1]
    common = np.where(common > first, word[common], 0)
    prime = np.uint64(0x100000001B3)
    histories = [before + np.uint64(1), (before_that + np.uint64(1)) * prime + before, common + np.uint64(1 << 40)]
    n = codes.length[tokens]
    starts = np.cumsum(n) - n
    token = np.repeat(at, n)
    place = np.arange(len(token)) + (codes.start[tokens] - starts)[token]
    nodes, bits = codes.nodes[place].astype("u8"), codes.bits[place].astype("i8")
    mixed = nodes * np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(65 - int(slots).bit_length())
    found = [(((h * np.uint64(0x9E3779B97F4A7C15))[token] ^ mixed) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype("i8") for h in histories]
    return np.array(found), bits, nodes.astype("i8"), doc[token], starts


def text_bit_counts(codes: Codes, docs: Iterable[np.ndarray], slots: int) -> np.ndarray:
    """How often each bit value came in each slot of each context of running text."""
    counts = np.zeros((CONTEXTS, 2 * slots), "u4")
    for part in text_portions(docs):
        found, bits, *_ = text_contexts(codes, part, slots)
        for context, at in enumerate(found):
            np.add.at(counts[context], 2 * at + bits, np.uint32(1))
    return counts.reshape(CONTEXTS, slots, 2)


class Reader(Mixer):
    """Chance of each word's code in running text.

    Besides the contexts, how often all texts and the document so far took each turn at the same node predict it.
    """

    def __init__(self, codes: Codes, counts: np.ndarray, training: Iterable[np.ndarray]):
        self.codes = codes
        super().__init__(counts, text_portions(training, TOKENS_UPDATED), more=2)

    def inputs(self, part: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        slots, bits, nodes, doc, starts = text_contexts(self.codes, part, self.leaning.shape[1])
        own = doc * len(self.codes.length) + nodes
        at = np.arange(len(own))
        size = len(own).bit_length()
        keyed = np.sort(own << size | at)  # by node, then in reading order
        ordered, order = keyed >> size, keyed & ((1 << size) - 1)
        turns = bits[order]
        ones = np.cumsum(turns) - turns
        first = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], at, 0))
        one = (ones - ones[first]).astype("f4")
        inputs = np.empty((CONTEXTS + 2, len(own)), "f4")
        inputs[CONTEXTS, order] = np.log((one + np.float32(0.4)) / ((at - first) - one + np.float32(0.4)).astype("f4"))
        inputs[CONTEXTS + 1] = self.codes.leaning[nodes]
        for k, table in enumerate(self.leaning):
            inputs[k] = table[slots[k]]
        return inputs, np.count_nonzero(inputs, axis=0), bits, starts

    def log10_chances(self, docs: list[np.ndarray]) -> np.ndarray:
        """Logarithm of the chance of each token's code, for all documents in turn."""
        return np.concatenate([np.zeros(0), *map(self.part_chances, text_portions(docs))])
