"""Packing tokenised examples into fixed-length training sequences under several limits at once.

Vector bin packing: a sequence has room for so many tokens, segments and loss-bearing tokens.  The next piece
is the one whose demands point most nearly along the room that is left (the largest dot product of both).
When no whole piece fits, one is cut to fill the sequence.  Every task packs the examples that it reads, so
nothing is shuffled and a repeated task gives the same sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most tokens, segments and loss-bearing tokens of a sequence.
LIMITS = (2048, 128, 2048)

#: No cut leaves a shorter piece in a sequence, except in those split at powers of two.
SHORTEST_CUT = 16

#: Examples that a task holds back to choose from.
POOL = 512

#: Words whose ids a Python worker remembers, about.
REMEMBERED = 300_000

PIECES = "doc_id long, start long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"

#: The character by which byte-level vocabularies write each byte: itself if it prints, else one from U+0100 on.
PRINTS = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTS)}

class WordIds(dict):
    """The ids of each word, tokenised when it is first asked for.

    Runs of letters go straight to the model, which is several times faster than the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0100"):
            lower = letters.lower()
            if lower != word:
                found = self[lower] + self[word[len(letters) :]]
            else:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                found = b"".join([p.id.to_bytes(4, "little") for p in self.tokenize(spelled)])
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found


#: Marks that may follow a word; the tokenizer parts them from it and keeps a run of them together.
MARKS = ".,;:!?%&#*$"

_known: dict[str, WordIds] = {}


def token_ids(texts: list[str], tokenizer_file: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers.

    The tokenizer must be a lower-casing byte-level one that splits at white space: each word is then tokenised
    once and remembered, which gives the ids of the whole text.
    """
    if tokenizer_file not in _known:
        _known[tokenizer_file] = WordIds(tokenizer_file)
    known = _known[tokenizer_file]
    if len(known) > REMEMBERED:
        known.clear()
    split = (t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts)
    return [b"".join(map(known.__getitem__, words)) for words in split]


class Packer:
    """Packs pieces ``(doc_id, start, ids, loss_from, doc_tokens)``; ids from position ``loss_from`` on bear loss."""

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits, self.next_id = np.array(limits, float), first_id
        self.pool: list[tuple] = []
        self.needs = np.zeros((0, 3))
        self.rows: list[tuple] = []

    @staticmethod
    def need(piece: tuple) -> tuple[int, int, int]:
        _, start, ids, loss_from, _ = piece
        n = len(ids) // 4
        return n, 1, min(n, max(0, start + n - loss_from))

    def add(self, pieces: list[tuple]) -> None:
        self.pool += pieces
        self.needs = np.concatenate([self.needs, np.array([self.need(p) for p in pieces], float).reshape(-1, 3)])

    def take(self, i: int, room: np.ndarray) -> tuple:
        """Piece ``i``, or as much of it as there is room for; the rest stays in the pool."""
        piece = doc_id, start, ids, loss_from, doc_tokens = self.pool[i]
        length = int(min(len(ids) // 4, room[0], max(0, loss_from - start) + room[2]))
        if 4 * length < len(ids):
            piece = doc_id, start, ids[: 4 * length], loss_from, doc_tokens
            self.pool[i] = doc_id, start + length, ids[4 * length :], loss_from, doc_tokens
            self.needs[i] = self.need(self.pool[i])
        else:
            self.pool[i], self.needs[i] = self.pool[-1], self.needs[-1]
            self.pool.pop()
            self.needs = self.needs[:-1]
        return piece

    def fill(self) -> None:
        """Pack one sequence from the pool."""
        room, chosen = self.limits.copy(), []
        while self.pool and room.min() > 0:
            fits = (self.needs <= room).all(axis=1)
            if room[1] == 1 or not fits.any():  # the last segment, or a cut: the longest piece fills most
                if chosen and not fits.any() and room[0] < SHORTEST_CUT:
                    break
                best = int(self.needs[:, 0].argmax())
            else:
                best = int(np.where(fits, (self.needs / self.limits) @ (room / self.limits), -1).argmax())
            piece = self.take(best, room)
            room -= self.need(piece)
            chosen.append(piece)
        self.close(chosen, int(self.limits[0] - room[0]))

    def close(self, chosen: list[tuple], length: int) -> None:
        """Number the sequence; one that is far from full is split at powers of two, which need no padding."""
        full = int(self.limits[0])
        sizes = [full] if full - length < SHORTEST_CUT else [1 << b for b in range(full.bit_length(), -1, -1) if length >> b & 1]
        offset = 0
        for doc_id, start, ids, loss_from, doc_tokens in chosen:
            while ids:
                part = ids[: 4 * (sizes[0] - offset)]
                piece = doc_id, start, part, loss_from, doc_tokens
                self.rows.append((doc_id, start, part, self.need(piece)[2], doc_tokens, self.next_id, offset))
                start, ids, offset = start + len(part) // 4, ids[len(part) :], offset + len(part) // 4
                if offset == sizes[0]:
                    self.next_id, offset = self.next_id + 1, 0
                    sizes = sizes[1:] or [full]
        self.next_id += offset > 0


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    limits: tuple[int, int, int] = LIMITS,
) -> DataFrame:
    """Pack all examples ``(doc_id, text[, prompt])`` into sequences; one row per piece.

    An example's ids are those of its ``prompt``, if there is such a column, which bear no loss, those of its
    ``text``, and ``end_id``.  A NULL text or prompt counts as empty, so an empty example is its end id alone.
    Other columns are ignored; repeated rows are packed as often as they come.  ``start`` is the piece's place
    in its example, ``offset`` that in its sequence, ``ids`` its ids as little-endian unsigned 32-bit integers.
    Sequences have ``limits[0]`` tokens (a power of two) less some padding, or are a smaller power of two long.
    """
    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit("")
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in PIECES.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 36)

        def rows() -> Iterator[pa.RecordBatch]:
            if packer.rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*packer.rows), schema)], schema=schema)
                packer.rows = []

        for batch in batches:
            for at in range(0, batch.num_rows, POOL):
                doc_ids, prompts, texts = (c.to_pylist() for c in batch.slice(at, POOL).columns)
                before, after = token_ids(prompts, tokenizer_file), token_ids(texts, tokenizer_file)
                packer.add([(d, 0, p + t + end, len(p) // 4, len(p + t) // 4 + 1) for d, p, t in zip(doc_ids, before, after)])
                while len(packer.pool) > POOL:
                    packer.fill()
                yield from rows()
        while packer.pool:
            packer.fill()
        yield from rows()

    columns = [F.col("doc_id").cast("long"), F.coalesce(prompt, F.lit("")), F.coalesce("text", F.lit(""))]
    return examples.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))).mapInArrow(pack, PIECES)
