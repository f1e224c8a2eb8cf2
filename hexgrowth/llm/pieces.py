"""SentencePiece encoding that knows where each piece comes from, and decoding.

A text is first normalised: at every place the longest prefix that the model's compiled character map holds is
replaced, and each new character remembers the bytes of the original that it stands for.  Byte-pair merges then join
characters into pieces, and a piece's span runs from the source of its first character to that of the next piece's.
Merges never cross certain places, such as the start of a word, so each distinct stretch between them is encoded
once in a Python worker and remembered.
"""

from __future__ import annotations

import codecs
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The character that stands for a space.
SPACE = "▁"

#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6

#: Stretches that a Python worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 300_000, 64

#: The cost of joining two pieces that make no other.
NEVER = float("inf")

#: Texts that are encoded and handed on at once.
TEXTS = 256


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, data[at : at + size]
            at += size


def compiled_rules(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map: a double-array trie over UTF-8, then the new texts.

    A unit of the trie holds its label in the low byte, whether a value follows in bit 8, and from bit 10 on the
    offset to its children, in steps of 256 if bit 9 is set.
    """
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    offsets = (units >> 10) << ((units & 512) >> 6)
    labels, rules, open_nodes = np.arange(1, 256), {}, [(0, b"")]
    while open_nodes:
        node, key = open_nodes.pop()
        first = node ^ int(offsets[node])
        if units[node] & 256 and key:
            start = int(units[first]) & 0x7FFFFFFF
            rules[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
        children = first ^ labels
        children = children[children < len(units)]
        found = (units[children] & 0x800000FF) == (children ^ first)
        open_nodes += [(int(c), key + bytes([int(c) ^ first])) for c in children[found]]
    return rules


class Normaliser:
    """Rewrites a text by a character map and marks its spaces, and says which byte every new character comes from."""

    def __init__(self, settings: dict):
        self.rules = compiled_rules(settings.get(2, b""))
        self.prefix, self.trim, self.mark = settings.get(3, 1), settings.get(4, 1), settings.get(5, 1)
        firsts = "".join(sorted({re.escape(k[0]) for k in self.rules}))
        self.mapped = re.compile(f"[{firsts}]") if firsts else None
        self.longest = max(map(len, self.rules), default=0)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The new text and, for each of its characters and its end, the byte of ``text`` where the source starts."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        starts = np.zeros(len(points) + 1, np.int64)
        np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), out=starts[1:])
        if self.mapped:
            text, starts = self.replaced(text, starts)
        if self.trim:
            text, starts = self.trimmed(text, starts)
        if not text:
            return "", starts[-1:]
        if self.prefix:
            text, starts = " " + text, np.concatenate([starts[:1], starts])
        return (text.replace(" ", SPACE) if self.mark else text), starts

    def replaced(self, text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
        parts, sources, done = [], [], 0
        for found in self.mapped.finditer(text):
            at = found.start()
            if at < done:
                continue  # inside an earlier match
            for end in range(min(len(text), at + self.longest), at, -1):
                new = self.rules.get(text[at:end])
                if new is not None:
                    parts += [text[done:at], new]
                    sources += [starts[done:at], np.repeat(starts[at], len(new))]
                    done = end
                    break
        return "".join(parts) + text[done:], np.concatenate([*sources, starts[done:]])

    def trimmed(self, text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
        """Without spaces at both ends and after other spaces; at the end, their mark counts as a space."""
        body = text.lstrip(" ")
        first = len(text) - len(body)
        body = body.rstrip(" " + SPACE if self.mark else " ")
        starts = starts[first : first + len(body) + 1]
        space = np.frombuffer(body.encode("utf-32-le"), "<u4") == 32
        keep = np.ones(len(body) + 1, bool)
        keep[1:-1] = ~(space[1:] & space[:-1]) if len(body) > 1 else keep[1:-1]
        return re.sub("  +", " ", body), starts[keep]


class PieceModel:
    """A byte-pair model read from its file's bytes."""

    def __init__(self, data: bytes):
        self.texts, self.kinds, scores, settings, training = [], [], [], {}, {}
        for field, value in message_fields(data):
            if field == 1:
                piece = dict(message_fields(value))
                self.texts.append(piece[1].decode())
                self.kinds.append(piece.get(3, NORMAL))
                scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            elif field == 2:
                training = dict(message_fields(value))
            elif field == 3:
                settings = dict(message_fields(value))
        if training.get(3) != 2 or USER_DEFINED in self.kinds or training.get(24):
            raise ValueError("only byte-pair models without user-defined pieces and with leading space marks are supported")
        self.normalise = Normaliser(settings)
        normal = {t: i for i, t in enumerate(self.texts) if self.kinds[i] == NORMAL}
        self.codes = {t: i.to_bytes(4, "little") for t, i in normal.items()}
        self.costs = {t: -scores[i] for t, i in normal.items()}
        self.unknown = self.kinds.index(UNKNOWN)
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if self.kinds[i] == BYTE}
        joined = {c for t in normal if len(t) > 1 for c in t}
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        inside = any(SPACE in t.lstrip(SPACE) for t in normal)  # then merges can cross the starts of words
        self.stretches = re.compile(rf"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+" if alone and not inside else r"(?s).+")
        self.known: dict[str, bytes] = {}
        self.lengths = np.array([len(t) if kind == NORMAL else 1 for t, kind in zip(self.texts, self.kinds)])
        self.continues = np.zeros(len(self.texts), bool)
        self.continues[[i for b, i in self.bytes.items() if 0x80 <= b < 0xC0]] = True
        self.outputs = [self.output(i) for i in range(len(self.texts))]

    def merged(self, text: str) -> list[str]:
        """The pieces of a stretch: the neighbours of the least cost are joined, the first of equals, while any can be."""
        if len(text) > LONGEST:
            return self.merged_by_heap(text)
        pieces, cost = list(text), self.costs.get
        costs = [cost(a + b, NEVER) for a, b in zip(text, text[1:])]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            pieces[i] += pieces.pop(i + 1)
            del costs[i]
            if i < len(costs):
                costs[i] = cost(pieces[i] + pieces[i + 1], NEVER)
            if i:
                costs[i - 1] = cost(pieces[i - 1] + pieces[i], NEVER)
        return pieces

    def merged_by_heap(self, text: str) -> list[str]:
        """:meth:`merged` for long stretches, where looking through all costs at each step would take too long."""
        pieces, after, before = list(text), [*range(1, len(text)), -1], [-1, *range(len(text) - 1)]
        pairs: list[tuple[float, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (cost := self.costs.get(pieces[left] + pieces[right])) is not None:
                heapq.heappush(pairs, (cost, left, len(pieces[left]) + len(pieces[right])))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while pairs:
            _, left, size = heapq.heappop(pairs)
            right = after[left]
            if not pieces[left] or right < 0 or len(pieces[left]) + len(pieces[right]) != size:
                continue  # one of the two has been joined with another since
            pieces[left] += pieces[right]
            pieces[right] = ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in pieces if p]

    def stretch(self, text: str) -> bytes:
        """Ids of a stretch, remembered unless it is long."""
        found = b"".join([self.codes.get(p) or self.spelled(p) for p in self.merged(text)])
        if len(text) <= LONGEST:
            self.known[text] = found
        return found

    def spelled(self, letter: str) -> bytes:
        """Ids of the bytes of a character that is no piece."""
        ids = [self.bytes[b] for b in letter.encode()] if self.bytes else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the byte where each piece's source starts, with the end of the last one."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        normal, starts = self.normalise(text)
        known = self.known.get
        ids = np.frombuffer(b"".join([known(s) or self.stretch(s) for s in self.stretches.findall(normal)]), "<i4")
        steps = self.lengths[ids]
        inside = np.flatnonzero(self.continues[ids])
        steps[inside[inside > 0] - 1] = 0  # a character's bytes stand for it together, with the last one
        if not self.bytes:
            ids, steps = self.one_unknown(ids, steps)
        return ids, starts[np.concatenate([[0], np.cumsum(steps)])]

    def one_unknown(self, ids: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring unknown characters as a single piece."""
        unknown = ids == self.unknown
        first = ~(unknown & np.concatenate([[False], unknown[:-1]])) if len(ids) else unknown
        return ids[first], np.add.reduceat(steps, np.flatnonzero(first)) if len(ids) else steps

    def output(self, i: int) -> bytes:
        """What a piece stands for in a decoded text."""
        if self.kinds[i] == BYTE:
            return bytes([int(self.texts[i][3:5], 16)])
        return {CONTROL: "", UNKNOWN: " ⁇ "}.get(self.kinds[i], self.texts[i].replace(SPACE, " ")).encode()

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, less the space that encoding puts first; bytes that are no character become U+FFFD."""
        text = b"".join(map(self.outputs.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if self.kinds[i] != CONTROL), None)
        leads = first is not None and self.kinds[first] == NORMAL and self.texts[first].startswith(SPACE)
        return text[1:] if leads and (self.normalise.prefix or self.normalise.trim) else text


codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))

_models: dict[str, PieceModel] = {}


def shared_model(file: str) -> PieceModel:
    """The model in ``file``, read once by each Python worker."""
    if file not in _models:
        with open(file, "rb") as data:
            _models[file] = PieceModel(data.read())
    return _models[file]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """One row ``(doc_id, ids, starts)`` for each row of ``docs``, encoded as the SentencePiece library does.

    ``starts`` has the byte of the UTF-8 text where each piece's source starts and, last, where that of the last
    piece ends, so piece i stands for the bytes from ``starts[i]`` to ``starts[i + 1]``.  Of the pieces that spell a
    single character byte by byte only the last stands for it.  A NULL text counts as empty and has no pieces.
    Repeated rows are encoded as often as they come; other columns are ignored.  ``model_file`` is a byte-pair model
    that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model(model_file)

        def lists(arrays: list[np.ndarray]) -> pa.Array:
            ends = np.cumsum([0, *map(len, arrays)]).astype("<i4")
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype("<i4")))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                found = [model.encode(t) for t in part.column(1).to_pylist()]
                columns = [part.column(0), lists([f[0] for f in found]), lists([f[1] for f in found])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded``, which has a column ``ids``, with the decoded ``text``; NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids, sizes = part.column("ids").flatten().to_numpy().tolist(), part.column("ids").value_lengths().fill_null(0)
                ends = np.cumsum(sizes.to_numpy()).tolist()
                texts = [model.decode(ids[start:end]) for start, end in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    rest = encoded.drop("text")
    return rest.mapInArrow(decode, StructType([*rest.schema.fields, StructField("text", StringType())]))
