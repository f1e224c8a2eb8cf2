"""Piece encoding and decoding against the SentencePiece library: ids, spans, texts and character maps."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from hexgrowth.llm.pieces import Normaliser, PieceModel, decode_ids, encode_texts, message_fields

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Made-up texts with odd spaces, marks, scripts, control characters and a very long word.
TEXTS = [
    "", " ", "   ", "a  b", "  lead and trail  ", "line\n\nbreak\tand\r\nmore", "▁mark ▁ ▁▁", "\0\x7f\u0085 ", "é é ﬁ Ａ ㍿ ½ ™",
    "汉字和かなカナ 한국어", "👩‍👩‍👧 🇦🇺", "<s>a</s> <unk> <0x41>", "x" * 5000, "ab" * 3000 + " " * 99 + "1234567890.5e-3", "﻿bom�",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    letters = "aabcdeeiinorstt   \n.,1▁éß汉ｶﾞ́　​☃😀Ⅷ"
    return ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


def test_ids_spans_and_texts_equal_the_library(spark, library):
    texts = TEXTS + random_texts(500)
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(-1, None, None)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, FILE), FILE).collect()}
    assert len(found) == len(texts) + 1 and found[-1].ids == [] and found[-1].text == ""
    for i, text in enumerate(texts):
        pieces = library.encode(text, return_type="proto").pieces
        assert found[i].ids == [p.id for p in pieces], text
        assert found[i].text == library.decode(found[i].ids), text
        assert list(zip(found[i].starts, found[i].starts[1:])) == [(p.begin, p.end) for p in pieces], text


def test_decoding_any_ids(library):
    with open(FILE, "rb") as file:
        model = PieceModel(file.read())
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(400), rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randrange(9))]
        assert model.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
def test_character_maps_equal_the_library(rule, trim):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=trim)
    model = dict(message_fields(library.serialized_model_proto()))
    own = Normaliser(dict(message_fields(model[3])))
    assert len(own.rules) > 1000
    for text in TEXTS + random_texts(500):
        new, offsets = library.normalize(text, with_offsets=True)
        found, starts = own(text)
        assert found == new, text
        if new:
            ends = [len(text[:o].encode()) for o in offsets]
            assert starts.tolist() == ends, text
    assert own("x")[0] == "▁x"


def test_decoding_null_and_empty_ids(spark, library):
    rows = [(0, [400, 500]), (1, None), (2, []), (3, [600]), (4, None)]
    found = {r.n: r.text for r in decode_ids(spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1), FILE).collect()}
    assert found == {n: library.decode(ids or []) for n, ids in rows}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, FILE), FILE).count() == 0
