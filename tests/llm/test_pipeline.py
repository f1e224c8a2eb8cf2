"""The whole corpus pipeline over small tables of made-up texts: what each stage takes out, and what stays."""

from __future__ import annotations

import pytest

from corpus_pipeline import run
from tests.llm.test_text_operators import sentence

SCHEMA = "doc_id long, text string, lang string, n_chars long, item_id int"
TOXIC = range(0, 120, 3)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts; those that count as toxic hold a made-up word."""
    texts = {i: sentence(i, 60) + (" grobnik" * 3 if i in TOXIC else "") for i in range(120)}
    passage = sentence(5000, 30).split(" ")
    passage[10] = "edited"
    texts |= {200: texts[1], 201: sentence(201, 40) + " " + " ".join(passage), 202: None, 203: "", 204: sentence(204, 9000)}
    found = [(i, text, None if i % 7 else "en", len(text or ""), i) for i, text in texts.items()]
    return [*found, found[4], (None, sentence(300, 50), None, None, None)]


def stored_tables(spark, folder: str, rows: list[tuple]) -> str:
    labels = [(i, int(i in TOXIC)) for i in range(120)] + [(1, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    benchmark = spark.createDataFrame([(1, sentence(5000, 30)), (2, None)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_takes_out_what_its_stages_find(spark, tmp_path, rows):
    pieces = run(spark, stored_tables(spark, str(tmp_path), rows)).collect()
    clean = {i for i in range(120) if i not in TOXIC}
    # 200 is a copy, 201 holds a benchmark passage, and the empty 203 is a copy of the NULL text
    assert {p.doc_id for p in pieces} == clean | {202, 204, None}
    places = sorted((p.sequence_id, p.offset, len(p.ids) // 4) for p in pieces)
    for (sequence, offset, length), following in zip(places, places[1:]):
        assert following[:2] == (sequence, offset + length) or following[0] > sequence and following[1] == 0


def test_pipeline_without_documents(spark, tmp_path):
    assert run(spark, stored_tables(spark, str(tmp_path), [])).count() == 0
