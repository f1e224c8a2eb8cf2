"""Cleaning a corpus for training, from raw documents to packed sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.llm.decontamination import benchmark_passages
from hexgrowth.llm.lines import drop_repeated_lines
from hexgrowth.llm.packing import pack_examples
from hexgrowth.llm.queries import TOXIC_FROM, read, tokenizer_path
from hexgrowth.llm.simhash import simhash_groups
from hexgrowth.llm.text import written
from hexgrowth.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by all labelled examples."""
    toxic = score_toxicity(docs, read(spark, sf_dir, "labels")).where(F.col("score") >= TOXIC_FROM)
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less their repeated lines; one that had nothing else goes."""
    rest = drop_repeated_lines(docs).where("lines_dropped = 0 OR trim(text) <> ''")
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less those with a lesser id in their group of near-duplicates; one without an id stays."""
    later = simhash_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = benchmark_passages(docs, read(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack_examples(docs.select("doc_id", "text"), tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
