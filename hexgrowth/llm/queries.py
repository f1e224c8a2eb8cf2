"""The text operators applied to a tables folder: each query takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgrowth.llm.decontamination import benchmark_passages
from hexgrowth.llm.extraction import extract_main_text
from hexgrowth.llm.lines import drop_repeated_lines
from hexgrowth.llm.packing import pack_examples
from hexgrowth.llm.pieces import decode_ids, encode_texts
from hexgrowth.llm.quality import grade_documents
from hexgrowth.llm.sharding import shard_documents
from hexgrowth.llm.simhash import simhash_groups
from hexgrowth.llm.toxicity import score_toxicity
from hexgrowth.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def tokenizer_path() -> str:
    """The tokenizer with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; per piece its place, length and checksum."""
    pieces = pack_examples(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path())
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def simhash_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates, named by the least document id."""
    groups = simhash_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sharded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return shard_documents(read(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def remainder_of_id(divisor: int) -> Column:
    """Remainder of the checksum of a document's id, which sets documents aside for a fair test of a model."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


#: Documents count as toxic from this score on.
TOXIC_FROM = 0.3


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labelled documents is held out of the index."""
    labels = read(spark, tables_dir, "labels").where(remainder_of_id(4) != 2)
    return score_toxicity(read(spark, tables_dir, "documents"), labels).select(
        "doc_id",
        (remainder_of_id(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
    )


def graded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, from 0 (poor) over 1 (usable but toxic) to 2 (good), and whether to select it."""
    labels = read(spark, tables_dir, "labels")
    ratings = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.col("toxic")).alias("grade"))
    graded = grade_documents(read(spark, tables_dir, "documents"), ratings, grades=3)
    return graded.withColumn("selected", F.col("at_least")[0] >= 0.5)


def unrepeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents less the lines that an earlier document, or an earlier place in the same one, already has."""
    return drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item in the documents, with its place and edit distance."""
    return benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def encoded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them, as counts and digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
