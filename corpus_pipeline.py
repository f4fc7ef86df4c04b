"""Prepares the documents of a corpus for language-model training, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``.  All but the last
return documents with the columns that they were given; the last returns tokens.
``run`` applies them in order to the table ``documents`` and writes what each
returns as Parquet below ``spark.checkpoint.dir``, from where the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import benchmark_leaks, byte_bpe, near_duplicates, near_lines, quality_rules, tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a fixed quality rule or are outliers in their language and source."""
    return quality_rules.drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that stand earlier in the corpus; a document goes if nothing but blanks is left of it."""
    cut = near_lines.drop_near_lines(docs)
    left = (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return benchmark_leaks.drop_leaking(docs, tables.read(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers) and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document that all stages keep."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
