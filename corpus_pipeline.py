"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes what its predecessor kept, as a table that was written and read again,
so a lost executor or a stopped run never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_id, near_dups, packing, suffix_dedup
from tidemark.llm.stored import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what is no text in any language; fill in missing language labels."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dups.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return suffix_dedup.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and cut into sequences whose lengths are powers of two."""
    return packing.split_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
