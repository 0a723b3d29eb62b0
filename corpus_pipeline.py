"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return documents
with the columns of the ``documents`` table; the last returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelane.llm.benchmark_overlap import without_benchmark
from scorelane.llm.near_duplicates import keep_one_per_group
from scorelane.llm.packing import pack_documents, read_tokenizer, with_checksums
from scorelane.llm.quality_model import accepted_documents
from scorelane.llm.repeated_passages import without_repeated_passages
from scorelane.session import scratch_path
from scorelane.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, fitted to the labelled ones, accepts."""
    return accepted_documents(docs, read_table(spark, tables, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the passages that occur more than once."""
    return without_repeated_passages(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in which no benchmark passage stands."""
    return without_benchmark(docs, read_table(spark, tables, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents in packed sequences."""
    return with_checksums(pack_documents(docs, read_tokenizer()))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages applied to the ``documents`` table, each written to the shared folder and read back."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
