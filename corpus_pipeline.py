"""From raw documents to a training mix.

Each stage takes the documents that the one before left, and its result is
written before the next one reads it.  Bad lines and documents go first, so that
later stages don't compare them; copies go before the mix counts words.

Every stage takes an empty table and returns one.  A null text counts as empty,
which the first stage rejects.  Rows that repeat each other are judged alike until
near copies are dropped, where one of them stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedine.llm import boilerplate, leaks, mixing, near_copies, quality
from cinedine.sources.snapshots import scratch_dir


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are no prose, and documents that lose too much that way."""
    return quality.clean(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share from all documents but one."""
    return boilerplate.remove_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Near copies share long lines, which only one of them has kept by now.  So
    documents are compared as they were at first, and what is left then as it is.
    """
    groups = near_copies.near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, max_bits=4)
    there = groups.select("doc_id", "group_print").join(docs.select("doc_id").distinct(), "doc_id")
    first = there.groupBy("group_print").agg(F.min("doc_id").alias("first_id"))
    left = docs.join(first, F.col("doc_id") == F.col("first_id"), "left_semi").union(docs.where("doc_id is null"))
    return near_copies.drop_near_copies(left, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return leaks.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How much of every document goes into a mix of one and a half times what is left."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, max_epochs=2)


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the mix."""
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex[:8]}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
