"""Ready jobs over a folder of corpus tables.

Each job takes a session and a folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet tables, applies one operator to the
whole table and returns one row per input row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedine.llm import articles, boilerplate, clusters, leaks, mixing, near_copies, private_data, quality, shingle_join, tokens, toxicity


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return quality.quality_report(read(spark, base, "documents")).drop("clean_text")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.

    Sources weigh 3, 1, 2 and so on in the order of their names.
    """
    return mixing.mix(read(spark, base, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    checked = ("email", "ip", "card", "phone")
    spans = private_data.private_spans(read(spark, base, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in checked],
        F.sha2(joined(of(*checked)), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def cross_site_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return boilerplate.remove_boilerplate(read(spark, base, "documents"), site="source")


def near_copy_components(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it is in."""
    groups = near_copies.near_copy_groups(read(spark, base, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = leaks.find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, by default for the 50k byte-level BPE in ``TOKENIZER_DIR``."""
    path = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.count_tokens(read(spark, base, "documents"), path.read_text(encoding="utf-8"), limit=512)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, base, "documents"), read(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return articles.extract_articles(read(spark, base, "pages"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every vector of 64 components, with a digest of its centroid."""
    found = clusters.with_inertia(clusters.cluster_vectors(read(spark, base, "embeddings"), clusters=16, rounds=3))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def similar_text_components(spark: SparkSession, base: str) -> DataFrame:
    """How many five-word shingles every document has, and the component of similar texts it is in."""
    return shingle_join.similar_text_groups(read(spark, base, "documents"), words=5, percent=80)
