"""Training corpus from raw documents: classify, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it kept
and returns a DataFrame; :func:`run` writes it as Parquet and hands it to the next stage.  All
stages but the last return the columns of ``documents``, further columns included whatever their
names.  A null text has no words: it is no one's copy, and ends as a document of one token.  Repeated
rows are copies of each other.  Without documents, every stage returns an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import decontaminate, importance, near_dedup, packing, substring_dedup
from streamtally.llm.frames import land, read_table, unused


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the importance-resampling classifier rejects."""
    good = importance.good_documents(read_table(spark, sf_dir, "labels"))
    kept = importance.resample(docs, good)
    (verdict,) = unused(docs, "kept")
    return kept.where(F.col(verdict)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also occur elsewhere; other text stays as it is."""
    cut = substring_dedup.cut_repeated_passages(docs, "doc_id", "text")
    n_removed, kept_text = unused(docs, "n_removed", "kept_text")
    changed = F.col(n_removed) > 0
    return cut.withColumn("text", F.when(changed, F.col(kept_text)).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    ).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    (n_hit,) = unused(docs, "n_hit")
    return found.where(F.col(n_hit) == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    pieces = land(packing.token_pieces(docs, "doc_id", "text", os.environ["TOKENIZER_DIR"]).drop("ids"), "pieces")
    return packing.pack_pieces(pieces).drop("key")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
