"""Prepares a document corpus for training: filter, deduplicate, hide secrets, and pack into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.frames import small_side, stored
from rentgrid.llm.lines import drop_repeated_lines
from rentgrid.llm.near_copies import near_copy_classes
from rentgrid.llm.packing import pack_documents
from rentgrid.llm.quality import keep_good
from rentgrid.llm.secrets import hide_secrets, learn_tagger
from rentgrid.llm.tokens import tokenizer_file
from rentgrid.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; `n_chars` follows the text."""
    return drop_repeated_lines(docs, report=None).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near copies."""
    extra = stored(near_copy_classes(docs).filter("doc_id <> component_id").select("doc_id"))
    return docs.join(small_side(extra), "doc_id", "left_anti").select(*docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Hide passwords, keys and tokens in the texts; `n_chars` follows the text."""
    hidden = docs.withColumn("text", hide_secrets(F.col("text"), learn_tagger(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scans", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder, storing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
