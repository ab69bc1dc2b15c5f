"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns those that go
on; the last returns the pieces of the packed sequences.  ``run`` stores every
stage's result in the session's shared work folder, so a failed stage restarts
from the one before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeflow.llm.exact_duplicates import exact_duplicates
from sondeflow.llm.mixing import mix_sources
from sondeflow.llm.near_duplicates import near_duplicates
from sondeflow.llm.packing import pack_documents
from sondeflow.llm.quality_rules import good_documents
from sondeflow.session import materialize, tables_path


def _one_of_each(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], group: str, choice: Column) -> DataFrame:
    """The row of each group that ``choice`` names.

    Ids may be null or repeated, so groups are found and rows chosen by a
    stored key of each row.
    """
    # The row travels as one column, so its columns may have any names.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("key"), whole), "keyed-documents")
    groups = find_groups(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), group)
    chosen = groups.join(rows.select("key", "row.doc_id"), "key").groupBy(group).agg(choice.alias("key"))
    return rows.join(chosen, "key", "left_semi").select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id."""
    return _one_of_each(docs, exact_duplicates, "keep_id", F.max_by("key", F.struct("doc_id", "key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are 80 per cent alike: the one with the smallest id."""
    return _one_of_each(docs, near_duplicates, "component_id",
                        F.min_by("key", F.struct(F.isnull("doc_id"), "doc_id", "key")))


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, and shuffle them."""
    return mix_sources(docs).select([F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack into sequences; the tokenizer lies in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(tables_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
