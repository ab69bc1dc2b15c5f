"""Exact duplicates: counting quotient filters find repeated fingerprints, full texts confirm them.

1. Every text is normalised and digested.  Its fingerprint is a quotient, as
   many bits as give each quotient about ``RUN_LENGTH`` documents, and a
   remainder of 32 bits.
2. Each partition builds one counting quotient filter: per quotient the sorted
   remainders, four bytes each, and counts only for those that repeat.  So a
   text that occurs a million times in a partition is one remainder.
3. Filters merge without loss: the sorted remainders of one quotient are merged
   in order, and equal ones add their counts.  The number of quotients follows
   the number of documents, so a merged run stays small however large the corpus is.
4. Only documents whose fingerprint is counted more than once have their texts
   compared.  Texts are grouped by all their bytes, combined inside each
   partition first, so copies never travel.  Different texts that share a
   fingerprint end up in different groups.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, tables_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Fingerprints that one quotient gathers on average.
RUN_LENGTH = 1 << 16
REMAINDER_BITS = 32
#: Fingerprints that a partition gathers before it folds them into its filter.
FOLD_ROWS = 1 << 20

FILTER_SCHEMA = "quotient long, remainders binary, repeated binary, counts binary"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def quotient_bits(documents: int) -> int:
    return max(0, math.ceil(math.log2(max(1, documents) / RUN_LENGTH)))


def fingerprint(digest: Column, bits: int) -> Column:
    """The first bits of a hash: ``bits`` of the quotient, then the remainder."""
    return F.shiftrightunsigned(F.xxhash64(digest), 64 - bits - REMAINDER_BITS)


def _add_up(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order with their summed counts; a stable sort merges runs that are sorted already."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def build_filters(fingerprints: DataFrame) -> DataFrame:
    """The filter of every partition of a table of :func:`fingerprint` values, one row per quotient.

    ``repeated`` holds the places of the remainders that occur more than once, ``counts`` how often these do.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, rows = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting.append(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
                rows += len(waiting[-1])
            if waiting and (batch is None or rows >= FOLD_ROWS):
                values, counts = _add_up(np.concatenate([values, *waiting]), np.append(counts, np.ones(rows, np.int64)))
                waiting, rows = [], 0
        quotients = values >> REMAINDER_BITS
        cuts = np.flatnonzero(np.diff(quotients)) + 1
        for start, end in zip(np.append(0, cuts), np.append(cuts, len(values))):
            if end > start:
                again = np.flatnonzero(counts[start:end] > 1)
                run = [values[start:end].astype(np.uint32), again.astype(np.uint32), counts[start:end][again]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(quotients[start:start + 1]), *[pa.array([part.tobytes()], pa.binary()) for part in run]],
                    ["quotient", "remainders", "repeated", "counts"])

    return fingerprints.mapInArrow(build, FILTER_SCHEMA)


def merge_filters(filters: DataFrame) -> DataFrame:
    """``fingerprint, n``: every fingerprint of all partitions with its exact count."""

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        counts = []
        for remainders, repeated, n in zip(runs["remainders"], runs["repeated"], runs["counts"]):
            counts.append(np.ones(len(remainders) // 4, np.int64))
            counts[-1][np.frombuffer(repeated, np.uint32)] = np.frombuffer(n, np.int64)
        found, total = _add_up(np.frombuffer(b"".join(runs["remainders"]), np.uint32), np.concatenate(counts))
        quotient = int(runs["quotient"].iloc[0]) << REMAINDER_BITS
        return pd.DataFrame({"fingerprint": found.astype(np.int64) | quotient, "n": total})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long, n long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Of equal texts the largest ``doc_id`` stays.  A null text
    equals an empty one.  If a ``doc_id`` is repeated within a group, all its
    rows are marked as kept; a row without ``doc_id`` is kept only when no
    row of its group has one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    digests = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    digests = materialize(digests, "digests")
    mark = fingerprint(F.col("text_sha256"), quotient_bits(digests.count())).alias("fingerprint")
    counted = merge_filters(build_filters(digests.select(mark)))
    repeated = materialize(counted.filter("n > 1").select("fingerprint"), "repeated-fingerprints")
    suspects = texts.withColumn("text_sha256", F.sha2("text", 256)).select("*", mark)
    suspects = suspects.join(repeated, "fingerprint", "left_semi")
    groups = suspects.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("text_sha256").alias("text_sha256"))
    groups = materialize(groups.filter("group_size > 1").drop("text"), "equal-texts")

    out = digests.join(groups, "text_sha256", "left")
    return out.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table and the row that stays of each group."""
    return exact_duplicates(spark.read.parquet(tables_path(tables_dir, "documents")))


#: What :func:`document_copies` returns, in DuckDB SQL.
DOCUMENT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t
WINDOW same AS (PARTITION BY text)
"""
