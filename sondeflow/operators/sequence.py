"""Skew-safe ordered numbering and top-k within groups.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When one key holds a large share of the data (one mission, one
storm), that task holds it all.  These helpers split each group first:

* :func:`number_within_groups` range-partitions on (key, order), so a hot
  key spans many partitions, numbers rows inside each (partition, key)
  chunk, stores them, and adds the row count of the key's earlier
  chunks, taken from a small per-chunk table.  The previous row of a chunk's first row is the
  last row of the chunk before it.
* :func:`top_k_within_groups` ranks inside (key, salt) buckets first, keeps
  k per bucket, and ranks the survivors per key: at most ``k * salts``
  rows of a key ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def number_within_groups(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``row_no`` (long, from 1, by ``order`` within ``keys``) and ``prev_value``.

    ``prev_value`` is ``value`` of the previous row of the same key, NULL on
    the first row.  ``order`` should make rows of a key distinct; tied rows
    are numbered in any order.
    """
    spark = df.sparkSession
    # Range partitioning reads its input twice, once to choose the ranges.
    df = materialize(df, "unnumbered")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = df.repartitionByRange(n, *keys, *order).withColumn("_chunk", F.spark_partition_id())
    local = Window.partitionBy("_chunk", *keys).orderBy(*order)
    # Chunk ids depend on the partition a row landed in, so the numbered rows
    # are materialized once and both the chunk table and the join read them.
    numbered = materialize(chunked.withColumn("_local_no", F.row_number().over(local)).withColumn(
        "_local_prev", F.lag(value).over(local)), "numbered")
    chunks = numbered.groupBy("_chunk", *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(value), F.struct(*order)).alias("_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = chunks.select(
        "_chunk", *keys,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_chunk_prev"),
    )
    joined = numbered.join(offsets, ["_chunk", *keys], "inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local_no")).alias("row_no"),
        F.when(F.col("_local_no") == 1, F.col("_chunk_prev")).otherwise(F.col("_local_prev")).alias("prev_value"),
    )


def top_k_within_groups(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    k: int,
    salt_on: str,
    salts: int = 32,
) -> DataFrame:
    """Rows ranked 1..k per ``keys`` by ``order`` (which must be a total order), with ``rank``."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_on), F.lit(salts)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .filter(F.col("rank") <= k)
        .drop("_salt", "_r")
    )
