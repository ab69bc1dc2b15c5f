"""Hard negatives for training embeddings: rows of another label that are almost as close as a positive.

Every anchor is searched against all rows.  The rows are dealt to blocks by label and
length of their vector, and each block receives the anchors that need it.  In a block:

1. Rows of one label are cut into buckets from long to short vectors.  The longest
   vector of a bucket and the least score that still counts give the least cosine that
   a row needs there.  Once it exceeds one, no shorter vector can score enough either.
2. Each bucket holds a sorted list of every coordinate.  That cosine bounds the values
   of a row's coordinates around those of the anchor, so a stretch of each list remains.
   The lists of an anchor's largest coordinates, its focus, are intersected.
3. Scores of the remaining rows are exact products.  The best found so far raise the
   least score for the buckets that follow.

The best rows of each block are then ranked over all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, tables_path

POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these shares (in tenths) of the positive's score.
LOW_TENTHS, HIGH_TENTHS = 3, 9
#: Rows of a block and of a bucket, at most, and coordinates that an anchor focuses on.
BLOCK_ROWS, BUCKET_ROWS, FOCUS = 100_000, 8192, 3
#: Larger components would make products inexact.
LARGEST = 1 << 22
ANYTHING = 1 << 62

FOUND = "anchor_id long, positive_id long, found_id long, score long"


@dataclass
class Bucket:
    """Rows of one label and similar length: whole components, and per coordinate the sorted unit components."""

    label: int
    ids: np.ndarray
    rows: np.ndarray
    longest: float
    order: np.ndarray
    values: np.ndarray


def _vectors(column: pa.Array, width: int = 0) -> np.ndarray:
    """A matrix of the vectors of a list column; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def make_buckets(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> list[Bucket]:
    """Buckets of a block, by label and from long to short vectors."""
    lengths = np.sqrt((rows * rows).sum(1))
    order = np.lexsort((-lengths, labels))
    out = []
    for same in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        for start in range(0, len(same), BUCKET_ROWS):
            part = same[start:start + BUCKET_ROWS]
            unit = rows[part] / np.maximum(lengths[part], 1e-300)[:, None]
            by_value = np.argsort(unit, axis=0)
            out.append(Bucket(int(labels[part[0]]), ids[part], rows[part], float(lengths[part[0]]),
                              by_value.T.astype(np.int32), np.take_along_axis(unit, by_value, 0).T))
    return out


def candidates(bucket: Bucket, unit: np.ndarray, cosine: float) -> np.ndarray | None:
    """Places of the rows whose focus coordinates allow ``cosine`` with ``unit``; None stands for all rows."""
    if cosine <= 0:
        return None
    reach = math.acos(min(1.0, cosine)) + 1e-6
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    stretches = []
    for f in focus:
        angle = math.acos(max(-1.0, min(1.0, unit[f])))
        low, high = math.cos(min(math.pi, angle + reach)), math.cos(max(0.0, angle - reach))
        a = int(np.searchsorted(bucket.values[f], low - 1e-9))
        stretches.append((f, a, int(np.searchsorted(bucket.values[f], high + 1e-9, side="right"))))
    if min(b - a for _, a, b in stretches) > len(bucket.ids) // 2:
        return None
    seen = np.zeros(len(bucket.ids), np.int8)
    for f, a, b in stretches:
        seen[bucket.order[f, a:b]] += 1
    return np.flatnonzero(seen == len(stretches))


def search(buckets: list[Bucket], anchor: int, label: int, vector: np.ndarray, same_label: bool,
           bands: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per band of scores, ids and scores of the ``k`` best rows of a block; ties go to the smaller id."""
    length = math.sqrt(float(vector @ vector))
    unit = vector / max(length, 1e-300)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bands]
    least = [low for low, _ in bands]
    spent = None
    for bucket in buckets:
        if (bucket.label == label) != same_label or bucket.label == spent:
            continue
        cosine = min(least) / max(length * bucket.longest, 1e-300)
        if cosine > 1 + 1e-9:
            spent = bucket.label
            continue
        places = candidates(bucket, unit, cosine)
        ids = bucket.ids if places is None else bucket.ids[places]
        # Whole numbers below 2**53, so the products are exact.
        scores = (bucket.rows if places is None else bucket.rows[places]) @ vector
        for i, (_, high) in enumerate(bands):
            hit = np.flatnonzero((scores >= least[i]) & (scores <= high))
            if same_label:
                hit = hit[ids[hit] != anchor]
            if not len(hit):
                continue
            found = np.concatenate([best[i][0], ids[hit]])
            score = np.concatenate([best[i][1], scores[hit].astype(np.int64)])
            top = np.lexsort((found, -score))[:k]
            best[i] = found[top], score[top]
            if len(top) == k:
                least[i] = int(score[top[-1]])
    return best


def _search_blocks(k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a block come first and are kept; then its anchors stream by."""
        block, parts, buckets, width = None, [], None, 0
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            is_anchor = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_anchor.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if blocks[a] != block:
                    block, parts, buckets = blocks[a], [], None
                ids, labels = part.column(2).to_numpy(), part.column(3).to_numpy()
                if not is_anchor[a]:
                    parts.append((ids, labels, _vectors(part.column(4))))
                    continue
                if buckets is None:
                    width = max((p[2].shape[1] for p in parts), default=0)
                    rows = [np.pad(p[2], ((0, 0), (0, width - p[2].shape[1]))) for p in parts]
                    buckets = make_buckets(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                                           np.concatenate(rows)) if parts else []
                    parts = []
                out = []
                for i, vector in enumerate(_vectors(part.column(4), width)):
                    bands = part.column(5)[i].as_py()
                    found = search(buckets, int(ids[i]), int(labels[i]), vector[:width], same_label,
                                   [(band["low"], band["high"]) for band in bands], k)
                    out += [(np.full(len(f), ids[i]), np.full(len(f), band["positive_id"]), f, s)
                            for band, (f, s) in zip(bands, found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([o[c] for o in out]).astype(np.int64)) for c in range(4)],
                    ["anchor_id", "positive_id", "found_id", "score"])

    return run


def best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of every band of every anchor, with their ``rank``.

    ``rows`` has ``block, vec_id, label, v``; ``anchors`` also has ``bands``, an array of
    ``positive_id, low, high``, and is given once for each block that it searches.
    """
    none = F.lit(None).cast("array<struct<positive_id:bigint,low:bigint,high:bigint>>").alias("bands")
    columns = ["vec_id", "label", "v"]
    both = rows.select("block", F.lit(False).alias("is_anchor"), *columns, none).unionByName(
        anchors.select("block", F.lit(True).alias("is_anchor"), *columns, "bands"))
    dealt = both.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "is_anchor")
    found = dealt.mapInArrow(_search_blocks(k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, v`` of the rows that take part, with components as whole numbers, one row per id."""
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    scaled = vectors.filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.transform("embedding", lambda x: F.when(
            F.abs(x.cast("double")) * 256 < LARGEST, F.floor(x.cast("double") * 256).cast("int"))).alias("v"))
    whole = scaled.filter(~F.exists("v", lambda x: x.isNull()))
    return whole.groupBy("vec_id").agg(F.max(F.struct("label", "v")).alias("r")).select("vec_id", "r.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as its positives do.

    ``vectors`` needs ``vec_id`` (long), ``label`` (int) and ``embedding``; other columns
    are ignored.  ``is_anchor`` is a condition on ``vec_id``.  A score is the inner product
    of two vectors, whose components are multiplied by 256 and rounded down.  Positives of an
    anchor are the ``positives`` best rows of its label.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``: per anchor and positive, the
    ``negatives`` best rows of other labels among those that score 30 to 90 percent of the
    positive's score.  Equal scores are ranked by ``vec_id``.

    Rows with a null id, label or vector, or with a component that is null, not finite or
    16384 or larger, take no part.  Of rows with equal ids the one with the greatest label,
    then vector, is used.  A shorter vector ends in zeros.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors), "whole-vectors")
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK_ROWS))
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x.cast("double"))
    rows = materialize(rows.repartitionByRange(blocks, F.col("label"), length.desc(), F.col("vec_id")).withColumn(
        "block", F.spark_partition_id()), "vector-blocks")
    # One row per block and label: a table of a few rows for every hundred thousand vectors.
    held = rows.groupBy("block", "label").count().drop("count")
    blocks = 1 + (held.agg(F.max("block")).first()[0] or 0)
    anchors = rows.filter(is_anchor).drop("block")

    def band(positive: Column, low: Column, high: Column) -> Column:
        return F.struct(positive.cast("long").alias("positive_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = F.array(band(F.lit(0), F.lit(-ANYTHING), F.lit(ANYTHING))).alias("bands")
    near = best_rows(rows, anchors.join(held, "label").select("block", "vec_id", "label", "v", anything),
                     blocks, positives, same_label=True)
    near = materialize(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       "positives")

    # Positives with a negative score have no negatives: 30 percent of it is more than 90 percent.
    score = F.col("positive_score")
    bands = near.filter(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(band(
        F.col("positive_id"), F.ceil(score * LOW_TENTHS / 10), F.floor(score * HIGH_TENTHS / 10))).alias("bands"))
    everywhere = anchors.join(bands, "vec_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = best_rows(rows, everywhere, blocks, negatives, same_label=False)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of the ``embeddings`` table.

    Labels of every seventh row are moved on by one, so that some near neighbours differ in label.
    """
    vectors = spark.read.parquet(tables_path(tables_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
