"""Group the spelling variants of a corpus: words one edit apart, the rare one led to the common one.

1. Words are counted over all texts, combined within each partition first.
2. Two words are near if one inserted, deleted or replaced code point turns one into
   the other.  They then agree before and after that place.  Each word is filed under
   its text without a short stretch, for every stretch, so near words share a file and
   a file holds few others.
3. Files are laid out in order and cut into blocks.  The words of a block are a padded
   matrix of code points, and blocks are compared pair by pair: two words are near if
   their common prefix and common suffix together reach the longer length minus one.
4. A word's form is its most frequent near word, if that is much more frequent.  Forms
   of forms are followed to the last, the root, by doubling the steps each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, tables_path
from .texts import lower_ascii

MIN_LENGTH, MIN_COUNT, FORM_RATIO = 6, 5, 5
#: One in so many words of a text loses a code point, to give the variants known counterparts.
THINNING = 199
#: Code points of a stretch, at least, and stretches of a word, at most.
STRETCH, MAX_STRETCHES = 2, 16
#: Words of a block, and code points that a pair of blocks compares, at most.
BLOCK, TILE = 64, 1 << 20

FILED = "length int, stretch int, at int, rest long, word string, n long"
NEAR = "word string, near string, near_n long"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                thinning: int = THINNING) -> DataFrame:
    """``word, n`` of all runs of Latin letters, with A-Z in lower case.

    A run whose checksum with its ``doc_id`` is a multiple of ``thinning`` loses the code
    point at that checksum modulo its length.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[a-z\\u00C0-\\u00FF]{{{min_length},}}"), 0)
    # An outer explode, since Spark would test a plain one's input by computing it a second time.
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode_outer(runs).alias("run"))
    found = found.filter(F.col("run").isNotNull()).select("run", F.crc32(F.concat("id", F.lit(":"), "run")).alias("h"))
    thinned = F.expr("concat(substring(run, 1, int(h % length(run))), substring(run, int(h % length(run)) + 2))")
    words = found.select(F.when(F.col("h") % thinning == 0, thinned).otherwise(F.col("run")).alias("word"))
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(F.col("n") >= min_count)


def filed(words: DataFrame) -> DataFrame:
    """Every word once for each stretch that it may differ in from a word of its length or one more or less."""
    sized = words.select("word", "n", F.length("word").alias("own")).select(
        "*", F.explode(F.array("own", F.col("own") + 1)).alias("length"))
    stretch = F.greatest(F.lit(STRETCH), F.ceil(F.col("length") / MAX_STRETCHES)).cast("int")
    sized = sized.withColumn("stretch", stretch).withColumn(
        "at", F.explode(F.expr("sequence(0, int((length - 1) div stretch))")))
    return sized.select("length", "stretch", "at", F.expr("""xxhash64(substring(word, 1, at * stretch),
        substring(word, own - greatest(length - (at + 1) * stretch, 0) + 1))""").alias("rest"), "word", "n")


def _matrix(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of words padded at the end, the same padded at the start, and the lengths."""
    width = max(1, words.dtype.itemsize // 4)
    left = words.view(np.uint32).reshape(len(words), width)
    lengths = np.char.str_len(words)
    place = np.arange(width) - (width - lengths)[:, None]
    return left, np.where(place >= 0, np.take_along_axis(left, np.maximum(place, 0), 1), 0), lengths


def _common(a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """Equal leading (or trailing) places of every row of ``a`` with every row of ``b``."""
    differs = a[:, None, :] != b[None, :, :]
    if backwards:
        differs = differs[:, :, ::-1]
    return np.where(differs.any(2), differs.argmax(2), a.shape[1])


def near_pairs(files: np.ndarray, longest: np.ndarray, stretch: np.ndarray, at: np.ndarray,
               words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words within files; ``files`` numbers the files in order and the other arrays follow it.

    A pair is given by the one file whose stretch holds the end of its common prefix.
    """
    ends = np.searchsorted(files, files, side="right")
    left, right, start = [], [], 0
    while start < len(files):
        width = int(longest[start])
        size = int(min(BLOCK, max(1, math.isqrt(TILE // max(1, width)))))
        # Lengths rise within a partition, so a block ends where longer words would widen its matrix.
        stop = min(start + size, int(np.searchsorted(longest, 2 * width, side="right")))
        for other in range(start, int(ends[stop - 1]), size):
            until = min(other + size, int(ends[stop - 1]))
            both = np.array(words[start:stop] + words[other:until], dtype=np.str_)
            forward, backward, lengths = _matrix(both)
            k = stop - start
            prefix = _common(forward[:k], forward[k:])
            suffix = _common(backward[:k], backward[k:], backwards=True)
            longer = np.maximum(lengths[:k, None], lengths[None, k:])
            i, j = np.nonzero((files[start:stop, None] == files[None, other:until]) & (longer == longest[start:stop, None])
                              & (prefix + suffix >= longer - 1) & (prefix // stretch[start:stop, None] == at[start:stop, None])
                              & (np.arange(start, stop)[:, None] < np.arange(other, until)[None, :]))
            left.append(i + start)
            right.append(j + other)
        start = stop
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, both ways, of files that follow each other; a file may run over several batches."""
    def pairs(table: pa.Table) -> pa.RecordBatch:
        keys = [table.column(k).to_numpy() for k in ("length", "at", "rest")]
        files = np.cumsum(np.append(0, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
        alone = np.bincount(files)[files] == 1
        table, files = table.filter(pa.array(~alone)), files[~alone]
        words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
        a, b = near_pairs(files, table.column("length").to_numpy(), table.column("stretch").to_numpy(),
                          table.column("at").to_numpy(), words)
        one, two = np.concatenate([a, b]), np.concatenate([b, a])
        column = table.column("word").combine_chunks()
        return pa.RecordBatch.from_arrays(
            [column.take(pa.array(one)), column.take(pa.array(two)), pa.array(n[two], pa.int64())], ["word", "near", "near_n"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        keys = [table.column(k).to_numpy() for k in ("length", "at", "rest")]
        changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        held = table.slice(cut)
        if cut:
            yield pairs(table.slice(0, cut))
    if held is not None:
        yield pairs(held)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every near word of every word of ``words(word, n)``."""
    order = ["length", "at", "rest"]
    laid_out = filed(words).repartition(*order).sortWithinPartitions(*order)
    return laid_out.mapInArrow(_compare, NEAR)


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root`` of ``forms(word, form)``, whose chains have at most ``steps`` steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO, thinning: int = THINNING) -> DataFrame:
    """Words of a corpus with the more frequent words that they are variants of.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``word,
    form, root, n, n_near, form_n``, one row per word of at least ``min_length`` code
    points that occurs ``min_count`` times.  ``form`` is the most frequent word one edit
    away (of equal ones the first in code-point order) if it is at least ``ratio`` times
    (2 or more) as frequent, else null; ``root`` is the last of the forms of forms, or the
    word itself.  Null and empty texts have no words.  Every row is counted, repeated ones
    too; a null ``doc_id`` counts as an empty one.
    """
    words = materialize(word_counts(docs, min_length, min_count, thinning), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    told = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("near"),
        (-F.col("best.less")).alias("near_n"))
    leads = F.col("near_n") >= ratio * F.col("n")
    told = materialize(told.select("word", "n", "n_near", F.when(leads, F.col("near")).alias("form"),
                                   F.when(leads, F.col("near_n")).alias("form_n")), "forms")
    # Counts rise by the ratio at every step, which bounds the length of a chain.
    most = told.agg(F.max("n")).first()[0] or 1
    roots = _roots(told.filter("form IS NOT NULL"), 1 + int(math.log(max(1, most), ratio)))
    return told.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table."""
    return spelling_variants(spark.read.parquet(tables_path(tables_dir, "documents")))
