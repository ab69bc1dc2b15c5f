"""Remove passages that occur more than once in a corpus.

A passage is repeated when a window of ``WINDOW`` consecutive words also starts
anywhere else.  All windows of a corpus are too many to compare, so:

1. Each window picks one of its phrases of ``PHRASE`` words, the one with the
   smallest hash.  Equal windows pick equal phrases, and neighbouring windows
   mostly pick the same one, so few phrases stand for all windows.  A window can
   only be repeated if its phrase was picked at two places.
2. Recurring phrases are dealt to shards by the first document that has them.
   Documents that share passages share these phrases, so a document goes to one
   or two shards, however many there are.
3. Each shard compiles its phrases into an Aho-Corasick automaton and streams
   its documents through it, which locates every occurrence.  A shard with many
   documents is worked on by several tasks with the same automaton.
4. Windows around the located phrases are counted over all shards, and those
   that occur twice or more are removed from their documents.

Documents with equal words are represented by one of them throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, tables_path
from .words import Words, hash_words, mix64, text_slices

WINDOW, PHRASE = 35, 12
#: Phrases that one automaton holds and documents that one task streams through it, on average.
SHARD_PHRASES, TASK_DOCS = 20_000, 5_000
NOTHING = hashlib.sha256(b"").hexdigest()
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slide(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` over each element and the ``width - 1`` after it, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values, np.append(values[step:], np.full(min(step, len(values)), fill)))
        reach += step
    return values


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By word: hash of the phrase that starts there, phrase its window picks, hash of its window, window or not."""
    n, counts = len(words.hashes), words.counts
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    padded = np.append(words.hashes, np.zeros(WINDOW, np.uint64))
    phrase = np.zeros(n, np.uint64)
    for k, factor in enumerate(mix64(np.arange(PHRASE)) | np.uint64(1)):
        phrase += padded[k:k + n] * factor
    phrase = np.where(left >= PHRASE, mix64(phrase), LAST)
    picked = _slide(phrase, WINDOW - PHRASE + 1, np.minimum, LAST)
    far = np.append(phrase, np.zeros(WINDOW, np.uint64))
    whole = mix64(mix64(mix64(phrase) ^ far[PHRASE:PHRASE + n]) ^ far[WINDOW - PHRASE:WINDOW - PHRASE + n])
    return phrase, picked, whole, left >= WINDOW


def _picked_places(phrase: np.ndarray, picked: np.ndarray, is_window: np.ndarray) -> np.ndarray:
    """Marks the words at which a phrase starts that some window around it picks."""
    offered = np.where(is_window, picked, np.uint64(0))[::-1]
    return (_slide(offered, WINDOW - PHRASE + 1, np.maximum, np.uint64(0))[::-1] == phrase) & (phrase != LAST)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_slices(batch.column(2)):
            words = hash_words(data, offsets)
            phrase, picked, _, is_window = _windows(words)
            at = np.flatnonzero(_picked_places(phrase, picked, is_window))
            digests = [hashlib.sha256(b" ".join(data[a:b].tobytes().split())).hexdigest()
                       for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start),
                pa.array(words.counts.astype(np.int64)), pa.array(digests),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)),
                                         pa.array(phrase[at].view(np.int64)))],
                ["row", "doc_id", "n_words", "words_sha256", "phrases"])


def _phrase_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the phrases that a document was asked for, as 32-bit word numbers."""
    for batch in batches:
        shards, found = [], []
        for shard, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            words = hash_words(data, np.array([0, len(data)]))
            phrase, *_ = _windows(words)
            hashes, first = np.unique(phrase, return_index=True)
            asked = wanted.values.to_numpy().view(np.uint64)
            numbers = words.hashes.astype(np.uint32)
            for k in first[np.isin(hashes, asked)]:
                shards.append(shard)
                found.append(numbers[k:k + PHRASE].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(found, pa.binary())], ["shard", "phrase"])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream documents through the automaton of the phrases that precede them in the partition."""
    import ahocorasick

    task, automaton, ready = None, None, False
    for batch in batches:
        ids, starts, hashes = [], [], []
        for shard, part, phrase, row, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (shard, part) != task:
                task, ready = (shard, part), False
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
            if phrase is not None:
                automaton.add_word(tuple(np.frombuffer(phrase, np.uint32).tolist()))
                continue
            if not ready:
                automaton.make_automaton()
                ready = True
            data = np.frombuffer(text.encode(), np.uint8)
            words = hash_words(data, np.array([0, len(data)]))
            sequence = tuple(words.hashes.astype(np.uint32).tolist())
            located = [end - PHRASE + 1 for end, _ in automaton.iter(sequence)] if len(automaton) else []
            phrases, picked, whole, is_window = _windows(words)
            at = np.flatnonzero(is_window & np.isin(picked, phrases[located]))
            ids.append(np.full(len(at), row))
            starts.append(at)
            hashes.append(whole[at])
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids).astype(np.int64)), pa.array(np.concatenate(starts).astype(np.int32)),
                 pa.array(np.concatenate(hashes).view(np.int64))], ["row", "start", "window"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            words = text.as_buffer().to_pybytes().split()
            change = np.zeros(len(words) + 1, np.int64)
            at = starts.values.to_numpy()
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW, -1)
            covered = np.cumsum(change[:-1]) > 0
            removed.append(int(covered.sum()))
            digests.append(hashlib.sha256(b" ".join(w for w, gone in zip(words, covered) if not gone)).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                         ["row", "n_removed", "kept_sha256"])


def repeated_windows(docs: DataFrame, scanned: DataFrame, first_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(row, starts)`` of the repeated windows among the documents ``first_rows``, and those documents' texts."""
    picks = scanned.join(first_rows, "row", "left_semi").select("row", F.explode("phrases").alias("phrase"))
    recurring = picks.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("home")).filter("n > 1")
    recurring = materialize(recurring.drop("n"), "recurring-phrases")
    shards = max(1, round(recurring.count() / SHARD_PHRASES))
    shard = F.pmod(F.xxhash64("home"), F.lit(shards)).cast("int").alias("shard")
    routes = materialize(picks.join(recurring, "phrase").select("row", shard).distinct(), "routes")
    # Lists of documents and phrases grow with the corpus, so none of them is broadcast.
    texts = materialize(docs.join(routes.select("row").distinct().hint("merge"), "row", "left_semi"),
                        "passage-texts")

    # The phrases of one home document are bounded by its length.
    homes = recurring.groupBy("home").agg(F.collect_list("phrase").alias("wanted")).join(
        texts.hint("merge"), F.col("home") == texts.row)
    phrases = materialize(homes.select(shard, "text", "wanted").mapInArrow(_phrase_words, "shard int, phrase binary"),
                          "phrase-words")
    sizes = routes.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / TASK_DOCS).cast("int").alias("parts"))
    patterns = phrases.join(sizes, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "phrase",
        F.lit(None).cast("long").alias("row"), F.lit(None).cast("string").alias("text"))
    streamed = routes.join(sizes, "shard").join(texts.hint("merge"), "row").select(
        "shard", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int").alias("part"),
        F.lit(None).cast("binary").alias("phrase"), "row", "text")
    dealt = patterns.unionByName(streamed).repartition("shard", "part").sortWithinPartitions(
        "shard", "part", F.col("row").asc_nulls_first())
    windows = materialize(dealt.mapInArrow(_locate, "row long, start int, window long"), "windows")

    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = windows.join(repeated, "window").groupBy("row").agg(F.collect_list("start").alias("starts"))
    return found, texts


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Count and remove the words of every document that stand in repeated windows.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, n_words, n_removed, kept_sha256``, one row per input row,
    the last being the digest of the words that remain, joined by single spaces.
    Null and empty texts have no words; texts shorter than a window lose nothing.
    Every row is a document of its own, whether its ``doc_id`` is null, repeated
    or neither.
    """
    # Rows are told apart by a stored key, as ids may be null or repeated.
    texts = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"), "keyed-texts")
    scanned = materialize(texts.mapInArrow(
        _scan, "row long, doc_id long, n_words long, words_sha256 string, phrases array<long>"), "scanned")
    equal = materialize(scanned.filter(F.col("n_words") >= WINDOW).groupBy("words_sha256").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("copies")), "equal-words")
    found, passages = repeated_windows(texts.drop("doc_id"), scanned, equal.select(F.col("first_row").alias("row")))
    cleaned = materialize(passages.join(found, "row").select("row", "text", "starts").mapInArrow(
        _remove, "row long, n_removed long, kept_sha256 string"), "cleaned")
    copied = equal.filter("copies > 1").select("words_sha256", "copies")
    out = scanned.drop("phrases").join(copied, "words_sha256", "left").join(cleaned, "row", "left")
    whole = F.col("copies").isNotNull()
    return out.select(
        "doc_id", "n_words", F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, NOTHING).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 35 words and more, removed from the ``documents`` table."""
    return remove_repeated_passages(spark.read.parquet(tables_path(tables_dir, "documents")))
