"""A document quality classifier that needs no hand-made labels.

1. Simple heuristics vote ``good``, ``bad`` or abstain on every document.
2. How often each combination of votes occurs is counted over all documents; a
   handful of heuristics has a few hundred combinations at most.
   Expectation-maximisation on these counts estimates how each heuristic votes
   on good and on bad documents, and from that how likely each combination of
   votes is to mean a good document.
3. These probabilities are the training labels of a linear scorer over hashed
   character n-grams, words and text statistics, fitted on a bounded sample.
   It generalises beyond the heuristics and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import tables_path
from .language_id import FEATURE_BITS, text_features
from .words import hash_words, mix64, text_slices

#: Documents on which the scorer is fitted, chosen by a hash of their id.
SAMPLE_DOCS = 2000
EPOCHS = 60
#: Largest share of good documents that a heuristic is taken to vote against.
FALSE_ALARMS = 0.001

#: Each heuristic is a measure with the value up to which it votes good and the value from which it votes bad.
HEURISTICS = {
    "symbols": ("regexp_count(text, '[#*$%&|<>]') / n_words", 0.02, 0.1),
    "exclamations": ("regexp_count(text, '[!?]') / n_words", 0.1, 0.3),
    "capitals": ("regexp_count(text, '\\\\p{Lu}{2}') / n_words", 0.1, 0.5),
    "same words": ("1 - size(array_distinct(words)) / n_words", 0.5, 0.7),
    "same lines": ("1 - size(array_distinct(lines)) / size(lines)", 0.2, 0.5),
}


def votes(text: Column) -> Column:
    """One character per heuristic: ``g`` good, ``b`` bad, ``-`` abstains; null text: all abstain."""
    marks = [F.expr(f"CASE WHEN {measure} <= {good} THEN 'g' WHEN {measure} >= {bad} THEN 'b' ELSE '-' END")
             for measure, good, bad in HEURISTICS.values()]
    return F.when(text.isNull(), "-" * len(marks)).otherwise(F.concat(*marks))


def with_votes(docs: DataFrame) -> DataFrame:
    parts = docs.withColumn("words", F.split("text", r"[ \t-\r]+")).withColumn("lines", F.split("text", "\n"))
    return parts.withColumn("n_words", F.size("words")).withColumn("votes", votes(F.col("text"))).drop(
        "words", "lines", "n_words")


def label_model(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a document is good, by its combination of votes.

    Each heuristic looks for one fault, so it misses most bad documents but
    rarely accuses a good one.  How often it does the latter is bounded by
    ``FALSE_ALARMS``; the share of bad documents and how many of them each
    heuristic catches are estimated.  Without the bound the most frequent kind
    of bad document alone would become the class of bad documents.
    Abstaining is no evidence.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    weight = np.array([counts[p] for p in patterns], float)
    cast = np.array([["gb-".index(v) for v in p] for p in patterns])
    good = np.where((cast == 1).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        sides = np.stack([good, 1 - good]) * weight
        prior = (sides.sum(axis=1) + 1) / (sides.sum() + 2)
        logs = np.log(prior)[:, None] + np.zeros((2, len(patterns)))
        for k in range(cast.shape[1]):
            shares = np.stack([(sides * (cast[:, k] == v)).sum(axis=1) for v in (0, 1)], axis=1) + 1
            shares /= shares.sum(axis=1, keepdims=True)
            wrong = min(shares[0, 1], FALSE_ALARMS)
            shares[0] = 1 - wrong, wrong
            logs += np.where(cast[:, k] < 2, np.log(shares[:, np.minimum(cast[:, k], 1)]), 0)
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(patterns, good.tolist()))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bucket, text, value)`` of all features of a slice of texts; the values of each kind sum to 1 per text."""
    grams, first_gram, words, first = text_features(data, offsets)
    counts = np.diff(first)
    word_text = np.repeat(np.arange(len(counts)), counts)
    gram_text = np.repeat(word_text, np.diff(np.append(first_gram, len(grams))))
    hashes = hash_words(data, offsets).hashes
    _, once = np.unique(hashes ^ mix64(word_text), return_index=True)
    distinct = np.bincount(word_text[once], minlength=len(counts))
    upper = np.add.reduceat(np.append((data >= 65) & (data <= 90), False).astype(np.int64), offsets[:-1])
    upper[np.diff(offsets) == 0] = 0
    n, size = np.maximum(counts, 1), 1 << FEATURE_BITS
    shares = [2 * size + (10 * distinct // n), 2 * size + 11 + np.minimum(10 * upper // np.maximum(np.diff(offsets), 1), 10)]
    grams_per_text = np.maximum(np.bincount(gram_text, minlength=len(counts)), 1)
    texts = np.arange(len(counts))
    return (np.concatenate([grams.astype(np.int64), size + words, *shares]),
            np.concatenate([gram_text, word_text, texts, texts]),
            np.concatenate([1 / grams_per_text[gram_text], 1 / n[word_text], np.ones(2 * len(counts))]))


def train(texts: list[str], good: list[float]) -> np.ndarray:
    """Weights of a logistic model for probabilities ``good``; the last weight is the constant."""
    column = pa.array(texts, pa.large_string())
    parts = [(b, t + start, v) for start, _, data, offsets in text_slices(column) for b, t, v in [_buckets(data, offsets)]]
    weights = np.zeros((2 << FEATURE_BITS) + 23)
    if not parts:
        return weights
    bucket, text, value = (np.concatenate(x) for x in zip(*parts))
    total, target = np.full(len(weights), 1e-8), np.array(good)
    for _ in range(EPOCHS):
        score = np.bincount(text, weights[bucket] * value, len(texts)) + weights[-1]
        error = (target - 1 / (1 + np.exp(-score))) / len(texts)
        gradient = np.bincount(bucket, error[text] * value, len(weights))
        gradient[-1] = error.sum()
        total += gradient * gradient
        weights += 0.3 * gradient / np.sqrt(total)
    return weights


def _score(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                bucket, text, value = _buckets(data, offsets)
                sums = np.bincount(text, weights[bucket] * value, end - start) + weights[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))],
                    ["doc_id", "quality"])

    return score


def classify_quality(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Probability that each document is of good quality.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, quality, kept``, one row per input row; ``kept`` marks a
    ``quality`` of at least one half.  A null or blank text is judged by the
    scorer as a text without words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = {r["votes"]: r["count"] for r in with_votes(texts).groupBy("votes").count().collect()}
    good = label_model(counts)
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = with_votes(texts.filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id", "left_semi")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    weights = train([r["text"] for r in rows], [good[r["votes"]] for r in rows])
    return texts.mapInArrow(_score(weights), "doc_id long, quality double").withColumn("kept", F.col("quality") >= 0.5)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table."""
    return classify_quality(spark.read.parquet(tables_path(tables_dir, "documents")))
