"""Word-level language identification with a linear-chain conditional random field.

Each word is scored for every language by its character n-grams, its affixes
(n-grams that touch the word's edge) and the word itself as a lexicon entry;
learned transition scores say how likely the language changes from one word to
the next.  Forward-backward turns both into a probability per word, which also
labels text that switches languages.  A document's language is the one with
most probability over all its words.

Words are scored in chains of at most ``CHAIN_WORDS`` words, so work per word is
the same in short and in very long texts.  The model is trained on a bounded
sample of labelled documents; runs of words from different documents are joined
into chains, which teaches the transitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import top_k_within_groups
from ..session import tables_path
from .words import SPACES, hash_words, mix64, text_slices

#: Labelled documents per language that the model learns from; more rows are never collected.
SAMPLE_DOCS = 150
CHAIN_WORDS = 64
FEATURE_BITS = 16
EPOCHS = 12

LETTER = regex.compile(r"\p{L}")
SCHEMA = ("doc_id long, lang_pred string, score double, "
          "runs array<struct<first_word: int, n_words: int, lang: string>>")


@dataclass
class Model:
    languages: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(ngram buckets, first n-gram of each word, word buckets, first word of each text)``."""
    words = hash_words(data, offsets, fold_case=True)
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    folded = data.astype(np.uint32)
    folded[(data >= 65) & (data <= 90)] += 32
    folded[~inside] = 32
    before, after = np.append(np.uint32(32), folded[:-1]), np.append(folded[1:], np.uint32(32))
    before[edge[:-1]], after[edge[1:]] = 32, 32
    grams = ((before << 16 | folded << 8 | after) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS))[inside]
    starts = inside & (edge[:-1] | np.append(True, ~inside[:-1]))
    first = np.flatnonzero(starts[inside])
    return grams, first, (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), words.first


def _emissions(model: Model, grams: np.ndarray, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros((0, len(model.languages)), np.float32)
    return np.add.reduceat(model.ngrams[grams], first, axis=0) + model.lexicon[words]


def _passes(scores: np.ndarray, present: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Local, forward and backward factors of every word (chains x words x languages).

    ``present`` marks the words of each chain; chains are filled from the left.
    """
    local, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(transitions)
    forward, backward = local.copy(), np.ones_like(local)
    forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        forward[:, t] *= forward[:, t - 1] @ step
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        passed = (local[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(present[:, t + 1, None], passed / passed.sum(axis=1, keepdims=True), 1)
    return local, forward, backward


def _expectations(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities and expected transition counts of full chains."""
    local, forward, backward = _passes(scores, np.ones(scores.shape[:2], bool), transitions)
    chance = forward * backward
    pairs = forward[:, :-1, :, None] * np.exp(transitions) * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    return chance / chance.sum(axis=2, keepdims=True), (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def _word_chances(model: Model, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward-backward over the words of several texts, cut into chains."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(scores)) - first[text]
    chains = -(-counts // CHAIN_WORDS)
    row = (np.cumsum(chains) - chains)[text] + place // CHAIN_WORDS
    padded = np.zeros((int(chains.sum()), CHAIN_WORDS, scores.shape[1]), np.float32)
    present = np.zeros(padded.shape[:2], bool)
    padded[row, place % CHAIN_WORDS] = scores
    present[row, place % CHAIN_WORDS] = True
    _, forward, backward = _passes(padded, present, model.transitions)
    chance = (forward * backward)[row, place % CHAIN_WORDS]
    return chance / chance.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 0) -> Model:
    """Fit the field by stochastic gradient ascent on its log-likelihood."""
    languages = sorted(set(labels))
    size = len(languages)
    model = Model(languages, *(np.zeros((1 << FEATURE_BITS, size), np.float32) for _ in range(2)),
                  np.zeros((size, size), np.float32))
    if size < 2:
        return model
    rng = np.random.default_rng(seed)
    runs = []  # (n-gram buckets of each word, word bucket, language)
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode(), np.uint8)
        grams, first, words, _ = text_features(data, np.array([0, len(data)]))
        parts = np.split(grams, first[1:]) if len(words) else []
        cuts = np.cumsum(rng.integers(8, 33, len(words) // 8 + 1))
        for a, b in zip(np.append(0, cuts[:-1]), cuts):
            if a < len(words):
                runs.append((parts[a:b], words[a:b], languages.index(label)))
    # Runs are drawn evenly over languages, so a frequent one does not become the default.
    weight = 1 / np.bincount([r[2] for r in runs], minlength=size)[[r[2] for r in runs]]
    totals = [np.full(w.shape, 1e-3, np.float32) for w in (model.ngrams, model.lexicon, model.transitions)]
    for _ in range(EPOCHS * max(1, len(runs) // 512)):
        drawn = [runs[k] for k in rng.choice(len(runs), 512, p=weight / weight.sum())]
        parts = [p for r in drawn for p in r[0]]
        words = np.concatenate([r[1] for r in drawn])
        gold = np.repeat([r[2] for r in drawn], [len(r[1]) for r in drawn])
        used = len(words) // CHAIN_WORDS * CHAIN_WORDS
        if not used:
            used, shape = len(words), (1, len(words))
        else:
            shape = (used // CHAIN_WORDS, CHAIN_WORDS)
        parts, words, gold = parts[:used], words[:used], gold[:used]
        lengths = np.array([len(p) for p in parts])
        grams = np.concatenate(parts)
        scores = _emissions(model, grams, np.cumsum(lengths) - lengths, words)
        chance, moved = _expectations(scores.reshape(*shape, size), model.transitions)
        error = np.eye(size, dtype=np.float32)[gold] - chance.reshape(-1, size)
        chains = gold.reshape(shape)
        seen = np.zeros((size, size))
        np.add.at(seen, (chains[:, :-1].ravel(), chains[:, 1:].ravel()), 1)
        spread = np.repeat(error, lengths, axis=0)
        steps = [np.stack([np.bincount(at, e[:, k], 1 << FEATURE_BITS) for k in range(size)], axis=1)
                 for at, e in ((grams, spread), (words, error))] + [seen - moved]
        for weights, total, gradient in zip((model.ngrams, model.lexicon, model.transitions), totals, steps):
            gradient = (gradient / used).astype(np.float32)
            total += gradient * gradient
            weights += 0.1 * gradient / np.sqrt(total)
    return model


def _predict(model: Model):
    names = np.array(model.languages, object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                grams, first_gram, words, first = text_features(data, offsets)
                chance = _word_chances(model, _emissions(model, grams, first_gram, words), first)
                counts = np.diff(first)
                sums = np.zeros((end - start, len(names)))
                filled = np.flatnonzero(counts)
                if len(filled):
                    sums[filled] = np.add.reduceat(chance, first[:-1][filled], axis=0, dtype=np.float64)
                texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
                known = np.array([bool(LETTER.search(t)) for t in texts]) & (counts > 0)
                best = sums.argmax(axis=1)
                score = np.clip(sums.max(axis=1) / np.maximum(counts, 1), 0, 1)
                word_best = chance.argmax(axis=1)
                turn = np.zeros(len(words) + 1, bool)
                turn[first] = True
                turn[1:-1] |= word_best[1:] != word_best[:-1]
                at = np.flatnonzero(turn[:-1])
                text = np.searchsorted(first, at, side="right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array((at - first[text]).astype(np.int32)),
                     pa.array(np.diff(np.append(at, len(words))).astype(np.int32)),
                     pa.array(names[word_best[at]], pa.string())], ["first_word", "n_words", "lang"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start),
                    pa.array(np.where(known, names[best], "und"), pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), runs),
                ], ["doc_id", "lang_pred", "score", "runs"])

    return predict


def label_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Language of every document and of the word runs within it.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, lang_pred, score, runs``, one row per input row: the score is
    the language's mean probability over all words, ``runs`` are the stretches
    of words labelled alike.  A text that is null or has no letters is ``und``
    with score 0; so is every text if there is no model.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<first_word: int, n_words: int, lang: string>>").alias("runs"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(model), SCHEMA)


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """Train on up to ``sample_docs`` documents per value of ``lang``, chosen by a hash of ``doc_id``.

    Rows without a label or text are passed over; without any labelled row there is no model.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    chosen = top_k_within_groups(labelled.select("doc_id", "lang").withColumn("_order", F.xxhash64("doc_id")),
                                 ["lang"], [F.col("_order"), F.col("doc_id")], sample_docs, "doc_id")
    rows = labelled.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "text", "lang").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["doc_id"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def held_out(doc_id: Column) -> Column:
    """Marks a fixed quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every text of the ``documents`` table, with a held-out quarter marked."""
    docs = spark.read.parquet(tables_path(tables_dir, "documents"))
    model = fit(docs.filter(~held_out(F.col("doc_id"))))
    return label_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "runs")
