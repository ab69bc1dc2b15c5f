"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

1. Every text becomes its set of word shingles.  Texts with equal sets share a
   digest and are represented by one of them from here on, so thousands of
   copies cost one row.
2. A SuperMinHash signature (Ertl, 2017) gives each shingle a permutation of
   the signature's places: in round ``j`` a shingle offers the value ``j + r``
   to the ``j``-th place of its permutation.  A text is finished as soon as
   every place is filled, because later rounds only offer larger values; most
   texts need two or three rounds.  The ranks of one shingle are correlated,
   which lowers the variance of the estimate.
3. Signatures are cut into bands.  Texts that share a band meet in a bucket.
4. Instead of pairing a bucket's members with each other, every member is
   paired with the member that meets most other texts (the text the others
   were copied from, if there is one).  Links are confirmed on the full
   shingle sets and joined into components.
5. Members that are still apart from others of their bucket are compared
   within tasks, in blocks of bounded size: by signature first, then by their
   sets.  Links inside a component are never enumerated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize, tables_path
from .words import hash_runs, hash_words, mix64, text_slices

SHINGLE_WORDS = 5
PLACES = 128
BANDS, ROWS = 21, 6
#: Members of one bucket that one task compares with as many others.
BLOCK_ROWS = 2048
#: Share of equal signature places below which a pair at the threshold is not expected (4 deviations).
SLACK = 0.13

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>, places binary"


def _sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, slice by slice."""
    for start, end, data, offsets in text_slices(column):
        runs, text = hash_runs(hash_words(data, offsets, fold_case=True), SHINGLE_WORDS, short_texts=True)
        cuts = np.searchsorted(text, np.arange(end - start + 1))
        yield [np.unique(runs[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def super_minhash(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Signatures (``n`` x ``PLACES``) of the sets whose elements ``owner`` assigns."""
    empty = np.uint32(0xFFFFFFFF)
    signature = np.full((n, PLACES), empty)
    flat = signature.reshape(-1)
    first = elements & np.uint64(PLACES - 1)
    step = (elements >> np.uint64(8)) | np.uint64(1)
    for j in range(PLACES):
        if not len(elements):
            break
        place = ((first + np.uint64(j) * step) & np.uint64(PLACES - 1)).astype(np.int64)
        value = (mix64(elements + np.uint64(j)) >> np.uint64(39)).astype(np.uint32) | np.uint32(j << 25)
        np.minimum.at(flat, owner * PLACES + place, value)
        going = (signature == empty).any(axis=1)[owner]
        elements, owner, first, step = elements[going], owner[going], first[going], step[going]
    return signature


def _band_keys(signature: np.ndarray) -> np.ndarray:
    parts = signature[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = mix64(keys ^ parts[:, :, k])
    return keys.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets], np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            signature = super_minhash(np.concatenate(sets), owner, len(sets))
            keys, low = _band_keys(signature), (signature & np.uint32(0xFF)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(sets)),
                pa.array(sizes),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([k if n else None for k, n in zip(keys, sizes)], pa.list_(pa.int64())),
                pa.array([p.tobytes() if n else None for p, n in zip(low, sizes)], pa.binary()),
            ], ["doc_id", "n_shingles", "digest", "bands", "places"])
            row += len(sets)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for sets in _sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(sets)), pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "digest", "shingles"])
            row += len(sets)


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return int((y[at] == x).sum())


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = _shared(x, y)
    return 100 * both >= percent * (len(x) + len(y) - both)


def _links(percent: int):
    """Keep the pairs whose two shingle sets are alike."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [_alike(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent)
                     for pair in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return links


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    sides = [sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"s_{k}"),
                         F.length("shingles").alias(f"n_{k}")) for k in ("a", "b")]
    sized = pairs.join(sides[0].select("a", "n_a"), "a").join(sides[1].select("b", "n_b"), "b")
    fitting = sized.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
    both = fitting.distinct().join(sides[0].drop("n_a"), "a").join(sides[1].drop("n_b"), "b")
    return both.select("a", "b", "s_a", "s_b").mapInArrow(_links(percent), "a long, b long")


def _close_pairs(percent: int):
    """Links between members of different components within one pair of blocks.

    Signatures pick the likely pairs and full shingle sets decide.  Two members
    may meet in several buckets and are compared in that of their first common
    band.  Members that a link has joined are not compared again, so a task
    returns fewer links than it has members.
    """
    least = int(PLACES * (percent / 100 - SLACK))

    def compare(group):
        rows = np.frombuffer(b"".join(group["places"]), np.uint8).reshape(-1, PLACES)
        bands, key = np.stack(group["bands"].to_list()), group["key"].iloc[0]
        ids, parts, sides = (group[c].to_numpy(copy=True) for c in ("doc_id", "component", "side"))
        sizes = np.array([len(x) // 8 for x in group["shingles"]])
        shingles, numbers = np.unique(np.frombuffer(b"".join(group["shingles"]), np.uint64), return_inverse=True)
        sets = np.split(numbers.astype(np.int32), np.cumsum(sizes)[:-1])
        marked = np.zeros(len(shingles), bool)
        later = np.arange(len(ids))
        found = []
        for i in np.flatnonzero(sides != 2):
            near = np.flatnonzero((sides != 1) & (parts != parts[i]) & ((sides != 0) | (later > i)))
            near = near[(rows[near] == rows[i]).sum(axis=1) >= least]
            near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == key]
            if not len(near):
                continue
            marked[sets[i]] = True
            ends = np.cumsum(sizes[near])
            both = np.add.reduceat(marked[np.concatenate([sets[k] for k in near])], ends - sizes[near], dtype=np.int64)
            marked[sets[i]] = False
            for k in near[100 * both >= percent * (sizes[i] + sizes[near] - both)]:
                if parts[k] != parts[i]:
                    found.append((ids[i], ids[k]))
                    parts[parts == parts[k]] = parts[i]
        return type(group)(found, columns=["a", "b"]).astype("int64")

    return compare


def _open_links(members: DataFrame, leaders: DataFrame, components: DataFrame, sketches: DataFrame,
                sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket members that are still in different components.

    A bucket with more than ``BLOCK_ROWS`` open members is cut into blocks and
    each pair of blocks is compared by its own task.
    """
    rest = members.join(leaders, "key").filter(F.col("doc_id") != F.col("leader")).select("key", "doc_id")
    rest = rest.join(components, rest.doc_id == components.vertex, "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    buckets = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count(F.lit(1)).alias("n")).filter("low <> high")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    rows = rest.join(buckets, "key").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Block x meets block y once, in task (min, max); side 0 marks a block that meets itself.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "doc_id", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"))
    signed = sketches.select("doc_id", "digest", "bands", "places").dropDuplicates(["doc_id", "digest"])
    rows = rows.join(signed, "doc_id").join(sets, ["doc_id", "digest"])
    return rows.groupBy("key", "x", "y").applyInPandas(_close_pairs(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent alike.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks that document.

    A null, empty or blank text has no shingles and is linked with nothing; a
    text shorter than a shingle counts as one.  Rows that repeat a ``doc_id``
    are one document with the links of all its texts.  A row without
    ``doc_id`` joins the component of equal texts, if any, and is not kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(texts.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    equal = sketches.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    equal = materialize(equal, "equal-sets")

    bands = sketches.join(equal, (sketches.doc_id == equal.first_id) & (sketches.digest == equal.digest), "left_semi")
    bands = bands.select("doc_id", F.explode("bands").alias("key")).distinct()
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = materialize(bands.join(shared, "key"), "bucket-members")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leaders = members.select("key", "doc_id").join(met, "doc_id").groupBy("key").agg(
        F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("best")).select("key", (-F.col("best.id")).alias("leader"))
    leaders = materialize(leaders, "bucket-leaders")
    spokes = members.join(leaders, "key").filter(F.col("doc_id") != F.col("leader")).select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()

    # The list of candidates grows with the corpus, so it is never broadcast.
    candidates = members.select("doc_id").distinct().hint("merge")
    sets = materialize(texts.join(candidates, "doc_id", "left_semi").mapInArrow(
        _full_sets, "doc_id long, digest binary, shingles binary"), "shingle-sets")
    links = materialize(_confirm(spokes, sets, percent), "links")
    components = connected_components(links)
    more = materialize(_open_links(members, leaders, components, sketches, sets, percent), "links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    named = equal.join(components, equal.first_id == components.vertex, "left").select(
        F.col("digest"), F.coalesce("component", "first_id").alias("component_id"))
    own = sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return own.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table at 85 per cent similarity."""
    return near_duplicates(spark.read.parquet(tables_path(tables_dir, "documents")), percent=85)
