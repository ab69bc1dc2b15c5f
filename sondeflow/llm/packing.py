"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized where they lie; only piece lengths and checksums go
on.  Bins are filled by minimum bin slack: the longest piece left opens a bin,
and subset-sum dynamic programming over the lengths still available, with the
reachable sums held as the bits of one integer, finds the combination that
fills the rest best.  That combination is removed as often as its lengths
last, so the plan needs one step per distinct length at most and works on a
histogram of at most ``capacity`` lengths, however many documents there are.
Pieces are then numbered within their length and look up their place.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import number_within_groups
from ..session import materialize, tables_path
from .words import text_slices

CAPACITY = 4096
END_ID = 1
#: Words and word stems whose ids a Python worker remembers.
CACHED_WORDS = 500_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Letters of Latin-1 followed by ASCII punctuation other than the apostrophe: the tokenizer splits such
#: a word into exactly these two parts.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by word, as bytes.

    For tokenizers that drop white space and never join words.  Most words are
    a stem and some punctuation; the stem goes straight to the tokenizer's
    model, without the slow splitting patterns.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        plain = json.loads(tokenizer) | {
            "normalizer": None, "added_tokens": [],
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}}
        self.model = Tokenizer.from_str(json.dumps(plain))
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, text: str, tokenizer) -> bytes:
        if text not in self.parts:
            if len(self.parts) > CACHED_WORDS:
                self.parts = {"": b""}
            self.parts[text] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.parts[text]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain:
            ids = self._part(plain[1].lower(), self.model) + self._part(plain[2], self.tokenizer)
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


_WORD_IDS: dict[int, WordIds] = {}


def _tokenize(tokenizer: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([END_ID], "<u4").tobytes()
    key = zlib.crc32(tokenizer.encode())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _WORD_IDS.setdefault(key, None) or WordIds(tokenizer)
        _WORD_IDS[key] = ids_of
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in text_slices(batch.column(1)):
                rows = []
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    found = b"".join(map(ids_of.__getitem__, data[a:b].tobytes().split())) + end
                    for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                        part = found[at:at + 4 * capacity]
                        rows.append((ids[first + k], piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return pieces


def _fullest(lengths: list[int], left: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest length and those that fill the rest of the bin best, with how often each is used."""
    room = capacity - lengths[0]
    mask, reachable, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        for _ in range(min(left[length] - (length == lengths[0]), room // length)):
            more = (reachable | reachable << length) & mask
            if more == reachable:
                break
            steps.append((length, reachable))
            reachable = more
        if reachable >> room:
            break
    uses = defaultdict(int, {lengths[0]: 1})
    total = reachable.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            uses[length] += 1
            total -= length
    return uses


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(number of bins, {length: uses per bin})``, covering the histogram exactly."""
    left, plan = dict(histogram), []
    lengths = sorted((n for n, count in left.items() if count), reverse=True)
    while lengths:
        uses = _fullest(lengths, left, capacity)
        bins = min(left[n] // k for n, k in uses.items())
        plan.append((bins, dict(uses)))
        for n, k in uses.items():
            left[n] -= bins * k
        lengths = [n for n in lengths if left[n]]
    return plan


def _place(plan: list[tuple[int, dict[int, int]]], capacity: int):
    """Turn a piece's length and number within that length into its bin and offset."""
    segments, taken, sequence = [], defaultdict(int), 0
    for bins, uses in plan:
        offset = 0
        for length, k in uses.items():
            segments.append((length, taken[length], k, sequence, offset))
            taken[length] += bins * k
            offset += length * k
        sequence += bins
    table = np.array(sorted(segments), np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            rank = rank - 1
            _, start, uses, first, offset = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            bin_no, k = np.divmod(rank - start, uses)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first + bin_no), pa.array(offset + k * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as possible.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A document is its tokens and one end token; a null text counts as empty.
    Only documents longer than a sequence are cut.  Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  Rows
    that repeat a ``doc_id`` are packed as separate documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(texts.mapInArrow(_tokenize(tokenizer, capacity), PIECE_SCHEMA), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = number_within_groups(pieces, ["length"], ["doc_id", "piece"], "piece").drop("prev_value")
    return ranked.mapInArrow(_place(plan_bins(histogram, capacity), capacity),
                             PIECE_SCHEMA + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(tables_path(tables_dir, "documents")), path)
