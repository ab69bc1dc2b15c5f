"""Words of whole text columns as numpy arrays, without a Python object per word.

A word is a run of characters other than space, tab, LF, VT, FF and CR.  Texts
are handled as the UTF-8 bytes of an Arrow column, in slices of about a
megabyte, so memory does not grow with the batch; a longer text is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix64(np.arange(256)) | np.uint64(1)
BYTE_CODES[SPACES] = 0
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
PLACE_FACTOR = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Words:
    """Word hashes of a slice of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(start row, end row, bytes, offsets)`` of slices of a text column; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """A 64-bit hash of every word; ``fold_case`` lower-cases A-Z only."""
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    space = SPACES[data]
    starts = ~space
    starts[1:] &= space[:-1] | edges[1:-1]
    at = np.flatnonzero(starts)
    first = np.searchsorted(at, offsets)
    if not len(at):
        return Words(np.zeros(0, np.uint64), first)
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), PLACE_FACTOR))
    codes = (FOLDED_CODES if fold_case else BYTE_CODES)[data[at[0]:]]
    return Words(mix64(np.add.reduceat(codes * powers[place], at - at[0])), first)


def hash_runs(words: Words, length: int, short_texts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, text)`` of every run of ``length`` consecutive words within one text.

    With ``short_texts``, a text with fewer words gives its whole sequence as one run.
    """
    counts = words.counts
    n = len(words.hashes)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    padded = np.append(words.hashes, np.zeros(length, np.uint64))
    total = np.zeros(n, np.uint64)
    factors = mix64(np.arange(1, length + 1)) | np.uint64(1)
    short = (counts < length)[text] if short_texts else None
    for k, factor in enumerate(factors):
        term = padded[k:k + n] * factor
        if short is not None:
            term[short & (left <= k)] = 0
        total += term
    whole = left >= length
    if short is not None:
        whole |= short & (left == counts[text])
    return mix64(total[whole]), text[whole]
