"""Words of many texts at once, as numpy arrays over an Arrow string column.

A column of texts is one run of UTF-8 bytes with an offset for each row.  The
functions here find the words of all rows with a few passes over those bytes,
so the Python part of a job costs nanoseconds a character, not microseconds a
word.  Nothing here knows Spark; jobs call it inside ``mapInArrow``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling hash; odd numbers have an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Rows are cut into slices of about this many bytes, which bounds the memory of the arrays below.
SLICE_BYTES = 1 << 20

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(word_bytes) -> np.ndarray:
    """A table over the 256 byte values that is True for bytes of words."""
    table = np.zeros(256, bool)
    table[list(word_bytes)] = True
    return table


#: White space is the blank and the characters from tab to carriage return.
NOT_SPACE = byte_table(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: Digits, letters from A to Z of either case, and every character beyond ASCII.
ALPHANUMERIC = byte_table(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each input bit affects all output bits."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's and its inverse's powers from 0 to ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = 1 << int(n).bit_length()
        for name, base in (("_powers", int(BASE)), ("_inverses", pow(int(BASE), -1, 1 << 64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


@dataclass
class Words:
    """The words of a slice of rows: byte bounds, 64-bit hashes, and each row's range of words."""

    data: np.ndarray     # the slice's bytes, lower-cased if asked
    bounds: np.ndarray   # byte offsets of the rows in data, one more than rows
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # one past the last byte of each word
    first: np.ndarray    # index of each row's first word, one more than rows
    sums: np.ndarray | None  # running sum of the rolling hash over data

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes; equal words have equal hashes."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, inverses = _power_tables(len(self.data))
        return mixed((self.sums[ends] - self.sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if len(column) else pa.array([], pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES):
    """Yield (first row, last row + 1, bytes, offsets) for runs of whole rows of about ``size`` bytes."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
               lower: bool = True, hashed: bool = True) -> Words:
    """Find the maximal runs of word bytes within each row."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = inside[1:] != inside[:-1]      # edge[i]: byte i differs in kind from byte i - 1
    cut = offsets[1:-1]                    # a word that runs into the next row ends there
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    edges = np.flatnonzero(edge)
    if len(cut):
        edges = np.sort(np.concatenate([edges, cut, cut]))
    starts, ends = edges[::2], edges[1::2]
    sums = None
    if hashed:
        powers, _ = _power_tables(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)


def window_hashes(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and where each row's runs begin.

    A row with fewer words, but not none, has its whole sequence as its only run.
    """
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    out = np.zeros(first[-1], np.uint64)
    n = len(hashes)
    if n >= width:
        rolled = np.zeros(n - width + 1, np.uint64)
        for k in range(width):
            rolled = rolled * BASE + hashes[k:n - width + 1 + k]
        at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
        full = np.repeat(counts >= width, runs)
        out[full] = rolled[at[full]]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[row])
        for h in hashes[words.first[row]:words.first[row + 1]].tolist():
            value = (value * int(BASE) + h) % (1 << 64)
        out[first[row]] = value
    return mixed(out), first
