"""Vectorised scanning of text columns inside Arrow tasks: words, shingles and fingerprints of byte spans.

Texts are read as UTF-8 bytes. A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Fingerprints are 64-bit, so equal spans always have equal ones and different spans collide with a chance of
about 2**-64 for each pair. Words of any length are mixed piece by piece. The polynomial of ``SpanHash`` gives any span's fingerprint at once, but is
only for spans of up to some hundred bytes: modulo 2**64, longer ones can be made to cancel out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are scanned in groups of about this many bytes, so that a task's memory does not follow the batch size.
GROUP_BYTES = 2 << 20

#: Longer words are digested one by one.
LONG_WORD = 256

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Rows first..last of a batch: their bytes joined, and where each row begins (one more entry than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def grouped_texts(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """Cut a string column into row groups of about ``group_bytes``; a longer text is a group of its own. NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        yield Texts(first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of words, eight bytes at a time for all words that are long enough; the few very long ones are digested on their own."""
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    lengths = ends - starts
    out = mixed(lengths.astype(np.uint64) + BASE)
    left = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    for done in range(0, LONG_WORD, 8):
        if not len(left):
            break
        rest = lengths[left] - done
        unused = (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        out[left] = mixed(out[left] ^ (eights[starts[left] + done] << unused))
        left = left[rest > 8]
    for k in np.flatnonzero(lengths > LONG_WORD).tolist():
        out[k] = int.from_bytes(hashlib.blake2b(data[starts[k]: ends[k]], digest_size=8).digest())
    return out


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHash:
    """Fingerprints of any byte spans of one group of texts, each in constant time after one pass."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the index of its first word (one more entry than rows)."""
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    gap = apart[data]
    before, after = border[:-1].copy(), border[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words within a row, and for each row the index of its first one.

    A row with fewer words has its whole sequence as one shingle, which never equals a full one; a row without words
    has none.
    """
    counts = np.diff(rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], n)
    ends = np.repeat(rows[1:], n)
    out = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k, factor in enumerate(powers(BASE, size + 1)[1:]):
        out += np.where(starts + k < ends, padded[starts + k] * factor, np.uint64(k))
    return mixed(out), first
