"""Hashed words and word shingles of whole texts, a batch at a time.

Python tasks receive Arrow batches; the functions here turn a batch of UTF-8
texts into NumPy arrays of 64-bit word hashes without a Python step per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
WINDOW = 1 << 18

#: A-Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (blank, tab to carriage return) separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of letters and digits; bytes from 128 on belong to letters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Words of letters and digits in lower-case UTF-8, and what separates them.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
PIECE = 1 << 20


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The alphanumeric words of a whole text, with A-Z in lower case.

    A long text comes in pieces that end between words, so that only the words of
    one piece are held at a time.
    """
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text[start:end].lower())
        start = end


def word_places(text: bytes) -> Iterator[tuple[int, int]]:
    """Where each of these words begins and ends, in bytes."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        for word in _WORD.finditer(text[start:end].lower()):
            yield start + word.start(), start + word.end()
        start = end


def each_text(column) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; null is empty."""
    for x in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()):
        yield x.as_py() or b""


def text_slices(column, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The column's texts in lists of about ``size`` bytes, or one longer text; null is empty."""
    out, held = [], 0
    for text in each_text(column):
        if out and held + len(text) > size:
            yield out
            out, held = [], 0
        out.append(text)
        held += len(text)
    if out:
        yield out


def texts_of(column) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty."""
    return [x or b"" for x in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(texts: list[bytes], inside: np.ndarray = SPACED, lead: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and where each text's words begin.

    ``inside`` marks the bytes that belong to words, of which only the first ``lead``
    count if given.  The second array has one
    more entry than there are texts.  A word's hash is a polynomial in its
    bytes, taken from running sums over a window of the batch; windows end
    between words, so that a text of any length needs a fixed amount of memory
    besides its bytes and its hashes.
    """
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)]
    mask = inside[data]
    change = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + WINDOW, side="right")))
        length = int(ends[last - 1] - begin)
        size = 1 << max(18, length.bit_length())
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[begin:begin + length].astype(np.uint64) + np.uint64(1)) * _powers(MULTIPLIER, size)[:length],
                  out=sums[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        e = e if lead is None else np.minimum(e, s + lead)
        hashes[first:last] = (sums[e] - sums[s]) * _powers(INVERSE, size)[s]
        first = last
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    heads = np.concatenate([[1], 1 + np.cumsum(lengths + 1)])
    return mix(hashes), np.searchsorted(starts, heads)


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    Fewer than ``width`` words make one shingle of them all; no words, none.
    """
    words, bounds = word_hashes(texts)
    powers = _powers(MULTIPLIER, max(8, width))
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * powers[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            out.append(mix(np.sum(words[a:b] * powers[:b - a], dtype=np.uint64, keepdims=True))[:b - a])
    return out
