"""Words and word windows of many texts as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend on the word's bytes alone, so they are equal on every
machine and in every run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.Generator(np.random.PCG64(20240607)).integers(0, 1 << 64, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Words(NamedTuple):
    """Hashes of all words in order; text i has the words from starts[i] to starts[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, PIECE_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > PIECE_BYTES:
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def hash_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Hash every word of a column of texts; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    solid = ~_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    opens[text_starts] = solid[text_starts]
    closes = solid
    closes[:-1] &= opens[1:] | _SPACE[data[1:]]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(last, first[at] + PIECE_BYTES, "right")))
        base = first[at]
        piece = data[base:last[to - 1]]
        powers, inverses = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * powers[:len(piece)], out=sums[1:])
        begin, end = first[at:to] - base, last[at:to] - base
        hashes[at:to] = (sums[end] - sums[begin]) * inverses[begin]
        at = to
    return Words(mix(hashes), np.searchsorted(first, bounds))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position, made from the hashes of its halves."""
    if length == 1:
        return words
    n = max(0, len(words) - length + 1)
    half = length // 2
    left = window_hashes(words, half)
    right = left if length == 2 * half else window_hashes(words, length - half)
    return mix(left[:n] * _BASE + right[half:half + n])


def inside_text(words: Words, length: int) -> np.ndarray:
    """For each window position, whether the window lies within one text."""
    text = words.text_of_word()
    n = max(0, len(text) - length + 1)
    return text[:n] == text[length - 1:length - 1 + n]


def small_parts(texts: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES // 2):
    """Consecutive slices of a column, each of few bytes unless one text alone is larger."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes and the text of each; a text shorter than one window is a window itself."""
    text = words.text_of_word()
    at = np.flatnonzero(inside_text(words, length))
    hashes, owners = [window_hashes(words.hashes, length)[at]], [text[at]]
    sizes = np.diff(words.starts)
    for size in range(1, length):
        short = np.flatnonzero(sizes == size)
        if len(short):
            hashes.append(window_hashes(words.hashes, size)[words.starts[short]])
            owners.append(short)
    return np.concatenate(hashes), np.concatenate(owners)
