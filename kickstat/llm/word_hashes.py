"""Vectorised hashing of the words and word shingles of whole texts, for Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Texts are hashed in segments of a few hundred kilobytes cut at
white space, so memory follows the number of words, never the length of one text times eight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: A random value for every byte, an odd base for positions and one for word order.
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ORDER = np.uint64(0xD1B54A32D192ED03)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n, modulo 2**64."""
    size = SEGMENT_BYTES + 1
    while size < n:
        size *= 2
    if size not in _powers:
        inverse = pow(_BASE, -1, 2**64)
        both = []
        for base in (_BASE, inverse):
            values = np.full(size, base, dtype=np.uint64)
            values[0] = 1
            both.append(np.multiply.accumulate(values))
        if size > SEGMENT_BYTES + 1:  # one very long word: don't keep its table
            return both[0], both[1]
        _powers[size] = (both[0], both[1])
    return _powers[size]


def _segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that end between words or between texts."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(start + SEGMENT_BYTES, end)
        while stop < end and _IN_WORD[data[stop]]:
            text_end = int(offsets[np.searchsorted(offsets, stop)])
            gaps = np.flatnonzero(~_IN_WORD[data[stop : min(stop + SEGMENT_BYTES, text_end)]])
            stop = stop + int(gaps[0]) if len(gaps) else min(stop + SEGMENT_BYTES, text_end)
            if stop == text_end:
                break
        yield start, stop
        start = stop


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words start (one more entry)."""
    data, offsets = text_buffers(texts)
    hashes, starts_of_words = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _segments(data, offsets):
        part = data[low:high]
        inside = _IN_WORD[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        texts_here = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        begins[texts_here] |= inside[texts_here]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        # White space and what follows a word's end adds nothing to a sum over bytes.
        powers, inverses = _position_powers(len(part))
        values = _BYTE_VALUES[_LOWER[part]] * powers[: len(part)]
        values[~inside] = 0
        hashes.append(mix(np.add.reduceat(values, starts) * inverses[starts]))
        starts_of_words.append(starts + low)
    begins_at = np.concatenate(starts_of_words)
    return np.concatenate(hashes), np.searchsorted(begins_at, offsets)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` words; entry i starts at word i."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, length):
        total *= _ORDER
        total += words[i : n + i]
    return mix(total)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle as a whole."""
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(length, len(words))))


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The shingle set of every text, in order."""
    words, bounds = hash_words(texts)
    for i in range(len(bounds) - 1):
        yield shingle_set(words[bounds[i] : bounds[i + 1]], length)


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `most` bytes of text each, a longer text alone.

    Arrow would keep the memory of the batches before this one for later; tasks of several stages
    share an executor, so it goes back to the system.
    """
    pa.default_memory_pool().release_unused()
    _, offsets = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
