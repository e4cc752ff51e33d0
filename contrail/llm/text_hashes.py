"""Hashes of words and of word shingles for many texts at once, from Arrow string arrays.

Works on UTF-8 bytes: a word is what stands between ASCII white space, and only
A to Z count as upper case. Every word gets the 64-bit sum of a random value
for each byte times a random odd value for its place, then a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**64, 1 << 12, np.uint64) | np.uint64(1)
_STEP = _random.integers(1, 2**64, 64, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text, so that working arrays stay small; a longer text comes alone."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else np.zeros(1, np.int32)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, int(ends[first]) + max_bytes, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word of ``texts`` (no NULLs), and where each text's words begin, with the total last."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
    bounds = ends - ends[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    times = _PLACE[place & (len(_PLACE) - 1)]
    if lengths.max() > len(_PLACE):
        far = np.flatnonzero(place >= len(_PLACE))
        times[far] = mix(times[far] + (place[far] >> 12).astype(np.uint64)) | np.uint64(1)
    sums = np.add.reduceat(_BYTE[data[letters]] * times, first)
    return mix(sums + lengths.astype(np.uint64)), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and where each text's runs begin, with the total last.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(bounds[:-1] - out[:-1], n) + np.arange(out[-1])
    padded = np.append(words, np.zeros(size, np.uint64))
    total = np.zeros(len(at), np.uint64)
    left = np.repeat(counts, n) - (at - np.repeat(bounds[:-1], n))
    for k in range(size):
        total += np.where(left > k, padded[at + k] * _STEP[k], np.uint64(0)) if (counts < size).any() else padded[at + k] * _STEP[k]
    return mix(total + np.minimum(np.repeat(counts, n), size).astype(np.uint64)), out
