"""Hashed word shingles of many texts at once, with numpy: the sets that near-duplicate joins compare.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A shingle is `size`
consecutive words; a text with fewer words has its whole sequence as its only shingle, and a text
without words has none. A shingle is represented by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, so distinct values stay distinct)."""
    x = values.copy()
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounded stretches of the data that end at white space, so that no word is cut."""
    start = 0
    while start < len(data):
        end = start + _SLICE_BYTES
        while end < len(data):
            gap = np.flatnonzero(_SPACE[data[end : end + _SLICE_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end += _SLICE_BYTES
        end = min(end, len(data))
        yield start, end
        start = end


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit hash of every word in an array of UTF-8 bytes."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for begin, end in _slices(data):
        part = data[begin:end]
        solid = np.flatnonzero(~_SPACE[part])
        if not len(solid):
            continue
        first = np.flatnonzero(np.diff(solid, prepend=-2) > 1)
        lengths = np.diff(first, append=len(solid))
        within = np.arange(len(solid)) - np.repeat(first, lengths)
        # Unrelated odd factors: with powers of one number, some pairs of repetitive words would share a hash.
        factors = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64)) | np.uint64(1)
        sums = np.add.reduceat(_BYTE_VALUES[part[solid]] * factors[within], first)
        starts.append(solid[first] + begin)
        hashes.append(mix(sums + lengths.astype(np.uint64)))
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    encoded = [(text or "").encode() for text in texts]
    ends = np.cumsum([len(text) + 1 for text in encoded])
    starts, words = word_hashes(np.frombuffer(b"\n".join(encoded), np.uint8))
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    rolled = words.copy()
    for _ in range(size - 1):
        rolled = mix(rolled[:-1] * _STEP + words[len(words) - len(rolled) + 1 :]) if len(rolled) else rolled
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= size:
            sets.append(np.unique(rolled[low : high - size + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            for word in words[low:high]:
                whole = mix(np.array([whole]) * _STEP + word)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
