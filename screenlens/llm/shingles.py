"""Word shingles of a text as sorted arrays of 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20_240_601)
_BYTE_CODES = _random.integers(1 << 63, size=256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1 << 63, size=1 << 12, dtype=np.uint64) | np.uint64(1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> _SHIFT)) * _MULTIPLIER
    return (x ^ (x >> _SHIFT)) * _MULTIPLIER


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words lie between ASCII white space, and A-Z count as lower case."""
    data = np.frombuffer(text.encode().translate(_LOWER), np.uint8)
    in_word = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    codes = _BYTE_CODES[data[in_word]] * _PLACE_CODES[place % len(_PLACE_CODES)] + (place // len(_PLACE_CODES)).astype(np.uint64)
    return mixed(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words; of the whole text when it has fewer; none without words."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : i + count])
    return np.unique(out)
