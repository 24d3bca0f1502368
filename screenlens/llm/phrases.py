"""Cut bytes into phrases at content-defined triggers, by rolling hashes over whole arrays."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from screenlens.llm.shingles import mixed

#: Bytes of a trigger.
TRIGGER = 36
#: Windows handled at a time; places within are told by this many bits.
PLACE_BITS = 20
SEGMENT = (1 << PLACE_BITS) - 4096

_CODES = np.random.default_rng(20_240_603).integers(1 << 63, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, for every place of a segment."""
    places = (1 << PLACE_BITS) + 1
    powers = [np.full(places, f, np.uint64) for f in (_BASE, pow(_BASE, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return tuple(powers)


class RollingHash:
    """Hashes of any substrings of ``data``, which has at most 2**20 bytes."""

    def __init__(self, data: np.ndarray):
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _powers()[0][: len(data)], dtype=np.uint64)])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * _powers()[1][start])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        count = len(self._sums) - size
        return mixed((self._sums[size:] - self._sums[:count]) * _powers()[1][:count])


class Phrases(NamedTuple):
    """Runs of windows that share their trigger: its hash, the hash of the run's bytes, first window and number of windows."""

    trigger: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours, from running minima of blocks to either side."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return np.minimum(behind[:count], ahead[size - 1 : size - 1 + count])


def phrases_of(data: np.ndarray, window: int) -> Phrases:
    """All windows of ``window`` bytes, by trigger: the substring of :data:`TRIGGER` bytes with the lowest hash in the window.

    The trigger depends on the window's bytes alone, so equal windows have
    equal triggers at equal places, wherever they stand.
    """
    parts = []
    for offset in range(0, max(0, len(data) - window + 1), SEGMENT):
        hashes = RollingHash(part := data[offset : offset + SEGMENT + window - 1])
        triggers = hashes.windows(TRIGGER)
        place_mask = np.uint64((1 << PLACE_BITS) - 1)
        lowest = _sliding_minimum((triggers & ~place_mask) | np.arange(len(triggers), dtype=np.uint64), window - TRIGGER + 1)
        place = (lowest & place_mask).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        windows = np.diff(start, append=len(place))
        at = place[start]
        content = mixed(hashes.between(start, start + windows + window - 1) + ((at - start) << 32 | windows).astype(np.uint64))
        parts.append(Phrases(triggers[at], content, start + offset, windows))
    return Phrases(*(np.concatenate(c) for c in zip(*parts))) if parts else Phrases(*(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)))
