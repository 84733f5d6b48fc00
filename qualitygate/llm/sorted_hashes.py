"""Lookup of many 64-bit hashes at once in a sorted array."""

from __future__ import annotations

import numpy as np


class SortedHashes:
    """Sorted distinct hashes with an index of where each leading bit pattern starts.

    Hashes are spread evenly, so a pattern covers a few entries and a lookup
    compares those instead of halving the whole array.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(1, min(24, int(len(keys)).bit_length() + 1))
        self.shift = np.uint64(64 - bits)
        heads = (keys >> self.shift).astype(np.int64)
        self.starts = np.searchsorted(heads, np.arange((1 << bits) + 1)).astype(np.int32)
        self.longest = int(np.diff(self.starts).max()) if len(keys) else 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of every hash; -1 where it is absent."""
        found = np.full(len(hashes), -1, np.int32)
        if not len(self.keys):
            return found
        at = self.starts[(hashes >> self.shift).astype(np.int64)]
        last = len(self.keys) - 1
        for step in range(self.longest):
            place = np.minimum(at + step, last)
            hit = self.keys[place] == hashes
            found[hit] = place[hit]
        return found
