"""A read-only hash table from 64-bit keys to small integers, looked up by whole arrays."""

from __future__ import annotations

import numpy as np

_FREE = np.uint64(2**64 - 1)


class HashTable:
    """Open addressing with linear probing; ``missing`` stands for absent keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.missing = np.int32(missing)
        self.shift = 64 - max(4 * len(keys), 2).bit_length()
        # Free slots at the end take what probing pushes over the edge.
        size = (1 << (64 - self.shift)) + len(keys) + 1
        self.keys = np.full(size, _FREE)
        self.values = np.full(size, self.missing)
        keys, values = keys.astype(np.uint64), values.astype(np.int32)
        slot, self.probes = self._slots(keys), 0
        while len(keys):
            self.probes += 1
            placed = np.zeros(len(keys), dtype=bool)
            placed[np.unique(slot, return_index=True)[1]] = True
            placed &= self.keys[slot] == _FREE
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            keys, values, slot = keys[~placed], values[~placed], slot[~placed] + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        flat = keys.ravel()
        slot = self._slots(flat)
        there = self.keys[slot]
        found = np.where(there == flat, self.values[slot], self.missing)
        # Only keys that met another key in their slot have to look further.
        rest = np.flatnonzero((there != flat) & (there != _FREE))
        for step in range(1, self.probes):
            if not len(rest):
                break
            there = self.keys[slot[rest] + step]
            hit = there == flat[rest]
            found[rest[hit]] = self.values[slot[rest[hit]] + step]
            rest = rest[~hit & (there != _FREE)]
        return found.reshape(keys.shape)
