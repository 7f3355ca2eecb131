"""Minimal perfect hashing of 64-bit keys: n distinct keys take the slots 0 to n - 1.

Keys are hashed into a bit array; a key alone on its bit is placed, the others go
to the next, smaller array.  A key's slot is the number of set bits before its
own, so an index costs about three bits a key.  Keys that were never indexed may
get any slot: callers store a fingerprint per slot and compare it."""

from __future__ import annotations

import numpy as np

_SPREAD = 1.5
_MAX_LEVELS = 48


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit keys."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Slots of a fixed set of distinct keys."""

    def __init__(self, levels: list[np.ndarray], rest: np.ndarray):
        self._levels, self._rest = levels, rest
        self._ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index ``keys``; a repeated key raises ``ValueError``."""
        keys = np.asarray(keys, dtype=np.uint64)
        if np.unique(keys).size != keys.size:
            raise ValueError("keys repeat")
        levels, rest = [], keys
        while rest.size and len(levels) < _MAX_LEVELS:
            size = max(64, int(rest.size * _SPREAD))
            at = (mix(rest, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, dtype=bool)
            bits[at[alone]] = True
            levels.append(bits)
            rest = rest[~alone]
        return cls(levels, np.sort(rest))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for a key that was not indexed."""
        keys = np.asarray(keys, dtype=np.uint64)
        out = np.full(keys.size, -1, dtype=np.int64)
        left, before = np.arange(keys.size), 0
        for level, (bits, ranks) in enumerate(zip(self._levels, self._ranks)):
            at = (mix(keys[left], level) % np.uint64(bits.size)).astype(np.int64)
            hit = bits[at]
            out[left[hit]] = before + ranks[at[hit]] - 1
            left, before = left[~hit], before + int(ranks[-1])
        if self._rest.size and left.size:
            at = np.minimum(np.searchsorted(self._rest, keys[left]), self._rest.size - 1)
            hit = self._rest[at] == keys[left]
            out[left[hit]] = before + at[hit]
        return out

    def to_bytes(self) -> bytes:
        head = np.array([len(self._levels), self._rest.size, *(b.size for b in self._levels)], dtype="<i8")
        return head.tobytes() + self._rest.astype("<u8").tobytes() + b"".join(np.packbits(b).tobytes() for b in self._levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n, rest = np.frombuffer(data, "<i8", 2)
        sizes = np.frombuffer(data, "<i8", n, 16)
        at = 16 + 8 * int(n)
        keys = np.frombuffer(data, "<u8", rest, at)
        at += 8 * int(rest)
        levels = []
        for size in map(int, sizes):
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += packed.size
        return cls(levels, keys)
