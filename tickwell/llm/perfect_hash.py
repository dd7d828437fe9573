"""A minimal perfect hash over 64-bit keys, with stored fingerprints.

Keys that hash alone into a level's bit field are settled there; the others go
on to the next, smaller level. A key's slot is the number of set bits before
its own, so n keys fill the slots 0 to n - 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickwell.llm.text import mixed


@dataclass(frozen=True)
class PerfectHash:
    """Bit fields of all levels in a row, the levels' word offsets, set bits before each word, fingerprints by slot."""

    words: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for keys that were not in the set (but for one in 2^32 of them)."""
        keys = keys.astype(np.uint64)
        out = self._settled(keys)
        found = np.flatnonzero(out >= 0)
        out[found[self.fingerprints[out[found]] != _fingerprints(keys[found])]] = -1
        return out

    def _settled(self, keys: np.ndarray) -> np.ndarray:
        """The slot whose bit each key meets first, or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (first, after) in enumerate(zip(self.levels[:-1], self.levels[1:], strict=True)):
            bit = _bits(keys[open_], level, int(after - first) * 64)
            word, at = first + (bit >> 6), (bit & 63).astype(np.uint64)
            hit = (self.words[word] >> at) & np.uint64(1) == 1
            before = np.bitwise_count(self.words[word] & ((np.uint64(1) << at) - np.uint64(1)))
            out[open_[hit]] = (self.ranks[word] + before)[hit]
            open_ = open_[~hit]
        return out


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def build_perfect_hash(keys: np.ndarray, room: float = 1.5) -> PerfectHash:
    """Builds the hash of distinct keys; ``room`` is bits per open key in a level."""
    keys = open_ = keys.astype(np.uint64)
    fields, levels = [np.zeros(0, np.uint64)], [0]
    while len(open_):
        n_words = int(len(open_) * room) // 64 + 1
        bit = _bits(open_, len(levels) - 1, n_words * 64)
        alone = np.bincount(bit, minlength=n_words * 64) == 1
        fields.append(np.packbits(alone, bitorder="little").view("<u8"))
        levels.append(levels[-1] + n_words)
        open_ = open_[~alone[bit]]
    words = np.concatenate(fields)
    ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
    bare = PerfectHash(words, np.array(levels), ranks, np.zeros(0, np.uint32))
    slots = bare._settled(keys)
    fingerprints = np.zeros(len(keys), np.uint32)
    fingerprints[slots] = _fingerprints(keys)
    return PerfectHash(words, np.array(levels), ranks, fingerprints)

