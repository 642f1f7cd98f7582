"""A minimal perfect hash function built from a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits and sets the bits hit by exactly one
key. A key's slot is the number of set bits before its own. This takes about 3.3 bits per key and
1.6 probes on average, regardless of the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from caretally.llm.arrays import GOLDEN_RATIO_64, mix, lengths_to_offsets

_MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of 64-bit integers. Rows that differ in exactly one column never collide."""
    hashes = np.full(len(keys), seed + 1, np.uint64) * GOLDEN_RATIO_64
    for column in keys.T:
        hashes = mix(hashes + column.astype(np.uint64))
    return hashes


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the fingerprint to store in each key's slot, so lookups can reject unknown keys."""
    return hash_keys(keys, _MAX_LEVELS)


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (hash_keys(keys, level) % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Stores all levels' bits as 64-bit ``words``, with each level's word offset in ``levels``."""

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys are not distinct")
            n_words = len(keys) // 32 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            hit_once = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(hit_once, bitorder="little").view("<u8"))
            keys = keys[~hit_once[positions]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            np.concatenate([np.zeros(0, "<u8"), *levels]), lengths_to_offsets(sizes)
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words).astype(np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's unique slot in ``[0, n)``. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.levels.tolist())):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, stop - start)
            word_indices = start + (positions >> 6)
            prefix_bits = self.words[word_indices] << (63 - (positions & 63)).astype(
                np.uint64
            )
            hit = prefix_bits >> np.uint64(63) == 1
            slots[pending[hit]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[hit]
            pending = pending[~hit]
        return slots

    def to_bytes(self) -> bytes:
        header = np.array([len(self.levels), *self.levels], "<u8")
        return header.tobytes() + self.words.tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        words = np.frombuffer(content, "<u8")
        header_end = 1 + int(words[0])
        return cls(words[header_end:], words[1:header_end].astype(np.int64))
