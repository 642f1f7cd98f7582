"""An interpolated Kneser-Ney character model, stored as sorted arrays of n-gram hashes."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np

from caretally.llm.arrays import GOLDEN_RATIO_64, find_sorted_indices

CODE_POINTS = sys.maxunicode + 1


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = (hashes + column.astype(np.uint64)) * GOLDEN_RATIO_64
    return hashes


def _estimate_discount(counts: np.ndarray) -> float:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else 0.75


@dataclass(frozen=True)
class _NgramLevel:
    """The n-grams of one order. Each value array ends with the default for missing keys."""

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    back_offs: np.ndarray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> _NgramLevel:
        discount = _estimate_discount(counts)
        contexts, context_ids = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        context_totals = np.bincount(context_ids, counts)
        discounted_probs = (counts - discount) / context_totals[context_ids]
        backoff_weights = discount * np.bincount(context_ids) / context_totals
        hashes = _hash_rows(ngrams)
        sort_order = np.argsort(hashes)
        return cls(
            hashes[sort_order],
            np.append(discounted_probs[sort_order], 0).astype(np.float32),
            contexts,
            np.append(backoff_weights, 1).astype(np.float32),
        )


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney model with one level per n-gram order, lowest first."""

    levels: tuple[_NgramLevel, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Estimate a model from distinct n-grams, given as rows of code points, and their counts.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        levels = []
        while ngrams.shape[1]:
            levels.append(_NgramLevel.estimate(ngrams, counts))
            _, unique_indices, counts = np.unique(
                _hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_indices, 1:]
        return cls(tuple(reversed(levels)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last character given the preceding characters."""
        probs = np.full(len(ngrams), 1 / CODE_POINTS)
        for length, level in enumerate(self.levels, 1):
            suffix = ngrams[:, -length:]
            probs *= level.back_offs[
                find_sorted_indices(level.contexts, _hash_rows(suffix[:, :-1]))
            ]
            probs += level.masses[find_sorted_indices(level.grams, _hash_rows(suffix))]
        return probs
