"""Parity sketches of shingle sets, for one batch of texts.

Each shingle flips one bit of its text's sketch, selected by its 64-bit hash. Shared shingles cancel
when two sketches are XORed, so their Hamming distance is at most the size of the sets' symmetric
difference. This bound still holds when a sketch is folded into fewer bits.

The full sketch is sparse and is never materialized. It is used in two forms: split into
fingerprinted blocks to generate candidates, and folded to a few bits per shingle to filter them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from caretally.llm import texts
from caretally.llm.arrays import RaggedArray, mix, lengths_to_offsets, expand_spans

_FOLDED_BITS_PER_SHINGLE = 8
_MIN_FOLDED_BITS = 512


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0, up to 1"
            )

    def shingle_sets(self, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return each text's sorted shingle hashes. Short texts are padded to one shingle."""
        width = self.shingle_words
        words = texts.split_words(
            texts.ascii_lower(RaggedArray.from_binary(column))
        ).hashes()
        padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
        padded = np.insert(words.values, words.offsets[1:].repeat(padding), 0)
        shingles = texts.window_hashes(
            RaggedArray(padded, lengths_to_offsets(words.lengths + padding)), width
        )
        return shingles.holding(mix(shingles.values)).tally()[0]

    @cached_property
    def band_ends(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        ratio = max(1 / self.threshold**2, Fraction(5, 4))
        ends = [1]
        while ends[-1] < 1 << 31:
            ends.append(math.ceil(ends[-1] * ratio))
        return np.array(ends)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set, band) indices for each set's band and its smallest possible match's band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band, min_band = np.searchsorted(
            self.band_ends, [sizes, -(-sizes * numerator // denominator)]
        )
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(min_band < own_band)
        return np.append(non_empty, cross_band), np.append(
            own_band[non_empty], min_band[cross_band]
        )

    def block_keys(
        self, sets: RaggedArray, bands: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return a key for each block's position and content, and how many keys each set may drop.

        Similar sets in a band differ in at most ``d`` blocks, so by the pigeonhole principle they
        match on one of any ``d + 1``. The sketch is split into a third more blocks than that. If
        all sets use the same key ranking, each can drop that many of its lowest-ranked keys without
        missing a match. Empty blocks rank lowest and are dropped here.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        n_required = self.band_ends[bands] * (denominator - numerator) // numerator + 1
        n_extra = n_required // 3 + 1
        n_blocks = n_required + n_extra
        offsets = lengths_to_offsets(n_blocks)

        scaled_hashes = (sets.values >> np.uint64(32)) * n_blocks.view(
            np.uint64
        ).repeat(sets.lengths)
        block_indices = (scaled_hashes >> np.uint64(32)).view(np.int64) + offsets[
            :-1
        ].repeat(sets.lengths)
        block_sizes = np.bincount(block_indices, minlength=offsets[-1])
        parities = np.append(np.uint64(0), np.bitwise_xor.accumulate(sets.values))
        parities = parities[lengths_to_offsets(block_sizes)]
        block_salts = mix(expand_spans(bands << 40, n_blocks).view(np.uint64))
        keys = RaggedArray(mix((parities[1:] ^ parities[:-1]) + block_salts), offsets)

        empty_before = lengths_to_offsets(block_sizes == 0)
        empty_rank = empty_before[1:] - empty_before[offsets[:-1]].repeat(n_blocks)
        retained_keys = keys.where(
            (block_sizes > 0) | (empty_rank > n_extra.repeat(n_blocks))
        )
        return retained_keys, retained_keys.lengths - n_required

    def links(
        self, sets: RaggedArray, groups: np.ndarray | None
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (set index, set index, exact Jaccard similarity) for pairs of similar sets.

        Without ``groups``, yield every such pair. Otherwise, treat sets in the same group as
        already connected, and only check pairs that would connect a new group.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes, sketches = sets.lengths, build_folded_sketches(sets)
        unvisited, stack = np.arange(len(sets)), []

        def push_groups(indices: list[int]) -> None:
            nonlocal unvisited
            labels = np.arange(len(sets)) if groups is None else groups
            in_groups = np.isin(labels[unvisited], labels[indices])
            stack.extend(unvisited[in_groups].tolist())
            unvisited = unvisited[~in_groups]

        while len(unvisited):
            if not stack:
                push_groups([unvisited[0]])
            current = stack.pop()
            distances = np.bitwise_count(sketches[unvisited] ^ sketches[current]).sum(
                axis=1, dtype=int
            )
            max_distances = (
                (sizes[unvisited] + sizes[current])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            matches = {}
            for candidate in unvisited[distances <= max_distances].tolist():
                label = candidate if groups is None else groups[candidate]
                if label not in matches:
                    overlap = len(
                        np.intersect1d(
                            sets.row(current), sets.row(candidate), assume_unique=True
                        )
                    )
                    union = sizes[current] + sizes[candidate] - overlap
                    if overlap * denominator >= union * numerator:
                        matches[label] = candidate
                        yield current, candidate, overlap / union
            if matches and groups is not None:
                push_groups(list(matches.values()))


def build_folded_sketches(sets: RaggedArray) -> np.ndarray:
    """Return the sketches folded to a common width, as rows of 64-bit words."""
    n_bits = max(
        _FOLDED_BITS_PER_SHINGLE * int(sets.lengths.max(initial=0)), _MIN_FOLDED_BITS
    )
    n_words = -(-n_bits // 64)
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    word_indices = ((sets.values >> np.uint64(6)) % np.uint64(n_words)).view(np.int64)
    bit_masks = np.uint64(1) << (sets.values & np.uint64(63))
    np.bitwise_xor.at(sketches, sets.owners() * n_words + word_indices, bit_masks)
    return sketches.reshape(len(sets), n_words)
