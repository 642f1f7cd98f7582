"""Vectorized operations on the words, lines and characters of a batch of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from caretally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix,
    lengths_to_offsets,
    expand_spans,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def starts_character(data: np.ndarray) -> np.ndarray:
    return data & np.uint8(0xC0) != 0x80


def ascii_lower(texts: RaggedArray) -> RaggedArray:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return texts.holding(texts.values | (is_upper.view(np.uint8) << np.uint8(5)))


def hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed=0
) -> np.ndarray:
    """Compute a 64-bit hash of each span of the data, reading eight bytes at a time."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        salt = (remaining.astype(np.uint64) + np.uint64(seed << 40)) * GOLDEN_RATIO_64
        return mix(
            (chunks[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]) ^ salt
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    offsets = 8 * expand_spans(1, n_extra)
    positions = starts[long_spans].repeat(n_extra) + offsets
    remaining = lengths[long_spans].repeat(n_extra) - offsets
    hashes[long_spans] += RaggedArray(
        hash_chunks(positions, remaining), lengths_to_offsets(n_extra)
    ).sums()
    return hashes


@dataclass(frozen=True)
class TextSpans:
    """Byte spans in a batch of texts. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_bytes(self.data, self.starts, self.lengths), self.offsets
        )

    def contents(self, indices: np.ndarray) -> RaggedArray:
        """Return the bytes of the selected spans."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.data[expand_spans(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def _find_spans(texts: RaggedArray, in_span: np.ndarray) -> TextSpans:
    continues_span = np.zeros(len(in_span) + 1, bool)
    continues_span[1:-1] = in_span[1:] & in_span[:-1]
    continues_span[texts.offsets] = False
    starts = np.flatnonzero(in_span & ~continues_span[:-1])
    ends = np.flatnonzero(in_span & ~continues_span[1:]) + 1
    return TextSpans(
        texts.values, starts, ends - starts, np.searchsorted(starts, texts.offsets)
    )


def split_words(texts: RaggedArray) -> TextSpans:
    return _find_spans(texts, ~is_space(texts.values))


def split_lines(texts: RaggedArray) -> TextSpans:
    """Split on line feeds, dropping empty lines."""
    return _find_spans(texts, texts.values != 0x0A)


def window_hashes(items: RaggedArray, width: int) -> RaggedArray:
    """Hash every sliding window of ``width`` consecutive items within each row."""
    count = max(len(items.values) - width + 1, 0)
    values = items.values.astype(np.uint64, copy=False)
    hashes = values[:count].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + count]
    n_windows = np.maximum(items.lengths - width + 1, 0)
    is_valid_start = np.ones(len(items.values), bool)
    is_valid_start[
        expand_spans(items.offsets[:-1] + n_windows, items.lengths - n_windows)
    ] = False
    return RaggedArray(hashes[is_valid_start[:count]], lengths_to_offsets(n_windows))


def map_characters(
    texts: RaggedArray, func: Callable[[str], int], dtype
) -> RaggedArray:
    """Map ``func`` over every character, calling it only once per distinct character."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    continuations = np.flatnonzero(~starts_character(texts.values))
    charset = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])).tolist(),
    ]
    lookup_table = np.zeros(charset[-1] + 1, dtype)
    lookup_table[charset] = [func(chr(code_point)) for code_point in charset]
    return RaggedArray(
        lookup_table.take(code_points),
        texts.offsets - np.searchsorted(continuations, texts.offsets),
    )
