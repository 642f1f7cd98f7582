"""Cached subword tokenization that encodes each distinct word only once.

Texts are split into pieces at boundaries that no token crosses. Pieces that a worker has not seen
in this job go to the tokenizer; token ids for the rest come from the cache.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from caretally.llm import files
from caretally.llm.arrays import RaggedArray, find_sorted_indices
from caretally.llm.frames import arrow_function
from caretally.llm.texts import hash_bytes, is_space
from caretally.llm.workers import kept_for_stage

# Pieces are deduplicated within slices of this size before the cache lookup.
ENCODING_SLICE_BYTES = 4 << 20
MAX_CACHED_IDS = 1 << 23

_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Matches the second-to-last byte of every multi-byte whitespace character.
_WHITESPACE_PREFIX_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PUNCTUATION_MASK = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_PROBE_TEXT = (
    "It's 1984, isn't it?\n\n  Two   spaces.\tTab;x.y a,b end.\r\nÉté  ß… 漢字 no!!\n"
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def pretokenize(texts: RaggedArray) -> RaggedArray:
    """Split before whitespace that follows a word, and between an ASCII letter and punctuation.

    A single line feed before an ASCII letter becomes its own piece.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_whitespace = is_space(data)
    is_boundary[1:-1] = is_whitespace[1:] & (data[:-1] > 0x20)
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data > 0x7F)) + 1
    is_boundary[after_non_ascii] = ~_WHITESPACE_PREFIX_MASK[data[after_non_ascii - 2]]
    after_letter = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_whitespace)[1:]) + 1
    is_boundary[after_letter] = _PUNCTUATION_MASK[data[after_letter]]
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == 0x0A) & is_letter[1:]
    is_boundary[texts.offsets] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


def _concat_ragged(first: RaggedArray, second: RaggedArray) -> RaggedArray:
    offsets = np.append(first.offsets, first.offsets[-1] + second.offsets[1:])
    return RaggedArray(np.append(first.values, second.values), offsets)


class PieceCache:
    """Encodes texts, caching each piece's token ids by 128-bit hash. The cache resets when full."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], RaggedArray],
        kind,
        capacity=MAX_CACHED_IDS,
    ):
        self._encode_pieces = encode_pieces
        self._kind = kind
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._sorted_keys, self._entry_of_key = np.zeros(0, np.uint64), np.zeros(
            0, np.int32
        )
        self._checks = np.zeros(0, np.uint64)
        self._ids = RaggedArray(np.zeros(0, self._kind), np.zeros(1, np.int64))

    def _remember(
        self, sorted_keys: np.ndarray, checksums: np.ndarray, ids: RaggedArray
    ) -> np.ndarray:
        entries = len(self._ids) + np.arange(len(ids))
        positions = np.searchsorted(self._sorted_keys, sorted_keys)
        self._sorted_keys = np.insert(self._sorted_keys, positions, sorted_keys)
        self._entry_of_key = np.insert(self._entry_of_key, positions, entries)
        self._checks = np.append(self._checks, checksums)
        self._ids = _concat_ragged(
            self._ids, ids.holding(ids.values.astype(self._kind))
        )
        return entries

    def _ids_of(self, distinct_pieces: pa.Array) -> RaggedArray:
        pieces = RaggedArray.from_binary(distinct_pieces)
        keys, checksums = (
            hash_bytes(pieces.values, pieces.offsets[:-1], pieces.lengths, seed)
            for seed in (0, 1)
        )
        order = np.argsort(keys)
        positions = find_sorted_indices(self._sorted_keys, keys[order])
        hits = order[positions >= 0]
        candidates = self._entry_of_key[positions[positions >= 0]]
        entries = np.full(len(pieces), -1)
        entries[hits] = np.where(
            self._checks[candidates] == checksums[hits], candidates, -1
        )
        misses = order[entries[order] < 0]
        if len(misses):
            ids = self._encode_pieces(
                distinct_pieces.take(misses).cast(pa.string()).to_numpy(False).tolist()
            )
            entries[misses] = self._remember(keys[misses], checksums[misses], ids)
        return self._ids.take(entries)

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        if max(len(self._ids), len(self._ids.values)) > self._capacity:
            self._forget()
        pieces = pretokenize(texts)
        dict_array = pieces.to_binary().dictionary_encode()
        ids = self._ids_of(dict_array.dictionary).take(
            dict_array.indices.to_numpy().astype(np.intp)
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(pieces.offsets, texts.offsets)]
        )


def _rows(ids: Iterable[Iterable[int]]) -> RaggedArray:
    values, offsets = [], [0]
    for row in ids:
        values += row
        offsets.append(len(values))
    return RaggedArray(np.array(array("I", values)), np.array(array("q", offsets)))


def _encode_whole(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _build_piece_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], RaggedArray]:
    """Build an encoder with a fast path that sends plain words straight to the tokenizer's model.

    For these words, a lookup table replaces the normalizer and pre-tokenizer, which track offsets
    and take longer than the merges on a single word.
    """

    def preprocess(text: str) -> str:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    char_map = {letter: preprocess(letter) for letter in _PLAIN_LETTERS}
    char_map |= {" ": preprocess(" a").removesuffix(preprocess("a")), "\n": "\n"}
    lookup_table = RaggedArray.from_binary(
        pa.array([char_map.get(chr(code), "") for code in range(256)])
    )

    def encode_plain_words(words: list[str]) -> RaggedArray:
        letters = np.frombuffer("\n".join([*words, ""]).encode("latin-1"), np.uint8)
        preprocessed = (
            lookup_table.take(letters).values.tobytes().decode().split("\n")[:-1]
        )
        tokenize = tokenizer.model.tokenize
        get_id = attrgetter("id")
        return _rows(map(get_id, tokenize(word)) for word in preprocessed)

    def encode(pieces: list[str]) -> RaggedArray:
        matches = pc.match_substring_regex(pa.array(pieces), f"^ ?[{_PLAIN_LETTERS}]+$")
        is_plain, pieces = matches.to_numpy(False), np.array(pieces, object)
        fallback_ids = _rows(
            _encode_whole(tokenizer, piece) for piece in pieces[~is_plain]
        )
        ids = _concat_ragged(
            fallback_ids, encode_plain_words(pieces[is_plain].tolist())
        )
        return ids.take(
            np.where(
                is_plain, len(fallback_ids) + is_plain.cumsum(), (~is_plain).cumsum()
            )
            - 1
        )

    return encode


@dataclass(frozen=True)
class SubwordTokenizer:
    """A serializable wrapper around a ``tokenizers`` tokenizer, for use in Spark tasks.

    No special tokens are added, and special token strings in the input are treated as plain text.
    """

    definition: Broadcast = field(compare=False)
    size: int
    job: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordTokenizer:
        with files.open_file(path) as file:
            definition = file.read().decode()
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition), vocab_size, uuid.uuid4().hex
        )

    @property
    def kind(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``."""
        return _load_worker_encoder(self)(RaggedArray.from_binary(texts)).padded(
            end_id, after=1
        )

    def packed_ids(self, text: Column, end_id: int) -> Column:
        """Apply :meth:`encode` and return a binary column of token ids of dtype :attr:`kind`."""

        def encode(texts: pa.Array) -> pa.Array:
            return self.encode(texts, end_id).to_binary()

        return arrow_function(encode, "binary", ENCODING_SLICE_BYTES)(text)


@kept_for_stage
def _load_worker_encoder(
    subwords: SubwordTokenizer,
) -> Callable[[RaggedArray], RaggedArray]:
    """Load the worker's encoder, falling back to whole texts if tokens cross piece boundaries."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(subwords.definition.value)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cached_encoder = PieceCache(_build_piece_encoder(tokenizer), subwords.kind)
    probe_ids = cached_encoder(RaggedArray.from_binary(pa.array([_PROBE_TEXT])))
    if probe_ids.values.tolist() == _encode_whole(tokenizer, _PROBE_TEXT):
        return cached_encoder

    def encode_whole_texts(texts: RaggedArray) -> RaggedArray:
        ids = _rows(
            _encode_whole(tokenizer, text.as_py().decode())
            for text in texts.to_binary()
        )
        return ids.holding(ids.values.astype(subwords.kind))

    return encode_whole_texts
