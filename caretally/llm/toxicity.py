"""Compression-based toxicity classifier: toxic text compresses better with a toxic dictionary.

Two Zstandard dictionaries are trained, one on non-toxic and one on toxic documents. Each text is
split into overlapping windows, which are compressed with both. The bytes saved by the toxic
dictionary are compared with thresholds whose weights are calibrated on held-out documents.

A toxic document is ordinary text apart from a few words, so dictionaries trained on whole texts
would differ mostly by noise. The toxic dictionary is therefore trained on discriminative words only
and prepended to the ordinary one, so that both compress a non-toxic window equally well.

This is done for two text representations: characters, where variants of a word partially match,
and eight-byte word hashes, where short and long words carry equal weight.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm import texts
from caretally.llm.arrays import RaggedArray, mix, lengths_to_offsets, expand_spans
from caretally.llm.frames import (
    arrow_function,
    prepare_session,
    to_struct_array,
    to_valid_utf8,
    expand_struct,
)
from caretally.operators.joins import lookup
from caretally.sources.literals import literal_table
from caretally.sources.scratch import materialize, scope

# Keep character windows under 64 bytes; from that size, Huffman coding adds noise to the savings.
LETTER_WINDOW, LETTER_STRIDE = 60, 48
CODE_WINDOW = 256
# A passage's features count how many of its windows save at least this many bytes.
SAVINGS_THRESHOLDS = (1, 3, 5)
PASSAGE_BYTES = 1536

_MIN_TOXIC_WORD_RATIO = 8
_MIN_MATCH_LENGTH = 6
_SKETCH_HASHES = 4
_RIDGE_PENALTY = 0.3
_NORMALISATION_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.punctuation + string.whitespace).encode(),
        string.ascii_lowercase.ljust(
            26 + len(string.punctuation + string.whitespace)
        ).encode(),
    ),
    np.uint8,
)


def _normalise_text(column: pa.Array) -> RaggedArray:
    """Lowercase A-Z, map ASCII punctuation and whitespace to spaces, and prepend a space."""
    content = RaggedArray.from_binary(column)
    return content.holding(_NORMALISATION_TABLE.take(content.values)).padded(
        ord(" "), before=1
    )


def _hash_words(plain: RaggedArray) -> RaggedArray:
    hashes = texts.split_words(plain).hashes()
    return RaggedArray(hashes.values.view(np.uint8), 8 * hashes.offsets)


def _rows(samples: Sequence[bytes]) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(samples, pa.binary()))


def _compressed_lengths(
    windows: zstandard.BufferWithSegments, dictionary: bytes
) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=_MIN_MATCH_LENGTH,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    return np.fromiter(
        map(len, compressor.multi_compress_to_buffer(windows)), int, len(windows)
    )


def _train_dictionary(samples: RaggedArray, size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated samples if there are too few."""
    non_empty = [sample for sample in samples.to_binary().to_pylist() if sample]
    try:
        return zstandard.train_dictionary(
            size, non_empty, k=64, d=6, split_point=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(non_empty)[:size].ljust(8)


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, ordinary: RaggedArray, toxic: RaggedArray, size: int
    ) -> CompressionDictionaries:
        base_dictionary = _train_dictionary(ordinary, size)
        return cls(base_dictionary, _train_dictionary(toxic, size) + base_dictionary)

    def savings(
        self, content: RaggedArray, window_size: int, stride: int
    ) -> RaggedArray:
        """Return the bytes saved by the toxic dictionary for each window of each text."""
        # Zstandard leaves a window uncompressed unless compression saves several bytes. Pad with
        # spaces so that even a single-word text gets compressed.
        content = content.padded(ord(" "), after=16)
        counts = np.maximum(-(-(content.lengths - window_size) // stride), 0) + 1
        if not len(content):
            return RaggedArray(counts, lengths_to_offsets(counts))
        starts = content.offsets[:-1].repeat(counts) + expand_spans(0, counts) * stride
        lengths = np.minimum(content.offsets[1:].repeat(counts) - starts, window_size)
        windows = zstandard.BufferWithSegments(
            content.values, np.column_stack([starts, lengths])
        )
        ordinary_sizes, toxic_sizes = (
            _compressed_lengths(windows, d) for d in (self.ordinary, self.toxic)
        )
        return RaggedArray(ordinary_sizes - toxic_sizes, lengths_to_offsets(counts))


def _find_discriminative_words(
    ordinary: Sequence[bytes], toxic: Sequence[bytes]
) -> set[bytes]:
    """Return words overrepresented in toxic texts (G-test, corrected for multiple comparisons)."""
    ordinary_doc_freq = Counter()
    toxic_doc_freq = Counter()
    for text in toxic:
        toxic_doc_freq.update(set(text.split()))
    for text in ordinary:
        ordinary_doc_freq.update(toxic_doc_freq.keys() & text.split())
    toxic_share = (sum(map(len, toxic)) + 1) / (sum(map(len, [*toxic, *ordinary])) + 2)

    def is_discriminative(n_toxic: int, n_ordinary: int) -> bool:
        cells = [
            (count, p)
            for count, p in ((n_toxic, toxic_share), (n_ordinary, 1 - toxic_share))
            if count
        ]
        log_likelihood_ratio = sum(
            count * math.log(count / (n_toxic + n_ordinary) / p) for count, p in cells
        )
        is_overrepresented = (
            n_toxic / toxic_share
            > _MIN_TOXIC_WORD_RATIO * n_ordinary / (1 - toxic_share)
        )
        return is_overrepresented and log_likelihood_ratio > math.log(
            len(toxic_doc_freq)
        )

    return {
        word
        for word, count in toxic_doc_freq.items()
        if is_discriminative(count, ordinary_doc_freq[word])
    }


def _max_window_count(flags: RaggedArray, window_size: int) -> np.ndarray:
    """Return each row's maximum count of true flags over a sliding window of ``window_size``."""
    prefix_sums = lengths_to_offsets(flags.values)
    starts = np.arange(len(flags.values))
    ends = np.minimum(starts + window_size, flags.offsets[1:].repeat(flags.lengths))
    return flags.holding(prefix_sums[ends] - prefix_sums[:-1]).reduce(np.maximum)


@dataclass(frozen=True)
class Compressors:
    """Compression dictionaries for the character and word-hash representations."""

    letters: CompressionDictionaries
    codes: CompressionDictionaries

    @classmethod
    def train(cls, examples: Sequence[tuple[bytes, bool]], size: int) -> Compressors:
        ordinary, toxic = (
            [text for text, label in examples if label == target] for target in (0, 1)
        )
        toxic_words = _find_discriminative_words(ordinary, toxic)
        filtered_texts = [
            b" ".join(word for word in text.split() if word in toxic_words)
            for text in toxic
        ]
        samples = _rows(ordinary), _rows(
            [b" %b " % text for text in filtered_texts if text]
        )
        hashed = map(_hash_words, samples)
        return cls(
            CompressionDictionaries.train(*samples, size),
            CompressionDictionaries.train(*hashed, size),
        )

    def measure(self, plain: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return each normalised text's features and the savings of its character windows.

        For each representation and threshold, the features count the windows that reach it in the
        most toxic passage, so non-toxic text cannot dilute it. The last feature is the intercept.
        """
        char_savings = self.letters.savings(plain, LETTER_WINDOW, LETTER_STRIDE)
        hash_savings = self.codes.savings(_hash_words(plain), CODE_WINDOW, CODE_WINDOW)
        columns = []
        for savings, stride in (
            (char_savings, LETTER_STRIDE),
            (hash_savings, CODE_WINDOW),
        ):
            windows_per_passage = PASSAGE_BYTES // stride
            for threshold in SAVINGS_THRESHOLDS:
                max_count = _max_window_count(
                    savings.holding(savings.values >= threshold), windows_per_passage
                )
                fraction = max_count / np.minimum(savings.lengths, windows_per_passage)
                columns += [np.minimum(max_count, 2), 4 * np.sqrt(fraction)]
        return np.column_stack([*columns, np.ones(len(plain))]), char_savings


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    penalty = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(100):
        probs = _logistic(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    compressors: Compressors
    weights: np.ndarray

    def judge(self, column: pa.Array) -> pa.Array:
        features, savings = self.compressors.measure(_normalise_text(column))
        max_saving = savings.reduce(np.maximum)
        offsets = savings.holding(expand_spans(0, savings.lengths) * LETTER_STRIDE)
        first_offset = offsets.where(
            savings.values == max_saving.repeat(savings.lengths)
        ).reduce(np.minimum)
        return to_struct_array(
            score=_logistic(features @ self.weights),
            worst_saving=max_saving,
            worst_offset=np.maximum(first_offset - 1, 0),
        )


def _sample_by_label(
    df: DataFrame, labels_df: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample distinct whole texts in hash order, up to the document and byte limits per label.

    Selection uses only hashes and sizes, so unselected texts are never shuffled.
    """
    df = df.withColumn("draw", F.xxhash64("text"))
    metadata_df = materialize(
        df.select("key", "draw", F.octet_length("text").alias("size"))
    )
    eligible_df = materialize(
        lookup(metadata_df, labels_df, "key", spread_by="draw")
        .where(F.col("size").between(1, max_bytes // 16))
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    selected = []
    for label in (False, True):
        candidates = (
            eligible_df.where(F.col("toxic") == label)
            .orderBy("draw")
            .take(max_documents)
        )
        cumulative_sizes = accumulate(row.size for row in candidates)
        selected += [
            (row.draw, label)
            for row, size in zip(candidates, cumulative_sizes)
            if size <= max_bytes
        ]
    selected_df = literal_table(
        df.sparkSession, selected, {"draw": "long", "toxic": "boolean"}
    )
    sample_df = df.join(F.broadcast(selected_df), "draw").drop("key")
    return sample_df.dropDuplicates(["draw"]).toArrow().sort_by("draw")


def _drop_near_duplicates(sample: pa.Table) -> list[tuple[bytes, bool]]:
    """Return normalised texts and labels, dropping near-duplicates by bottom-k MinHash sketch."""
    seen_hashes, examples = set(), []
    for batch in sample.to_batches(256):
        content = _normalise_text(batch["text"])
        shingles = texts.window_hashes(texts.split_words(content).hashes(), 4)
        shingles = shingles.holding(mix(shingles.values)).tally()[0]
        for i, label in enumerate(batch["toxic"].to_pylist()):
            sketch = {
                (label, value) for value in shingles.row(i)[:_SKETCH_HASHES].tolist()
            }
            if len(sketch & seen_hashes) < _SKETCH_HASHES // 2:
                examples.append((content.row(i).tobytes(), label))
            seen_hashes |= sketch
    return examples


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_documents: int = 4000,
    sample_bytes: int = 12 << 20,
    dictionary_bytes: int = 64 << 10,
    folds: int = 3,
) -> ToxicityModel:
    """Train and calibrate a toxicity model on a sample of the labelled documents.

    Per label, the sample has at most ``sample_documents`` distinct whole texts and ``sample_bytes``
    bytes; texts larger than a sixteenth of that are skipped. The weights are calibrated by
    cross-validation, so each text's features come from dictionaries that were not trained on it.

    Null keys, labels and texts are ignored. A text is toxic if any of its labels is, and duplicates
    and near-duplicates count once. Without any labelled text, every score is 0.5.
    """
    spark = prepare_session(documents_df.sparkSession)
    targets_df = labels_df.select(
        F.col(key).alias("key"), F.col(label).cast("boolean").alias("toxic")
    )
    df = documents_df.select(F.col(key).alias("key"), to_valid_utf8(text).alias("text"))
    with scope(spark):
        targets_df = materialize(
            targets_df.dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
        )
        examples = _drop_near_duplicates(
            _sample_by_label(df, targets_df, sample_documents, sample_bytes)
        )
    features, targets = [], []
    for fold in range(folds):
        train_examples = [
            example for i, example in enumerate(examples) if i % folds != fold
        ]
        held_out_texts = _rows([text for text, _ in examples[fold::folds]])
        features.append(
            Compressors.train(train_examples, dictionary_bytes).measure(held_out_texts)[
                0
            ]
        )
        targets += [target for _, target in examples[fold::folds]]
    weights = _calibrate(np.concatenate(features), np.array(targets))
    return ToxicityModel(Compressors.train(examples, dictionary_bytes), weights)


def score_toxicity(
    documents_df: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each whole text, in one pass without a shuffle.

    ``predicted`` is 1 if the score is at least ``threshold``. ``worst_saving`` is the largest saving
    of any window, and ``worst_offset`` is the byte offset of the first window with that saving.

    A null or empty text is scored as having zero savings. Each input row gives one output row.
    Other columns pass through, except that result columns overwrite any with the same name.
    """
    prepare_session(documents_df.sparkSession)
    score_udf = arrow_function(
        model.judge, "score double, worst_saving long, worst_offset long"
    )
    scored_df = expand_struct(documents_df, score_udf(to_valid_utf8(text)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
