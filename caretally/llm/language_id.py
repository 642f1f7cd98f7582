"""Language identification with one character-level language model per language.

A text is assigned the language whose model has the lowest cross-entropy, in bits per character. It
is rejected if that cross-entropy is higher than the model's on nearly all in-language text.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm import texts
from caretally.llm.arrays import RaggedArray, factorize, expand_spans
from caretally.llm.frames import (
    arrow_function,
    map_batches,
    prepare_session,
    slice_batches,
    to_struct_array,
    to_valid_utf8,
    expand_struct,
)
from caretally.llm.frequent import build_top_k_filter
from caretally.llm.kneser_ney import KneserNey
from caretally.sources.literals import literal_array
from caretally.sources.scratch import materialize, scope

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
# Set on combining marks, which belong to words but are not letters.
_COMBINING_MARK_FLAG = 1 << 21
_CALIBRATION_FOLDS = 8
_IN_LANGUAGE_ACCEPT_RATE = 0.999
_TEMPERATURES = tuple(2.0**power for power in range(-3, 3))
_BINS_PER_BIT = 20
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


def _encode_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L":
        return ord(character.lower()[0])
    return ord(character) | _COMBINING_MARK_FLAG if category == "M" else _SEPARATOR


def _extract_ngrams(column: pa.Array, order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram ids, one ending at each character, and the n-gram for each id.

    Letters are lowercased, and each run of non-word characters collapses to one space. A text
    without letters has no n-grams.
    """
    symbols = texts.map_characters(
        RaggedArray.from_binary(column), _encode_character, np.uint32
    )
    symbols = symbols.padded(_SEPARATOR, before=order - 1, after=1)
    in_word = symbols.values != _SEPARATOR
    has_letters = symbols.holding(
        in_word & (symbols.values < _COMBINING_MARK_FLAG)
    ).reduce(np.logical_or)
    keep_mask = (in_word | np.roll(in_word, 1)) & has_letters.repeat(symbols.lengths)
    keep_mask[expand_spans(symbols.offsets[:-1], np.full(len(symbols), order - 1))] = (
        True
    )
    symbols = symbols.where(keep_mask)

    windows = texts.window_hashes(symbols, order)
    ngram_ids, distinct_hashes = factorize(windows.values)
    positions = np.zeros(len(distinct_hashes), np.int64)
    positions[ngram_ids] = np.arange(len(ngram_ids))
    starts = positions + (order - 1) * (
        np.searchsorted(windows.offsets, positions, "right") - 1
    )
    return (
        windows.holding(ngram_ids),
        symbols.values[starts[:, None] + np.arange(order)],
    )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their rejection thresholds (``limits``) in bits per character."""

    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    order: int
    limits: tuple[float, ...] = ()
    temperature: float = 1.0

    def cross_entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and a mask of texts that have letters."""
        ngram_ids, ngrams = _extract_ngrams(column, self.order)
        bits = np.zeros((len(ngram_ids), len(self.models)))
        for model_idx, model in enumerate(self.models):
            surprisal = -np.log2(model.probabilities(ngrams))
            bits[:, model_idx] = ngram_ids.holding(
                surprisal.take(ngram_ids.values)
            ).sums()
        return bits / np.maximum(ngram_ids.lengths, 1)[:, None], ngram_ids.lengths > 0

    def predict(self, column: pa.Array) -> pa.Array:
        entropies, has_letters = self.cross_entropies(column)
        if not self.models:
            entropies = np.zeros((len(column), 1))
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        has_prediction = has_letters & bool(self.models)
        best_idx[~has_prediction] = len(self.models)
        odds = np.exp((min_entropy[:, None] - entropies) / self.temperature)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=has_prediction / odds.sum(axis=1),
            cross_entropy=pa.array(min_entropy, mask=~has_prediction),
            rejected=~has_letters
            | (min_entropy > np.array([*self.limits, math.inf])[best_idx]),
        )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(["lang", "calibrates"]))
        indexed_keys = keys.append_column("place", pa.array(np.arange(len(batch))))
        groups = indexed_keys.group_by(keys.column_names, use_threads=False)
        for language, is_held_out, indices in zip(
            *groups.aggregate([("place", "list")]).columns
        ):
            for part in slice_batches([batch.take(indices.values)], "text"):
                ngram_ids, ngrams = _extract_ngrams(part["text"], order)
                counts = np.bincount(ngram_ids.values)
                code_points = RaggedArray(
                    ngrams.ravel(), order * np.arange(len(ngrams) + 1)
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": code_points.to_binary(),
                        "count": counts,
                        "count_apart": counts * (not is_held_out.as_py()),
                    }
                )


def _estimate_models(counts: pa.Table, count_col: str, order: int) -> LanguageModels:
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = RaggedArray.from_binary(lang_counts["gram"], np.uint32).values.reshape(
            -1, order
        )
        models.append(KneserNey.estimate(ngrams, lang_counts[count_col].to_numpy()))
    return LanguageModels(tuple(languages), tuple(models), order)


def _quantile(histogram: dict[int, int], q: float) -> float:
    bins = sorted(histogram)
    cumulative = np.cumsum([histogram[bin_id] for bin_id in bins])
    return (bins[np.searchsorted(cumulative, q * cumulative[-1])] + 1) / _BINS_PER_BIT


def _compute_rejection_threshold(
    in_language: dict[int, int], out_of_language: dict[int, int]
) -> float:
    """Return the midpoint of the two medians, raised to accept nearly all in-language text."""
    if not in_language or not out_of_language:
        return math.inf
    midpoint = (_quantile(in_language, 0.5) + _quantile(out_of_language, 0.5)) / 2
    return max(midpoint, _quantile(in_language, _IN_LANGUAGE_ACCEPT_RATE))


def _calibrate(
    held_out_df: DataFrame, models: LanguageModels
) -> tuple[tuple[float, ...], float]:
    """Fit the rejection thresholds and softmax temperature on deduplicated held-out texts."""
    broadcast_models = held_out_df.sparkSession.sparkContext.broadcast(models)

    def compute_entropies(column: pa.Array) -> pa.Array:
        entropies, has_letters = broadcast_models.value.cross_entropies(column)
        rows = RaggedArray(
            entropies.ravel(), entropies.shape[1] * np.arange(len(column) + 1)
        )
        return rows.where(has_letters.repeat(entropies.shape[1])).to_lists()

    label_idx = (
        F.array_position(literal_array(models.languages, "string"), F.col("lang")) - 1
    )
    scored_df = materialize(
        held_out_df.select(
            F.xxhash64("text").alias("text"),
            label_idx.cast("int").alias("truth"),
            arrow_function(compute_entropies, "array<double>")("text").alias(
                "entropies"
            ),
        )
        .where((F.size("entropies") > 0) & (F.col("truth") >= 0))
        .dropDuplicates(["text", "truth"])
    )
    bin_counts_df = (
        scored_df.select("truth", F.posexplode("entropies").alias("model", "bits"))
        .groupBy(
            "model",
            F.col("model") == F.col("truth"),
            F.floor(F.col("bits") * _BINS_PER_BIT),
        )
        .count()
    )
    histograms = [({}, {}) for _ in models.languages]
    for model_idx, is_in_language, bin_id, count in bin_counts_df.collect():
        histograms[model_idx][not is_in_language][bin_id] = count

    def log_loss(temperature: float) -> Column:
        min_entropy = F.array_min("entropies")
        odds = F.aggregate(
            "entropies",
            F.lit(0.0),
            lambda acc, x: acc + F.exp((min_entropy - x) / temperature),
        )
        return F.avg(
            F.log(odds)
            + (F.get("entropies", F.col("truth")) - min_entropy) / temperature
        )

    losses = scored_df.agg(*map(log_loss, _TEMPERATURES)).first()
    temperature = 1.0 if losses[0] is None else _TEMPERATURES[np.argmin(list(losses))]
    return (
        tuple(
            _compute_rejection_threshold(in_lang, out_of_lang)
            for in_lang, out_of_lang in histograms
        ),
        temperature,
    )


def fit_languages(
    documents: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    order: int = 4,
    max_grams: int = 2_000_000,
    max_languages: int = 512,
) -> LanguageModels:
    """Fit calibrated language models from the character n-gram counts of all labelled documents.

    The ``max_grams`` budget is split evenly across the ``max_languages`` largest languages, each
    keeping its most frequent n-grams. This bounds model size regardless of corpus size. One text in
    eight is held out to calibrate rejection thresholds and scores, then included in the final fit.

    Rows with a null language or no letters are ignored; if no rows remain, there are no models.
    Duplicate rows all count in training but are deduplicated for calibration. A language that
    cannot be calibrated, for lack of in-language or out-of-language text, rejects nothing.
    """
    spark = prepare_session(documents.sparkSession)
    labelled_df = (
        documents.select(
            to_valid_utf8(text).alias("text"),
            F.col(language).cast("string").alias("lang"),
        )
        .where(F.col("lang").isNotNull())
        .withColumn(
            "calibrates", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
    )
    partial_counts_df = map_batches(
        labelled_df,
        partial(_count_ngrams, order),
        "lang string, gram binary, count long, count_apart long",
    )
    with scope(spark):
        agg_exprs = [F.sum(name).alias(name) for name in ("count", "count_apart")]
        counts_df = materialize(
            partial_counts_df.groupBy("lang", "gram").agg(*agg_exprs)
        )
        sizes_df = (
            counts_df.groupBy("lang").agg(*agg_exprs).orderBy(F.desc("count"), "lang")
        )
        top_languages = [row.lang for row in sizes_df.take(max_languages)]
        if not top_languages:
            return LanguageModels((), (), order)
        lang_idx = (
            F.array_position(literal_array(top_languages, "string"), F.col("lang")) - 1
        )
        filtered_df = counts_df.where(lang_idx >= 0)
        top_k = max_grams // len(top_languages)
        top_ngrams = filtered_df.where(
            build_top_k_filter(filtered_df, "gram", top_k, lang_idx)
        ).toArrow()
        calibration_models = _estimate_models(top_ngrams, "count_apart", order)
        thresholds, temperature = _calibrate(
            labelled_df.where("calibrates"), calibration_models
        )
    return replace(
        _estimate_models(top_ngrams, "count", order),
        limits=thresholds,
        temperature=temperature,
    )


def predict_language(spark: SparkSession, text: str, models: LanguageModels) -> Column:
    """Return the columns that :func:`identify_language` adds as a single struct column."""
    broadcast_models = prepare_session(spark).sparkContext.broadcast(models)
    return arrow_function(
        lambda column: broadcast_models.value.predict(column), _PREDICTION_SCHEMA
    )(to_valid_utf8(text))


def identify_language(
    documents: DataFrame, models: LanguageModels, *, text: str = "text"
) -> DataFrame:
    """Add each document's predicted language, in one pass without a shuffle.

    ``lang_pred`` is the language with the lowest ``cross_entropy`` in bits per character, with ties
    broken alphabetically. ``score`` is its calibrated probability among the known languages.
    ``rejected`` flags text that is probably in none of them.

    A text that is null or has no letters gets ``und`` with score 0 and is rejected. With no models,
    every text gets ``und`` and only those without letters are rejected. The row count is preserved.
    Input columns pass through, except that any with the name of an output column is overwritten.
    """
    return expand_struct(
        documents, predict_language(documents.sparkSession, text, models)
    )
