"""Quality filters that compare a document's histograms with those of typical text in a language.

Two histograms are compared by Jensen-Shannon distance: character classes, and frequencies of the
language's most common words. All-caps text, symbol-heavy text and keyword lists are outliers in one
or the other. A short text is too small a sample for one bin per word, so the second histogram is
also compared with all the common words pooled in one bin.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm import texts
from caretally.llm.arrays import RaggedArray, factorize, find_sorted_indices, mix
from caretally.llm.frames import (
    arrow_function,
    map_batches,
    prepare_session,
    slice_batches,
    to_struct_array,
    to_valid_utf8,
    expand_struct,
)
from caretally.operators.ranking import top_per_group
from caretally.sources.scratch import materialize, scope

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "capital",
    "letter",
    "digit",
    "punctuation",
    "other",
)

_SPACE, _SYMBOL = 0, 1
_CLASS_OF_CATEGORY = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
_PANELS = 9
_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean,
    nearest_lang string, character_distance double, word_distance double, pooled_distance double
"""


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of ``CHARACTER_CLASSES``, and of common words among all words."""

    language: str | None
    character_shares: tuple[float, ...]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Shorter documents are rejected, and their distances are null.
        max_repeat_percent: The maximum percentage of words covered by repeated word trigrams.
        noise_factor: A short sample diverges from its source by chance. The distance thresholds are
            widened by this multiple of the expected sampling noise at the document's length.
        pooled_noise_factor: The same for the pooled histogram. With only two bins, the noise is
            often many times its mean; it reaches 20 times about once in 100,000 texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.25
    max_pooled_distance: float = 0.15
    noise_factor: float = 2.0
    pooled_noise_factor: float = 20.0


def jensen_shannon(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from ``expected``: 0 if equal, 1 if disjoint."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _classify_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return _SPACE
    if character in SYMBOLS:
        return _SYMBOL
    category = unicodedata.category(character)
    name = (
        "capital" if category == "Lu" else _CLASS_OF_CATEGORY.get(category[0], "other")
    )
    return CHARACTER_CLASSES.index(name)


def _count_character_classes(content: RaggedArray) -> np.ndarray:
    return texts.map_characters(content, _classify_character, np.uint8).histograms(
        len(CHARACTER_CLASSES)
    )


def _aggregate_profile_stats(
    max_word_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count short words and sum square roots of character class shares, by language and panel.

    A null item represents all other words. Square roots are summed because their mean, like the
    distance itself, is robust to a few symbol-heavy texts.
    """
    for batch in slice_batches(batches, "text", 8 << 20):
        content = RaggedArray.from_binary(batch["text"])
        words = texts.split_words(texts.ascii_lower(content))
        hashes = words.hashes()
        panels = mix(texts.window_hashes(hashes, 3).reduce(np.minimum)) % np.uint64(
            _PANELS
        )
        languages = batch["lang"].dictionary_encode("encode")
        groups = languages.indices.to_numpy() * _PANELS + panels.astype(np.int64)

        def aggregate_counts(
            kind: str, items: pa.Array, keys: np.ndarray, weights=None
        ) -> pa.RecordBatch:
            codes, distinct = factorize(keys)
            group, item = np.divmod(distinct, len(items))
            columns = {
                "lang": languages.dictionary.take(group // _PANELS),
                "panel": group % _PANELS,
                "kind": pa.repeat(kind, len(distinct)),
                "item": items.take(item),
                "count": np.bincount(codes, weights).astype(np.int64),
            }
            return pa.record_batch(columns)

        chunks = [
            RaggedArray.from_binary(part["text"])
            for part in slice_batches([batch], "text")
        ]
        counts = np.concatenate([_count_character_classes(chunk) for chunk in chunks])
        keys = groups[:, None] * counts.shape[1] + np.arange(counts.shape[1])
        sqrt_weights = np.rint(np.sqrt(counts * counts.sum(axis=1, keepdims=True)))
        yield aggregate_counts(
            "class", pa.array(CHARACTER_CLASSES), keys.ravel(), sqrt_weights.ravel()
        )

        codes, distinct = factorize(hashes.values)
        word_indices = np.zeros(len(distinct), np.int64)
        word_indices[codes] = np.arange(len(codes))
        vocabulary = words.contents(word_indices).to_binary().cast(pa.string())
        is_short = pc.match_substring_regex(
            vocabulary, rf"^[\pL\pM]{{1,{max_word_chars}}}$"
        )
        items = pc.if_else(is_short, vocabulary, None).dictionary_encode("encode")
        keys = groups.repeat(hashes.lengths) * len(items.dictionary)
        yield aggregate_counts(
            "word", items.dictionary, keys + items.indices.to_numpy()[codes]
        )


def _median(shares: Column, n_panels: Column) -> Column:
    """Return an item's median share over all panels, using zero where it does not occur."""
    descending = F.sort_array(shares, asc=False)
    middle = [
        F.get(descending, F.floor((n_panels - offset) / 2).cast("int"))
        for offset in (0, 1)
    ]
    return sum(F.coalesce(share, F.lit(0.0)) for share in middle) / 2


def _shares_from_sqrt(roots: list[float]) -> tuple[float, ...]:
    return tuple((root / math.hypot(*roots)) ** 2 for root in roots)


def fit_profiles(
    documents: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    common_words: int = 24,
    max_word_chars: int = 5,
    max_languages: int = 512,
) -> list[LanguageProfile]:
    """Fit a profile for each of the ``max_languages`` largest languages, using all its documents.

    Common words are the most frequent ones of at most ``max_word_chars`` letters, after ASCII
    lowercasing. Documents are assigned to nine buckets (panels) by MinHash, so duplicates and most
    near-duplicates land in the same one, and each share is the median over the panels. This stops
    a heavily duplicated text from dominating a language's profile.

    Documents with a null language get their own profile. Null and empty texts are ignored, and a
    table with no text produces no profiles.
    """
    spark = prepare_session(documents.sparkSession)
    labelled = documents.select(
        to_valid_utf8(text).alias("text"), F.col(language).cast("string").alias("lang")
    )
    partial_counts = map_batches(
        labelled,
        partial(_aggregate_profile_stats, max_word_chars),
        "lang string, panel long, kind string, item string, count long",
    )
    with scope(spark):
        # Wrap the language in a struct to make it a null-safe join key.
        counts = materialize(
            partial_counts.groupBy(
                F.struct("lang").alias("label"), "kind", "panel", "item"
            )
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") > 0)
        )
        totals = (
            counts.groupBy("label", "kind", "panel")
            .agg(F.sum("count").alias("total"))
            .groupBy("label")
            .agg(
                F.collect_list(F.struct("kind", "panel", "total")).alias("totals"),
                F.count_if(F.col("kind") == "word").alias("panels"),
                F.sum("total").alias("size"),
            )
            .where(F.col("panels") > 0)
            .orderBy(F.desc("size"), "label")
            .limit(max_languages)
            .select("label", "panels", F.inline("totals"))
        )
        panel_shares = F.collect_list(F.col("count") / F.col("total"))
        shares = (
            counts.where(F.col("item").isNotNull())
            .join(F.broadcast(totals), ["label", "kind", "panel"])
            .groupBy("label", "kind", "item")
            .agg(_median(panel_shares, F.max("panels")).alias("share"))
            .where(F.col("share") > 0)
        )
        top_n = max(common_words, len(CHARACTER_CLASSES))
        order_by = [F.desc("share"), "item"]
        top_rows = top_per_group(shares, ["label", "kind"], order_by, top_n).collect()
    shares_by_lang: dict[str | None, dict[str, dict[str, float]]] = {}
    for row in sorted(top_rows, key=lambda row: (row.label.lang or "", row.rank_no)):
        shares_by_lang.setdefault(row.label.lang, {"class": {}, "word": {}})[row.kind][
            row.item
        ] = row.share
    return [
        LanguageProfile(
            lang,
            _shares_from_sqrt(
                [shares_by_kind["class"].get(item, 0.0) for item in CHARACTER_CLASSES]
            ),
            dict(list(shares_by_kind["word"].items())[:common_words]),
        )
        for lang, shares_by_kind in shares_by_lang.items()
        if shares_by_kind["class"]
    ]


def _count_duplicate_lines(content: RaggedArray, words: texts.TextSpans) -> np.ndarray:
    lines = texts.split_lines(content)
    word_start, word_stop = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    nonblank_lines = lines.hashes().where(word_stop > word_start)
    return nonblank_lines.lengths - nonblank_lines.tally()[0].lengths


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    trigrams = texts.window_hashes(words, 3)
    row_indices = trigrams.owners()
    codes, _ = factorize(trigrams.values + row_indices.view(np.uint64))
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    starts = repeated + (words.offsets - trigrams.offsets)[row_indices[repeated]]
    covered = np.zeros(len(words.values), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return words.holding(covered).sums()


def _count_common_words(
    word_codes: RaggedArray, distinct_hashes: np.ndarray, common_words: Sequence[str]
) -> np.ndarray:
    """Count each common word per text, with a final column for all other words."""
    word_bytes = RaggedArray.from_binary(pa.array(common_words, pa.string()))
    keys = texts.hash_bytes(
        word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
    )
    order = np.argsort(keys)
    bins = np.append(order, len(common_words))[
        find_sorted_indices(keys[order], distinct_hashes)
    ]
    return word_codes.holding(bins[word_codes.values]).histograms(len(common_words) + 1)


def _compare(
    counts: np.ndarray, expected: Sequence[float], threshold: float, noise: np.ndarray
):
    """Return each row's distance to ``expected`` and its ratio to the noise-adjusted threshold."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    distances = jensen_shannon(shares, np.array(expected) / sum(expected))
    return distances, distances / np.sqrt(threshold**2 + (len(expected) - 1) * noise)


def _judge(
    profiles: Sequence[LanguageProfile], rules: QualityRules, column: pa.Array
) -> pa.Array:
    content = RaggedArray.from_binary(column)
    words = texts.split_words(content)
    class_counts = _count_character_classes(content)
    n_words = np.diff(words.offsets)
    n_repeated = _count_repeated_words(words.hashes())
    too_short = n_words < rules.min_words
    failed = too_short | (100 * n_repeated > rules.max_repeat_percent * n_words)

    codes, distinct = factorize(
        texts.split_words(texts.ascii_lower(content)).hashes().values
    )
    nearest = np.full(len(content), -1)
    best_ratio = np.full(len(content), np.inf)
    distances = np.zeros((3, len(content)))
    # Sampling noise adds 1 / (8 n ln 2) per bin to the divergence of a sample of n words.
    bin_noise = 1 / (8 * math.log(2) * np.maximum(n_words, 1))
    noise = rules.noise_factor * bin_noise
    pooled_noise = rules.pooled_noise_factor * bin_noise
    for profile_index, profile in enumerate(profiles):
        shares = list(profile.word_shares.values())
        other_share = max(1 - sum(shares), 0)
        counts = _count_common_words(
            RaggedArray(codes, words.offsets), distinct, list(profile.word_shares)
        )
        pooled = np.column_stack([n_words - counts[:, -1], counts[:, -1]])
        profile_distances, ratios = zip(
            _compare(
                class_counts,
                profile.character_shares,
                rules.max_character_distance,
                noise,
            ),
            _compare(counts, [*shares, other_share], rules.max_word_distance, noise),
            _compare(
                pooled,
                [1 - other_share, other_share],
                rules.max_pooled_distance,
                pooled_noise,
            ),
        )
        max_ratio = np.max(ratios, axis=0)
        is_nearer = (max_ratio < best_ratio) & ~too_short
        nearest[is_nearer], best_ratio[is_nearer] = profile_index, max_ratio[is_nearer]
        distances[:, is_nearer] = np.array(profile_distances)[:, is_nearer]

    unscored = nearest < 0
    languages = pa.array([profile.language for profile in profiles], pa.string())
    return to_struct_array(
        n_words=n_words,
        word_chars=class_counts.sum(axis=1) - class_counts[:, _SPACE],
        n_symbols=class_counts[:, _SYMBOL],
        n_dup_lines=_count_duplicate_lines(content, words),
        n_repeat_words=n_repeated,
        base_failed=failed,
        kept=~failed & (unscored | (best_ratio <= 1)),
        nearest_lang=languages.take(pa.array(nearest, mask=unscored)),
        character_distance=pa.array(distances[0], mask=unscored),
        word_distance=pa.array(distances[1], mask=unscored),
        pooled_distance=pa.array(distances[2], mask=unscored),
    )


def compute_quality_metrics(
    text: str, profiles: Sequence[LanguageProfile], rules: QualityRules = QualityRules()
) -> Column:
    """Return the columns that :func:`evaluate_quality` adds, as a single struct."""
    return arrow_function(partial(_judge, profiles, rules), _QUALITY_SCHEMA)(
        to_valid_utf8(text)
    )


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, in one pass without a shuffle.

    ``base_failed`` flags a text that is too short or too repetitive. ``kept`` flags one that is
    neither and is within all distance thresholds of some profile, regardless of its language label.
    ``nearest_lang`` and the distances refer to the best-matching profile. They are null for a text
    that is too short, or if there are no profiles, in which case only ``base_failed`` applies.

    Null text is treated as empty. Each input row produces one output row, including duplicates.
    Input columns pass through unless a result column of the same name replaces them. Ties between
    profiles go to the first.
    """
    prepare_session(documents.sparkSession)
    return expand_struct(documents, compute_quality_metrics(text, profiles, rules))
