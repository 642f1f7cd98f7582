"""A word unigram model with add-one smoothing, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it is kept as a DataFrame. The most frequent words would be
hot keys in a join, so they are broadcast; only a document's rare words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm import texts
from caretally.llm.arrays import RaggedArray, factorize, find_sorted_indices
from caretally.llm.frames import (
    arrow_function,
    prepare_session,
    slice_batches,
    to_struct_array,
    to_valid_utf8,
)
from caretally.sources.scratch import materialize

# A word is frequent if it makes up at least 1 in N tokens, which caps the broadcast at N words.
FREQUENT_ONE_IN = 1 << 22

_END_OF_TEXT = 0
_WORDS_PER_BATCH = 1 << 22
_LOOKUP_SCHEMA = "n_tokens long, n_frequent long, log_counts double, rare array<long>"


def _hash_tokens(column: pa.Array) -> RaggedArray:
    """Hash each ASCII-lowercased word and append an end-of-text token."""
    words = texts.split_words(
        texts.ascii_lower(RaggedArray.from_binary(column))
    ).hashes()
    return words.holding(words.values.view(np.int64)).padded(_END_OF_TEXT, after=1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"word": words, "count": counts})

    buffer = []
    for batch in slice_batches(batches, "text"):
        buffer.append(_hash_tokens(batch["text"]).values)
        if sum(map(len, buffer)) > _WORDS_PER_BATCH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


@dataclass(frozen=True)
class UnigramCounts:
    """Training token counts: a bounded broadcast of frequent words and a DataFrame of rare ones."""

    frequent: Broadcast
    rare: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def count(
        cls, documents_df: DataFrame, text="text", one_in=FREQUENT_ONE_IN
    ) -> UnigramCounts:
        spark = prepare_session(documents_df.sparkSession)
        counts_df = materialize(
            documents_df.select(to_valid_utf8(text).alias("text"))
            .mapInArrow(_count_tokens, "word long, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        vocab_size, total_tokens = counts_df.agg(
            F.count("*"), F.zeroifnull(F.sum("count"))
        ).first()
        is_frequent = F.col("count") >= total_tokens / one_in
        frequent = counts_df.where(is_frequent).toArrow().sort_by("word")
        broadcast_counts = spark.sparkContext.broadcast(
            [column.to_numpy() for column in frequent.columns]
        )
        return cls(
            broadcast_counts, counts_df.where(~is_frequent), total_tokens, vocab_size
        )

    def look_up(self, text: Column) -> Column:
        """Return the frequent words' contribution to a text's score and its remaining words."""
        broadcast_counts = self.frequent

        def look_up_batch(column: pa.Array) -> pa.Array:
            (words, counts), tokens = broadcast_counts.value, _hash_tokens(column)
            codes, uniques = factorize(tokens.values)
            order = np.argsort(uniques)
            matched_counts = np.zeros(len(uniques))
            indices = find_sorted_indices(words, uniques[order])
            matched_counts[order[indices >= 0]] = counts[indices[indices >= 0]]
            log_counts = np.log10(matched_counts + 1)[codes]
            rare_tokens = tokens.where(log_counts == 0)
            return to_struct_array(
                n_tokens=tokens.lengths,
                n_frequent=tokens.lengths - rare_tokens.lengths,
                log_counts=tokens.holding(log_counts).sums(),
                rare=rare_tokens.to_lists(),
            )

        return arrow_function(look_up_batch, _LOOKUP_SCHEMA, 2 << 20)(text)

    def scores(self, df: DataFrame) -> DataFrame:
        """Score materialized rows that have a unique ``row`` and :meth:`look_up` as ``words``."""
        rare_scores_df = (
            df.select("row", F.explode("words.rare").alias("word"))
            .join(self.rare.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        joined_df = (
            df.select("row", "words.*")
            .drop("rare")
            .join(rare_scores_df, "row", "left")
            .fillna(0)
        )
        log_denominator = F.col("n_tokens") * math.log10(
            self.tokens + self.distinct + 1
        )
        return joined_df.select(
            "row",
            "n_tokens",
            (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") + F.col("logs") - log_denominator).alias("base_score"),
        )
