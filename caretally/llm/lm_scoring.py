"""Document scoring with a self-attention language model trained on the corpus itself.

Training runs one epoch of local SGD over documents hash-partitioned into evenly sized shards. The
first round trains on one shard, the next on eight starting from its weights, the next on 64 from
their averaged weights, and so on, so the number of Spark jobs is logarithmic in the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm import frames
from caretally.llm.arrays import RaggedArray
from caretally.llm.attention import AttentionModel, ModelConfig, Trainer
from caretally.llm.ranges import MAX_SHARDS
from caretally.llm.subwords import SubwordTokenizer
from caretally.llm.unigrams import FREQUENT_ONE_IN, UnigramCounts
from caretally.sources.scratch import materialize

SHARD_TOKENS = 1 << 22

_GROWTH_FACTOR = 8
_FIRST_RATE, _LATER_RATE = 0.04, 0.02
# Weights are summed as fixed-point integers so that their mean does not depend on task order.
_FIXED_POINT_SCALE = 1 << 24


def _count_ids(
    subwords: SubwordTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(subwords.size, np.int64)
    for batch in frames.slice_batches(batches, "ids"):
        ids = RaggedArray.from_binary(batch["ids"], subwords.kind).values
        counts += np.bincount(ids, minlength=subwords.size)
    yield frames.to_sparse_rows(counts)


def _train_shard(
    trainer: Trainer,
    kind: np.dtype,
    held_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield its weights followed by a count of 1, or nothing if empty."""
    batch = None
    for batch in frames.rebatch_by_weight(
        batches, "bytes", held_tokens * kind.itemsize
    ):
        trainer.learn(RaggedArray.from_binary(batch["ids"], kind))
    if batch is not None:
        scaled_weights = np.rint(trainer.model.weights * _FIXED_POINT_SCALE).astype(
            np.int64
        )
        yield frames.to_sparse_rows(np.append(scaled_weights, 1))


def train_model(
    encoded_df: DataFrame,
    subwords: SubwordTokenizer,
    config: ModelConfig = ModelConfig(),
    shard_tokens: int = SHARD_TOKENS,
) -> AttentionModel:
    """Train on every token in a materialized DataFrame of ``doc_id`` and ``ids``.

    See ``SubwordTokenizer.packed_ids`` for the format of ``ids``. The model does not depend on row
    order or partitioning. Empty input produces a near-uniform model.
    """
    partial_counts_df = encoded_df.select("ids").mapInArrow(
        partial(_count_ids, subwords), frames.SPARSE_VECTOR_SCHEMA
    )
    counts = frames.sum_sparse_vectors(partial_counts_df, subwords.size)
    model = AttentionModel.untrained(counts, config)
    num_shards = min(math.ceil(counts.sum() / shard_tokens), MAX_SHARDS)
    row_hash = F.xxhash64("doc_id", "ids")
    train_df = encoded_df.select(
        "ids", F.length("ids").alias("bytes"), row_hash.alias("draw")
    )
    num_trained, parallelism = 0, 1
    while num_trained < num_shards:
        parallelism = min(parallelism, num_shards - num_trained)
        trainer = Trainer(
            model,
            _LATER_RATE if num_trained else _FIRST_RATE,
            counts.sum() / num_shards,
        )
        shard_weights_df = (
            train_df.withColumn(
                "shard", (F.pmod("draw", F.lit(num_shards)) - num_trained).cast("int")
            )
            .where(F.col("shard").between(0, parallelism - 1))
            .repartitionById(parallelism, "shard")
            .sortWithinPartitions("draw")
            .mapInArrow(
                partial(_train_shard, trainer, subwords.kind, 2 * shard_tokens),
                frames.SPARSE_VECTOR_SCHEMA,
            )
        )
        sums = frames.sum_sparse_vectors(shard_weights_df, len(model.weights) + 1)
        if sums[-1]:
            model = replace(
                model,
                weights=(sums[:-1] / sums[-1] / _FIXED_POINT_SCALE).astype(np.float32),
            )
        num_trained = num_trained + parallelism
        parallelism = parallelism * _GROWTH_FACTOR
    return model


def log10_probability(
    ids: Column | str, model: AttentionModel, subwords: SubwordTokenizer
) -> Column:
    """Return the model's log10 probability of each document's packed token ids."""
    dtype = subwords.kind

    def score(column: pa.Array) -> pa.Array:
        return pa.array(
            model.log10_probabilities(RaggedArray.from_binary(column, dtype))
        )

    return frames.arrow_function(score, "double")(ids)


def score_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    held_out: Column,
    config: ModelConfig = ModelConfig(),
    key: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
    frequent_one_in: int = FREQUENT_ONE_IN,
) -> DataFrame:
    """Train on all documents that are not held out, and score every document.

    ``score`` is the model's log10 probability of the text's ``n_subwords`` ids, including the EOS
    token. ``base_score`` is the log10 probability of its ``n_tokens`` words and EOS under an add-one
    smoothed unigram model of the ``train_tokens``; ``n_known`` of them occur in the training data.

    A null or empty text is just the EOS token, and a long text is scored in full, window by window.
    Rows with null or duplicate keys are trained on and scored like any other. A null ``held_out`` is
    treated as false. Other columns are ignored, and empty input returns no rows.
    """
    spark = frames.prepare_session(documents.sparkSession)
    tokenizer = SubwordTokenizer.load(spark, tokenizer_file)
    corpus = documents.select(
        F.col(key).alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        frames.to_valid_utf8(text).alias("text"),
    )
    unigrams = UnigramCounts.count(
        corpus.where(~F.col("held_out")), "text", frequent_one_in
    )
    encoded_df = materialize(
        corpus.select(
            "doc_id",
            "held_out",
            tokenizer.packed_ids(F.col("text"), end_id).alias("ids"),
            unigrams.look_up(F.col("text")).alias("words"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    model = train_model(
        encoded_df.where(~F.col("held_out")), tokenizer, config, shard_tokens
    )
    scored_df = encoded_df.select(
        "row",
        "doc_id",
        "held_out",
        log10_probability("ids", model, tokenizer).alias("score"),
        (F.length("ids") / tokenizer.kind.itemsize).cast("long").alias("n_subwords"),
    )
    baseline_df = unigrams.scores(encoded_df)
    output_cols = [
        "doc_id",
        "held_out",
        *baseline_df.columns[1:],
        "score",
        "n_subwords",
    ]
    return scored_df.join(baseline_df, "row").select(*output_cols)
