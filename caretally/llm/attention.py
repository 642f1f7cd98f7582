"""A small causal self-attention language model in NumPy.

One masked attention head mixes the token and position embeddings of a window into a residual
stream. The output is factored by class (Goodman, 2001): the network predicts the next token's
frequency class, and corpus counts give the token's probability within that class. This yields a
normalised distribution over the whole vocabulary at the cost of a softmax over a few classes.

Activations have shape (features, tokens), because NumPy is slow on short rows. A final row of
ones lets the matrix products also add the biases and compute the softmax denominators.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from caretally.llm.arrays import RaggedArray, expand_spans

# Small enough for BLAS to skip packing. A power-of-two row length would cause cache conflicts.
_TOKENS_PER_BATCH = 3440
# Scores are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_SCORE_LIMIT = 40
# A float's bits, read as an integer, approximate its logarithm with this offset and scale per nat.
_BITS_OF_ONE = 127 << 23
_BITS_PER_NAT = (1 << 23) / math.log(2)
# Without this weight decay, attention collapses onto single positions early and gets no gradient.
_MATCH_DECAY = 2.0


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    Attributes:
        width: The embedding dimension. Must be even.
        overlap: The number of tokens at the start of a scoring window used only as context.
        embeddings: The embedding table size. Half the rows are dedicated to the most frequent
            tokens; the remaining tokens share the other half.
    """

    width: int = 8
    window: int = 16
    overlap: int = 4
    classes: int = 32
    embeddings: int = 4096

    @cached_property
    def matrices(self) -> dict[str, tuple[int, int]]:
        return {
            "token": (self.embeddings, self.width),
            "position": (self.window, self.width),
            "match": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
            "bias": (1, self.classes),
        }

    def split(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into named matrix views."""
        views = {}
        for name, (rows, columns) in self.matrices.items():
            views[name] = flat_weights[: rows * columns].reshape(rows, columns)
            flat_weights = flat_weights[rows * columns :]
        return views


@dataclass(frozen=True)
class WindowBatch:
    """A batch of windows: document indices, input tokens, next-token targets and a loss mask."""

    documents: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def iter_window_batches(
    documents: RaggedArray,
    window: int,
    overlap: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield window batches that score each token exactly once, with no cross-document context.

    Every document must end with the same EOS id, which also serves as its first input token.
    """
    stride = window - overlap
    window_counts = np.maximum(-(-(documents.lengths - overlap) // stride), 1)
    doc_indices = np.arange(len(documents)).repeat(window_counts)
    window_offsets = expand_spans(0, window_counts) * stride
    starts = documents.offsets[doc_indices] + window_offsets
    remaining = documents.lengths[doc_indices] - window_offsets
    eos = documents.values[-1:]
    token_stream = np.concatenate([eos, documents.values, eos.repeat(window)])
    views = np.lib.stride_tricks.sliding_window_view(token_stream, window + 1)
    positions = np.arange(window)
    order = (
        np.arange(len(doc_indices))
        if shuffle_rng is None
        else shuffle_rng.permutation(len(doc_indices))
    )
    for batch_indices in np.array_split(
        order, -(-len(order) * window // _TOKENS_PER_BATCH)
    ):
        tokens = views[starts[batch_indices]]
        inputs = tokens[:, :-1].astype(np.intp)
        targets = tokens[:, 1:].astype(np.intp)
        loss_mask = positions < remaining[batch_indices, None]
        loss_mask[window_offsets[batch_indices] > 0, :overlap] = False
        yield WindowBatch(doc_indices[batch_indices], inputs, targets, loss_mask)


def _exponentiate(scaled_scores: np.ndarray) -> np.ndarray:
    """Approximate exp within 6% for scores pre-scaled to float32 bits (Schraudolph, 1999).

    This is five times as fast as the exact function, and normalised results still sum to 1.
    """
    low, high = (_BITS_OF_ONE + sign * _SCORE_LIMIT * _BITS_PER_NAT for sign in (-1, 1))
    if scaled_scores.min() < low or scaled_scores.max() > high:
        scaled_scores.clip(low, high, out=scaled_scores)
    return scaled_scores.astype(np.int32).view(np.float32)


class _Activations(NamedTuple):
    """The activations of a batch. ``attention`` is unnormalised, with axes (window, key, query)."""

    stream: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights, plus each token's embedding index, class and within-class log probability."""

    shape: ModelConfig
    weights: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, config: ModelConfig = ModelConfig()
    ) -> AttentionModel:
        """Initialise a model close to the unigram distribution of ``token_counts``."""
        counts = token_counts + 0.1
        frequency_order = np.argsort(-counts, kind="stable")
        rank = np.argsort(frequency_order)
        preceding_mass = (np.cumsum(counts[frequency_order]) - counts[frequency_order])[
            rank
        ] / counts.sum()
        token_classes = np.minimum(
            preceding_mass * config.classes, config.classes - 1
        ).astype(np.intp)
        class_counts = np.bincount(token_classes, counts, config.classes)
        half_size = config.embeddings // 2

        num_weights = sum(map(math.prod, config.matrices.values()))
        weights = (
            np.random.default_rng(0).normal(0, 0.1, num_weights).astype(np.float32)
        )
        config.split(weights)["bias"][:] = np.log(class_counts / counts.sum() + 1e-12)
        embedding_indices = np.where(
            rank < half_size, rank, half_size + rank % half_size
        )
        in_class_log_probs = np.log(counts / class_counts[token_classes]).astype(
            np.float32
        )
        return cls(
            config, weights, embedding_indices, token_classes, in_class_log_probs
        )

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.triu(np.ones((self.shape.window,) * 2, self.weights.dtype))

    def _by_window(self, activations: np.ndarray) -> np.ndarray:
        """Return a view with axes (window, feature, position)."""
        return activations.reshape(len(activations), -1, self.shape.window).swapaxes(
            0, 1
        )

    def _by_token(self, activations: np.ndarray) -> np.ndarray:
        """Return a copy with axes (window, position, feature). BLAS transposes faster than NumPy."""
        transposed = activations.T @ np.eye(len(activations), dtype=activations.dtype)
        return transposed.reshape(-1, self.shape.window, len(activations))

    def _mixed(self, activations: np.ndarray, matrices: np.ndarray) -> np.ndarray:
        """Multiply each window's activations by that window's matrix."""
        result = np.empty_like(activations)
        np.matmul(self._by_window(activations), matrices, out=self._by_window(result))
        return result

    def _forward(self, rows: np.ndarray) -> _Activations:
        """Run the forward pass from windows of embedding indices to unnormalised class probabilities."""
        weights = self.shape.split(self.weights)
        width = self.shape.width
        embedded = weights["token"].take(rows, axis=0)
        embedded += weights["position"]
        stream, queries, hidden = np.empty((3, width + 1, rows.size), embedded.dtype)
        stream[:-1] = embedded.reshape(-1, width).T
        stream[-1], queries[-1], hidden[-1] = 1, _BITS_OF_ONE, 1

        # With one head, the query and key projections combine into a single matrix.
        np.matmul(_BITS_PER_NAT * weights["match"].T, stream[:-1], out=queries[:-1])
        attention = _exponentiate(self._by_window(stream).mT @ self._by_window(queries))
        attention *= self._causal_mask
        weighted_sums = self._mixed(stream, attention)
        context = weighted_sums[:-1]
        attention_scale = 1 / weighted_sums[-1]
        context *= attention_scale

        np.matmul(weights["value"].T, context, out=hidden[:-1])
        hidden[:-1] += stream[:-1]
        output_weights = _BITS_PER_NAT * np.concatenate(
            [weights["output"], weights["bias"]]
        )
        output_weights[-1] += _BITS_OF_ONE
        exp_logits = _exponentiate(output_weights.T @ hidden)
        return _Activations(
            stream,
            queries[:-1],
            attention,
            attention_scale,
            context,
            hidden,
            exp_logits,
        )

    def _target_cells(self, batch: WindowBatch) -> np.ndarray:
        num_tokens = batch.targets.size
        return self.class_of.take(batch.targets).ravel() * num_tokens + np.arange(
            num_tokens
        )

    def log_probabilities(self, batch: WindowBatch) -> np.ndarray:
        """Return the natural log probability of each target, or 0 at masked positions."""
        exp_logits = self._forward(self.embedding_of.take(batch.inputs)).odds
        class_log_probs = np.log(
            exp_logits.take(self._target_cells(batch)) / exp_logits.sum(axis=0)
        )
        log_probs = class_log_probs.reshape(batch.targets.shape) + self.log_share.take(
            batch.targets
        )
        return log_probs * batch.counted

    def gradient(self, batch: WindowBatch) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over unmasked targets."""
        rows = self.embedding_of.take(batch.inputs)
        stream, queries, attention, attention_scale, context, hidden, exp_logits = (
            self._forward(rows)
        )
        gradient = np.zeros_like(self.weights)
        weights = self.shape.split(self.weights)
        grads = self.shape.split(gradient)

        # Reuse exp_logits for the unscaled logit gradient; the scale is applied to smaller arrays.
        normaliser = exp_logits.sum(axis=0)
        exp_logits.reshape(-1)[self._target_cells(batch)] -= normaliser
        scale = batch.counted.ravel() / (
            normaliser * int(np.count_nonzero(batch.counted))
        )
        hidden *= scale
        grads["output"][:], grads["bias"][:] = np.split(hidden @ exp_logits.T, [-1])
        d_hidden = weights["output"] @ exp_logits
        d_hidden *= scale
        grads["value"][:] = context @ d_hidden.T

        d_sums = np.empty_like(stream)
        np.matmul(weights["value"], d_hidden, out=d_sums[:-1])
        d_sums[-1] = -np.einsum("ft,ft->t", d_sums[:-1], context)
        d_sums *= attention_scale
        d_scores = self._by_window(stream).mT @ self._by_window(d_sums)
        d_scores *= attention
        d_queries = self._mixed(stream[:-1], d_scores)
        grads["match"][:] = stream[:-1] @ d_queries.T

        d_direct = weights["match"] @ d_queries
        d_direct += d_hidden
        d_stream = d_scores @ self._by_token(queries)
        d_stream *= 1 / _BITS_PER_NAT
        d_stream += attention @ self._by_token(d_sums[:-1])
        d_stream += self._by_token(d_direct)
        grads["position"][:] = d_stream.sum(axis=0)
        # Viewing column pairs as complex numbers lets each scatter-add update two columns.
        complex_dtype = np.result_type(gradient, 1j)
        columns = (
            grads["token"].view(complex_dtype).T,
            d_stream.reshape(rows.size, -1).view(complex_dtype).T,
        )
        for token_grads, updates in zip(*columns):
            np.add.at(token_grads, rows.ravel(), updates)
        return gradient

    def log10_probabilities(self, documents: RaggedArray) -> np.ndarray:
        """Return the total base-10 log probability of each document."""
        totals = np.zeros(len(documents))
        if len(documents):
            for batch in iter_window_batches(
                documents, self.shape.window, self.shape.overlap
            ):
                log_probs = self.log_probabilities(batch)
                np.add.at(
                    totals, batch.documents, log_probs.sum(axis=1, dtype=np.float64)
                )
        return totals / math.log(10)


class Trainer:
    """Train a copy of a model with Adam, decaying the learning rate to 10% over the expected tokens."""

    def __init__(self, model: AttentionModel, rate: float, expected_tokens: float):
        self.model = replace(model, weights=model.weights.copy())
        self._rate = rate
        self._expected_steps = expected_tokens / _TOKENS_PER_BATCH
        # Decayed sums equal to 10 and 100 times Adam's moments; the factors cancel in the update.
        self._mean, self._square = np.zeros((2, len(model.weights)), np.float32)
        self._steps = 0
        self._random = np.random.default_rng(0)

    def learn(self, documents: RaggedArray) -> None:
        """Train for one epoch over all tokens in the documents."""
        weights = self.model.weights
        query_key_weights = self.model.shape.split(self.model.weights)["match"]
        for batch in iter_window_batches(
            documents, self.model.shape.window, 0, self._random
        ):
            learning_rate = self._rate * max(
                1 - self._steps / self._expected_steps, 0.1
            )
            # A small epsilon keeps the moments of unused embeddings from becoming denormal.
            gradient = self.model.gradient(batch)
            gradient += 1e-15
            self._steps += 1
            self._mean *= 0.9
            self._mean += gradient
            self._square *= 0.99
            self._square += np.square(gradient, out=gradient)
            learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
            update = np.sqrt(self._square, out=gradient)
            update += 1e-6
            np.divide(self._mean, update, out=update)
            update *= learning_rate
            weights -= update
            query_key_weights *= 1 - learning_rate * _MATCH_DECAY
