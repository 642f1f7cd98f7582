"""BM25 retrieval over one shard of tokenised documents, using corpus-wide statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from caretally.llm.arrays import RaggedArray, lengths_to_offsets, expand_spans


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer holding each term's inverse document frequency and the mean document length."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def from_counts(
        cls, doc_freqs: np.ndarray, num_documents: int, num_tokens: int
    ) -> Bm25:
        idf = np.log1p((num_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_tokens, 1) / max(num_documents, 1))

    def weigh(self, documents: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the distinct terms of each document and their BM25 weights."""
        terms, term_freqs = documents.tally()
        term_freqs = term_freqs.astype(np.float32)
        length_norm = self.k1 * (
            1 - self.b + self.b * documents.lengths / self.mean_length
        )
        saturated_tf = term_freqs / (
            term_freqs + length_norm.astype(np.float32).repeat(terms.lengths)
        )
        return terms, terms.holding(
            self.idf.take(terms.values) * saturated_tf * (self.k1 + 1)
        )

    def leading_terms(self, documents: RaggedArray) -> np.ndarray:
        """Return each document's highest-weighted term, breaking ties by the smallest term id."""
        terms, weights = self.weigh(documents)
        is_max_weight = weights.values == weights.reduce(np.maximum).repeat(
            weights.lengths
        )
        return terms.where(is_max_weight).reduce(np.minimum)


class InvertedIndex:
    """Posting lists mapping each term to the documents that contain it and its weight in each."""

    def __init__(self, documents: RaggedArray, scorer: Bm25):
        self._terms, self._weights = scorer.weigh(documents)
        term_order = np.argsort(self._terms.values, kind="stable")
        self._lengths = np.bincount(self._terms.values, minlength=len(scorer.idf))
        self._starts = lengths_to_offsets(self._lengths)
        self._posted_documents = self._terms.owners().astype(np.int32)[term_order]
        self._posted_weights = self._weights.values[term_order]

    def scores_like(self, doc_index: int, query_terms: int) -> np.ndarray:
        """Score all documents, using the given document's highest-weighted terms as the query."""
        terms = self._terms.row(doc_index)
        weights = self._weights.row(doc_index)
        if len(terms) > query_terms:
            terms = terms[weights >= np.partition(weights, -query_terms)[-query_terms]]
        postings = expand_spans(self._starts[terms], self._lengths[terms])
        doc_indices = self._posted_documents[postings]
        weights = self._posted_weights[postings]
        return np.bincount(doc_indices, weights, len(self._terms))
