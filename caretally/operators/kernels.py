"""The few steps that run as NumPy inside tasks, each on one bounded Arrow batch or block."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with their tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VECTOR_BATCH_SIZE = 128


def _get_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def to_dense_matrix(vectors: pa.Table, width: int) -> np.ndarray:
    """The matrix of sparse vectors given as ``axes`` and ``weights``."""
    axes, weights = (vectors[name].combine_chunks() for name in ("axes", "weights"))
    matrix = np.zeros((len(vectors), width))
    matrix[_get_parent_indices(axes), axes.flatten().to_numpy()] = (
        weights.flatten().to_numpy()
    )
    return matrix


def share_products(
    months: np.ndarray, factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each two months, sum the amount of one times the share of the other.

    A row has ``amounts`` in its ``months``, whose factors give the shares. The sums are taken of
    the ``observed`` amounts, and of the ``fitted`` ones: the row's total split by the shares.
    """
    observed, fitted = np.zeros((2, len(months), len(months)))
    for batch in batches:
        places = np.searchsorted(months, batch["months"].flatten().to_numpy())
        cells = _get_parent_indices(batch["months"]), places
        amounts, shares = np.zeros((2, len(batch), len(months)))
        amounts[cells], shares[cells] = (
            batch["amounts"].flatten().to_numpy(),
            factors[places],
        )
        shares /= shares.sum(axis=1, keepdims=True)
        observed += amounts.T @ shares
        fitted += (shares.T * amounts.sum(axis=1)) @ shares
    pairs = rows, columns = np.nonzero(fitted)
    yield pa.record_batch(
        {
            "row": rows,
            "column": columns,
            "observed": observed[pairs],
            "fitted": fitted[pairs],
        }
    )


def home_cells(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``cell`` whose centre is nearest to each vector, and its ``angle`` from that."""
    for batch in batches:
        closeness = to_dense_matrix(pa.table(batch), centres.shape[1]) @ centres.T
        cells = closeness.argmax(axis=1)
        angles = np.arccos(closeness.max(axis=1).clip(-1, 1))
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "angle", pa.array(angles)
        )


def cells_to_visit(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repeat each vector for every ``cell`` on offer that may hold a cosine above its ``floor``.

    ``nearness`` ranks a vector's cells from 0. No resident of a cell is closer to the vector than
    the cell's radius allows, nor than the border between that cell and the vector's own.
    """
    for whole in batches:
        for batch in pa.table(whole).to_batches(_VECTOR_BATCH_SIZE):
            closeness = to_dense_matrix(pa.table(batch), centres.shape[1]) @ centres.T
            rows, offered = (
                _get_parent_indices(batch["cells"]),
                batch["cells"].flatten(),
            )
            cells, radii = (
                offered.field(name).to_numpy() for name in ("cell", "radius")
            )
            own = closeness.argmax(axis=1)[rows]
            to_cell = closeness[rows, cells]
            apart = np.linalg.norm(centres[own] - centres[cells], axis=1)
            to_border = np.arcsin(
                ((closeness[rows, own] - to_cell) / (apart + 1e-9)).clip(0, 1)
            )
            best = np.cos(np.maximum(np.arccos(to_cell.clip(-1, 1)) - radii, to_border))
            nearness = np.argsort(
                np.lexsort([cells, -to_cell, rows])
            ) - np.searchsorted(rows, rows)
            worth = best >= batch["floor"].to_numpy()[rows] - 1e-7
            visits = batch.drop_columns(["cells", "floor"]).take(rows[worth])
            yield visits.append_column("cell", pa.array(cells[worth])).append_column(
                "nearness", pa.array(nearness[worth])
            )


def find_top_k_matches(
    visitors: pa.Table, residents: pa.Table, width: int, count: int
) -> pa.Table:
    """Each visitor's direction, once for each of the ``count`` residents most similar to it."""
    similarity = to_dense_matrix(visitors, width) @ to_dense_matrix(residents, width).T
    count = min(count, len(residents))
    best = np.argpartition(-similarity, count - 1, axis=1)[:, :count].ravel()
    rows = np.repeat(np.arange(len(visitors)), count)
    return (
        visitors.select(["direction"])
        .take(rows)
        .append_column("peer", residents["id"].take(best))
        .append_column("similarity", pa.array(np.minimum(similarity[rows, best], 1.0)))
    )
