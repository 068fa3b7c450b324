"""Voronoi partitioning of integer vectors: cell assignment, per-cell inner product bounds and per-tile top-k search."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boostframe.llm.kernels.batches import (
    group_boundaries,
    lengths_to_offsets,
    expand_ranges,
)

ASSIGNMENT_SCHEMA = (
    "id long, vector array<long>, cell long, distance double, norm double"
)
ROUTED_SCHEMA = "id long, vector array<long>, groups array<long>"
SCORE_SCHEMA = "query_id long, vec_id long, score long"

# Maximum number of elements in a distance or score matrix.
MAX_MATRIX_ELEMENTS = 1 << 20
# Bounds are widened by this fraction of the squared norms involved, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-6

_INT64_INFO = np.iinfo(np.int64)


class VoronoiCells(NamedTuple):
    """Statistics per query cell: pivot, maximum query distance from the pivot, and minimum and maximum query norm."""

    pivots: np.ndarray
    radius: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def place(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its nearest pivot, appending the cell index, distance to the pivot and vector norm."""
    for batch, vectors in _iter_matrix_batches(batches, pivots):
        cell = (np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
        assignment_cols = (
            cell,
            np.linalg.norm(vectors - pivots[cell], axis=1),
            np.linalg.norm(vectors, axis=1),
        )
        yield pa.record_batch(
            [*batch.columns, *assignment_cols],
            ["id", "vector", "cell", "distance", "norm"],
        )


def score_bounds(
    cells: VoronoiCells, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of each vector (row) with any query in each cell (column).

    Both come from the ball around the pivot, and from 2 q.x = |q|^2 + |x|^2 - |q - x|^2 with the triangle inequality.
    """
    sq_norms = np.square(vectors).sum(axis=1)[:, None]
    pivot_sq_norms = np.square(cells.pivots).sum(axis=1)
    products = vectors @ cells.pivots.T
    dists = np.sqrt(np.maximum(sq_norms + pivot_sq_norms - 2 * products, 0))
    margin = np.sqrt(sq_norms) * cells.radius
    lower = np.maximum(
        products - margin,
        (cells.shortest**2 + sq_norms - (dists + cells.radius) ** 2) / 2,
    )
    upper = np.minimum(
        products + margin,
        (cells.longest**2 + sq_norms - np.maximum(dists - cells.radius, 0) ** 2) / 2,
    )
    tol = BOUND_TOLERANCE * (sq_norms + pivot_sq_norms + cells.longest**2)
    return np.clip(lower - tol, _INT64_INFO.min, _INT64_INFO.max), np.clip(
        upper + tol, _INT64_INFO.min, _INT64_INFO.max
    )


def top_k_lower_bounds(cells: VoronoiCells, candidates: pa.Table, k: int) -> np.ndarray:
    """Return, per cell, a lower bound on every query's k-th highest score among `candidates`."""
    top_bounds = np.full((k, len(cells.pivots)), -np.inf)
    for _, vectors in _iter_matrix_batches(candidates.to_batches(), cells.pivots):
        top_bounds = np.sort(
            np.concatenate([top_bounds, score_bounds(cells, vectors)[0]]), axis=0
        )[-k:]
    return top_bounds[0]


def route(
    batches: Iterable[pa.RecordBatch],
    cells: tuple,
    min_scores: np.ndarray,
    first_group: np.ndarray,
    group_count: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Append each vector's target query groups: those containing a cell whose minimum score it may reach."""
    cells = VoronoiCells(*cells)
    starts = group_boundaries(first_group)[:-1]
    for batch, vectors in _iter_matrix_batches(batches, cells.pivots):
        route_mask = np.logical_or.reduceat(
            score_bounds(cells, vectors)[1] >= min_scores, starts, axis=1
        )
        target_cells = starts[np.nonzero(route_mask)[1]]
        groups = expand_ranges(first_group[target_cells], group_count[target_cells])
        yield batch.append_column(
            "groups",
            pa.ListArray.from_arrays(
                lengths_to_offsets(route_mask @ group_count[starts]), groups
            ),
        )


def top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, width: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top `k` candidates in this tile, breaking ties by smallest id."""
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        vectors = as_matrix(candidates["vector"], width)
        limit = min(k + exclude_self, len(ids))
        for batch in queries.to_batches(max(1, MAX_MATRIX_ELEMENTS // len(ids))):
            scores = _inner_products(as_matrix(batch["vector"], width), vectors)
            cutoff = np.partition(scores, -limit, axis=1)[:, [-limit]]
            above, tied = scores > cutoff, scores == cutoff
            rows, columns = np.nonzero(
                above
                | tied & (tied.cumsum(axis=1) <= limit - above.sum(axis=1)[:, None])
            )
            matches = np.stack(
                [batch["id"].to_numpy()[rows], ids[columns], scores[rows, columns]]
            )
            results.append(
                matches[:, matches[0] != matches[1]] if exclude_self else matches
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to int64. Use doubles if all sums fit in 53 bits, else Python integers."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2.0**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T,
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)


def _iter_matrix_batches(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = max(1, MAX_MATRIX_ELEMENTS // max(pivots.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, as_matrix(chunk["vector"], pivots.shape[1]).astype(float)
