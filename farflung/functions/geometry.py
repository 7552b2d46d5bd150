"""Distance computations on task-local NumPy matrices, with one point per row.

Greedy selection amplifies rounding errors: one flipped comparison changes every later selection.
Distances that decide a comparison are therefore summed in coordinate order, matching the column
expressions bit for bit. Matrix products are much faster but round differently, so they are only
relied on when the margin exceeds their error bound.
"""

from collections.abc import Iterator

import numpy as np

_CHUNK_CELLS = 1 << 18
_MATRIX_TOLERANCE = 1e-10
_DENSE_CELLS_PER_ROW = 2

_Index = np.ndarray | slice


def sq_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis, broadcasting the other axes."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    diff = np.empty_like(total)
    for axis in range(a.shape[-1]):
        np.subtract(a[..., axis], b[..., axis], out=diff)
        total += np.square(diff, out=diff)
    return total


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact distances along the last axis, broadcasting the other axes."""
    return np.sqrt(sq_distances(a, b))


def rounding_error_bound(dim: int) -> float:
    """Return a conservative relative error bound for a sum of ``dim`` squares or products."""
    return 4 * (dim + 4) * np.finfo(float).eps


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that a chunk with ``n_columns`` columns fits in the CPU cache."""
    chunk_size = max(1, _CHUNK_CELLS // max(1, n_columns))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def distances_at(a: np.ndarray, b: np.ndarray, flat_indices: np.ndarray) -> np.ndarray:
    """Compute exact distances at the given flat indices of the ``a`` by ``b`` distance matrix."""
    rows, columns = np.divmod(flat_indices, len(b))
    if len(flat_indices) > _DENSE_CELLS_PER_ROW * (len(a) + len(b)):
        # This many entries usually means many duplicate vectors, so deduplicate first.
        (a, a_inverse), (b, b_inverse) = _distinct_rows(a, rows), _distinct_rows(
            b, columns
        )
        return distances(a[:, None], b)[a_inverse[rows], b_inverse[columns]]
    return distances(a[rows], b[columns]) if len(flat_indices) else np.empty(0)


def distance_chunks(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``a`` with their distances to ``b``.

    Distances are accurate to ten digits, and exactly 0 between duplicates.
    """
    for chunk, sq_dist, error in _approx_sq_distance_chunks(a, b):
        imprecise = np.flatnonzero(~(sq_dist > error[:, None] / _MATRIX_TOLERANCE))
        np.put(sq_dist, imprecise, 0.0)
        np.put(
            np.sqrt(sq_dist, out=sq_dist),
            imprecise,
            distances_at(a[chunk], b, imprecise),
        )
        yield chunk, sq_dist


def distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Assemble the full pairwise distance matrix from :func:`distance_chunks`."""
    result = np.empty((len(a), len(b)))
    for chunk, dist in distance_chunks(a, b):
        result[chunk] = dist
    return result


def find_best_match(
    a: np.ndarray,
    b: np.ndarray,
    *,
    farthest: bool = False,
    squared: bool = False,
    tags: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest (or farthest) row of ``b`` for each row of ``a``.

    Returns the row indices and exact distances, breaking ties by the lowest index. ``squared``
    compares and returns squared distances. If ``tags`` are given for both sides, rows with equal
    tags never match; an unmatched row gets a distance of NaN.
    """

    def to_cost(values: np.ndarray, rows: _Index, columns: _Index) -> np.ndarray:
        if farthest:
            np.negative(values, out=values)
        if tags:
            values[tags[0][rows, None] == tags[1][columns]] = np.inf
        return values

    distance_fn = sq_distances if squared else distances
    match = np.empty(len(a), dtype=np.int64)
    for chunk, sq_dist, error in _approx_sq_distance_chunks(a, b):
        cost = to_cost(sq_dist, chunk, slice(None))
        match[chunk] = cost.argmin(axis=1)
        is_candidate = ~(
            cost > (cost[np.arange(len(cost)), match[chunk]] + 2 * error)[:, None]
        )
        if np.count_nonzero(is_candidate) > len(is_candidate):
            ambiguous = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 1)
            rows, columns = chunk.start + ambiguous, np.flatnonzero(
                is_candidate[ambiguous].any(axis=0)
            )
            exact = np.minimum(
                distance_fn(a[rows, None], b[columns]), np.finfo(float).max
            )
            match[rows] = columns[to_cost(exact, rows, columns).argmin(axis=1)]
    match_dist = distance_fn(a, b[match])
    if tags:
        match_dist[tags[0] == tags[1][match]] = np.nan
    return match, match_dist


def _distinct_rows(
    matrix: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the given rows, returning the distinct vectors and an inverse index."""
    used_rows = np.flatnonzero(np.bincount(rows))
    row_bytes = (
        np.ascontiguousarray(matrix[used_rows]).view(f"V{8 * matrix.shape[1]}").ravel()
    )
    inverse = np.zeros(len(matrix), dtype=np.int64)
    _, first_idx, inverse[used_rows] = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[used_rows[first_idx]], inverse


def _approx_sq_distance_chunks(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield chunks of squared distances computed by matrix product, with per-row error bounds."""
    origin = b.mean(axis=0)
    b = b - origin
    b_sq_norms = np.einsum("ij,ij->i", b, b)
    b_augmented = np.vstack([-2 * b.T, b_sq_norms, np.ones(len(b))])
    relative_error = rounding_error_bound(b.shape[1])
    for chunk in row_chunks(len(a), len(b)):
        rows = a[chunk] - origin
        a_sq_norms = np.einsum("ij,ij->i", rows, rows)
        sq_dist = np.column_stack([rows, np.ones(len(rows)), a_sq_norms]) @ b_augmented
        yield chunk, sq_dist, relative_error * (
            a_sq_norms + b_sq_norms.max()
        ) + np.finfo(float).tiny
