"""NumPy kernels that run inside Spark tasks on batches and tiles of bounded size.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, replacing nulls with NaN."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_chunks(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty chunks of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def top_k_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest scores, unsorted."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def top_k_in_cells(
    queries: pa.Table, targets: pa.Table, k: int, scores_per_batch: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top ``k`` targets by dot product, searching only its probed ``cells``.

    Returns query indices, target indices and scores. Ties across cells resolve to the lower
    target index.
    """
    query_vectors = to_matrix(queries["vector"])
    target_vectors = to_matrix(targets["vector"])
    probes = pc.list_flatten(queries["cells"]).to_numpy()
    target_cells = targets["cell"].to_numpy()
    query_ids = np.arange(len(query_vectors)).repeat(
        pc.list_value_length(queries["cells"]).to_numpy()
    )
    best_scores = np.full((len(query_vectors), k), -np.inf)
    neighbours = np.full(best_scores.shape, -1)
    for cell in np.unique(target_cells):
        cell_targets = np.flatnonzero(target_cells == cell)
        cell_queries = query_ids[probes == cell]
        vectors = target_vectors[cell_targets].T
        batch_size = max(scores_per_batch // len(cell_targets), 1)
        for start in range(0, len(cell_queries), batch_size):
            rows = cell_queries[start : start + batch_size]
            scores = query_vectors[rows] @ vectors
            top_indices = top_k_per_row(scores, k)
            candidates = np.hstack([neighbours[rows], cell_targets[top_indices]])
            scores = np.hstack(
                [best_scores[rows], np.take_along_axis(scores, top_indices, axis=1)]
            )
            order = np.lexsort((candidates, -scores, candidates < 0))[:, :k]
            neighbours[rows] = np.take_along_axis(candidates, order, axis=1)
            best_scores[rows] = np.take_along_axis(scores, order, axis=1)
    found = neighbours >= 0
    return np.nonzero(found)[0], neighbours[found], best_scores[found]


def compute_paired_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise moments of two matrices over the columns where neither value is NaN.

    Each result row holds the count, both sums of squared deviations and the sum of cross products.
    """
    valid_mask = ~(np.isnan(left) | np.isnan(right))
    count = valid_mask.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        values = np.where(valid_mask, values, 0.0)
        values -= (values.sum(axis=1) / np.maximum(count, 1))[:, None]
        values *= valid_mask
        return values

    x, y = demean(left), demean(right)
    products = [np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y))]
    return np.column_stack([count, *products])


def solve_simplex_least_squares(errors: np.ndarray) -> np.ndarray:
    """Find non-negative weights that sum to 1 and minimise the L2 norm of ``errors @ weights``.

    Appending the sum constraint as an extra equation gives a non-negative least squares (NNLS)
    problem whose solution only needs rescaling. It is solved with the active-set method (Lawson
    and Hanson, 1974).
    """
    squared_norms = np.einsum("ij,ij->j", errors, errors)
    num_cols = len(squared_norms)
    best_col = np.argmin(squared_norms)
    weights = np.zeros(num_cols)
    if squared_norms[best_col] < 1e-16:
        weights[best_col] = 1.0
        return weights

    design_matrix = np.vstack(
        [errors / np.sqrt(squared_norms[best_col]), np.ones(num_cols)]
    )
    active = np.zeros(num_cols, dtype=bool)
    for _ in range(10 * num_cols):
        neg_gradient = np.where(
            active, -np.inf, 1.0 - (design_matrix @ weights) @ design_matrix
        )
        if neg_gradient.max() <= 1e-9:
            break
        active[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros(num_cols)
            active_cols = design_matrix[:, active]
            trial[active] = np.linalg.lstsq(
                active_cols.T @ active_cols, np.ones(active.sum())
            )[0]
            infeasible = np.flatnonzero(active & (trial < 0))
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (weights[infeasible] - trial[infeasible])
            weights = np.maximum(weights + step_sizes.min() * (trial - weights), 0.0)
            active[infeasible[step_sizes.argmin()]] = False
        weights = trial
    return weights / weights.sum()
