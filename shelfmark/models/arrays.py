"""Conversions between Arrow list arrays and NumPy, plus batched affine transforms and segment sums."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TILE_ROWS = 16

# Number of rows to gather and sum at a time, sized to fit the CPU cache.
_SUM_BATCH_ROWS = 768


def sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy())


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the flattened values, and the length of each list."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets[1:] - offsets[:-1]


def to_lists(values: np.ndarray | pa.Array, list_sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(list_sizes)]).astype(np.int32), values
    )


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_rows(values: np.ndarray) -> np.ndarray:
    """Reshape a vector to a single-column matrix. Matrices are returned unchanged."""
    return values[:, None] if values.ndim == 1 else values


def slices(length: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``step`` elements that cover ``range(length)``."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def affine(vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute ``vectors @ weights.T + bias``. Equal vectors give identical results regardless of batch or position."""
    # BLAS summation order depends on the matrix shape, so always multiply fixed-shape tiles.
    n_rows, width = vectors.shape
    padded = np.zeros((n_rows + -n_rows % TILE_ROWS, width), weights.dtype)
    padded[:n_rows] = vectors
    results = padded.reshape(-1, TILE_ROWS, width) @ weights.T
    results += bias
    return results.reshape(-1, len(bias))[:n_rows]


def sum_rows(
    table: np.ndarray, rows: np.ndarray, segment_sizes: np.ndarray
) -> np.ndarray:
    """Sum ``table[rows]`` over each consecutive segment, adding the rows in order.

    Segments of similar size are zero-padded and summed together, so a mini-batch takes only one or two passes.
    """
    order = segment_sizes.argsort()[::-1]
    starts = (segment_sizes.cumsum() - segment_sizes)[order]
    lengths = segment_sizes[order]
    # NumPy uses pairwise summation for a single segment of scalars, which would make rounding depend on the batch.
    sum_fn = (
        (lambda values: values.cumsum(axis=0)[-1])
        if table.shape[1] == 1
        else np.add.reduce
    )
    sums = np.zeros((len(order), table.shape[1]), table.dtype)
    n_processed = 0
    while n_processed < len(order) and (max_length := int(lengths[n_processed])):
        batch = slice(n_processed, n_processed + 1 + _SUM_BATCH_ROWS // max_length)
        positions = np.arange(max_length)[:, None]
        gathered = table.take(rows.take(starts[batch] + positions, mode="clip"), axis=0)
        gathered[positions >= lengths[batch]] = 0
        sums[order[batch]], n_processed = (
            sum_fn(gathered) if max_length > 1 else gathered[0]
        ), batch.stop
    return sums
