"""Optimisers and array utilities shared by the NumPy neural networks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np

Weights = dict[str, np.ndarray]
# Sparse gradients per table: (row indices, one gradient per index). Indices may repeat, and several index arrays
# may share the same gradients.
RowGradients = dict[str, tuple[np.ndarray, np.ndarray]]

_CACHE_LINE_BYTES = 64
# A block of this many rows stays in the CPU cache while it is updated column by column.
_BLOCK_ROWS = 4096


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], lr: float) -> None:
        """Apply one gradient update with learning rate ``lr``."""
        self._steps += 1
        step_size = lr * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            )


class RowAdagrad:
    """Row-wise AdaGrad (Duchi et al., 2011): one step size per row, for tables with sparse updates."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._squares = {
            name: np.ones(len(table), table.dtype) for name, table in weights.items()
        }

    def step(self, gradients: RowGradients, lr: float) -> None:
        """Apply one sparse gradient update in place with learning rate ``lr``."""
        for name, (rows, gradient) in gradients.items():
            index_arrays = np.atleast_2d(rows)
            sq_sums = self._squares[name]
            sq_norms = np.einsum("ij,ij->i", gradient, gradient)
            for indices in index_arrays:
                np.add.at(
                    _as_native_dtype(sq_sums), indices, _as_native_dtype(sq_norms)
                )
            for indices in index_arrays:
                scatter_add_rows(
                    self._weights[name],
                    indices,
                    scale_rows(gradient, -lr / np.sqrt(sq_sums.take(indices))),
                )


def aligned_copy(weights: Weights) -> Weights:
    """Copy the weights into cache-line-aligned arrays, so a row lookup fetches as few cache lines as possible."""
    copies = {}
    for name, values in weights.items():
        buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
        copies[name] = np.ndarray(
            values.shape,
            values.dtype.type,
            buffer,
            -buffer.ctypes.data % _CACHE_LINE_BYTES,
        )
        copies[name][...] = values
    return copies


@contextmanager
def small_buffers() -> Iterator[None]:
    """Shrink NumPy's ufunc buffer so that broadcasting over rows of a few thousand elements does not copy them."""
    with np.errstate():
        np.setbufsize(2048)
        yield


def scale_rows(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. Faster than broadcasting on short rows."""
    return np.einsum("ij,i->ij", values, factors)


def sum_rows(index_arrays: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each index array, sum ``values`` by row index in double precision. Returns shape ``[array, size, column]``."""
    columns = np.ascontiguousarray(_as_complex_view(values).T)
    columns = columns.astype(np.result_type(columns.dtype, np.float64))
    result = np.empty((len(index_arrays), size, values.shape[1]), values.dtype)
    for table, indices in zip(result, index_arrays, strict=True):
        sums = np.zeros((len(columns), size), columns.dtype)
        for totals, column in zip(sums, columns, strict=True):
            np.add.at(totals, indices, column)
        _as_complex_view(table)[...] = sums.T
    return result


def scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` in place to the rows of a contiguous float table at ``indices``. Indices may repeat."""
    target_columns = _as_complex_view(table).T
    value_columns = _as_complex_view(np.ascontiguousarray(values)).T
    for start in range(0, len(indices), _BLOCK_ROWS):
        block_indices = indices[start : start + _BLOCK_ROWS]
        for target, column in zip(
            target_columns, value_columns[:, start : start + _BLOCK_ROWS], strict=True
        ):
            np.add.at(target, block_indices, column)


def _as_complex_view(table: np.ndarray) -> np.ndarray:
    """View column pairs as complex numbers if the column count is even, so one addition updates two columns."""
    return _as_native_dtype(
        table
        if table.shape[1] % 2
        else table.view(np.result_type(table.dtype, np.complex64))
    )


def _as_native_dtype(values: np.ndarray) -> np.ndarray:
    # Unpickled arrays carry a copy of their dtype, but the ``np.add.at`` fast path requires the canonical instance.
    return values.view(values.dtype.type)


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample initial float32 weights from a zero-mean normal distribution with standard deviation ``scale``."""
    return rng.standard_normal(shape, np.float32) * np.float32(scale)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sum_by_index(indices: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """Sum columns that share an index, as in the gradient of an embedding lookup. Returns shape ``[row, size]``."""
    return np.array([np.bincount(indices, row, size) for row in columns], columns.dtype)
