"""Embedding validation and int8 quantization with guaranteed error bounds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Block size limits. A vector is shuffled once per block it is compared with, so blocks are as large as memory allows.
BLOCK_VECTORS = 1 << 16
BLOCK_COMPONENTS = 1 << 22
# Blocks are never split below this size just to increase parallelism.
_MIN_BLOCK_VECTORS = 4096

# Batch sizes: pairs when computing a tile's bounds, and components when recomputing exact products.
_PAIRS_PER_STRIP = 1 << 21
_COMPONENTS_PER_BATCH = 1 << 20

_MAX_QUANTIZED_VALUE = 127
# Up to this dimension, dot products of codes stay below 2 ** 24 and are therefore exact in float32.
_MAX_SINGLE_PRECISION_LENGTH = (1 << 24) // _MAX_QUANTIZED_VALUE**2
# Added to every error bound, relative to the norm. It far exceeds any float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Covers the error from two float32 roundings.
_FLOAT32_SAFETY_FACTOR = 1 + 1e-6


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def block_count(block_vectors: int, target_blocks: int) -> Column:
    """Aggregate ``embedding`` to a block count that meets size limits, raised up to ``target_blocks`` for parallelism."""
    n_vectors = F.count("*")
    n_components = F.sum(F.array_size("embedding"))
    parallel_blocks = F.least(n_vectors / _MIN_BLOCK_VECTORS, F.lit(target_blocks))
    return F.ceil(
        F.greatest(
            n_vectors / block_vectors,
            n_components / BLOCK_COMPONENTS,
            parallel_blocks,
            F.lit(1),
        )
    )


def chunk_tile_rows(n_rows: int, n_columns: int) -> list[slice]:
    """Split a tile's rows into slices, each with a bounded number of row-column pairs."""
    chunk_size = max(_PAIRS_PER_STRIP // n_columns, 1)
    return [
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    ]


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def exact_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot products of ``left[rows]`` and ``right[columns]``, summing components from first to last.

    Unlike in matrix multiplication, the summation order is independent of a pair's position, so equal vectors tie
    exactly.
    """
    products = np.empty(len(rows))
    batch_size = max(_COMPONENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(left[rows[batch]] * right[columns[batch]], axis=1)[
            :, -1
        ]
    return products


@dataclass(frozen=True)
class Quantised:
    """Vectors stored as int8 ``codes`` times ``scales``, with their original ``norms`` and error bounds in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantize ``vectors`` to 255 levels using a per-row scale. Every row must be nonzero."""
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            np.linalg.norm(matrix, axis=1) * scales
            for matrix in (scaled, scaled - codes)
        )
        return cls(codes, scales, norms, errors + _ROUNDING_TOLERANCE * norms)

    def __getitem__(self, rows: slice | np.ndarray) -> "Quantised":
        return Quantised(
            self.codes[rows], self.scales[rows], self.norms[rows], self.errors[rows]
        )

    def products(
        self, rows: slice, other: "Quantised"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the dot products between the selected ``rows`` and all of ``other``.

        For x = x' + e and y = y' + f, xy - x'y' = x'f + ey, whose magnitude is at most (|x| + |e|) |f| + |e| |y|.
        """
        estimates = self._code_products(rows, other) * np.outer(
            self.scales[rows], other.scales
        )
        error_coefficients = np.column_stack(
            [self.norms[rows] + self.errors[rows], self.errors[rows]]
        )
        margins = error_coefficients @ np.stack([other.errors, other.norms])
        return estimates - margins, estimates + margins

    def ceilings(self, rows: slice, other: "Quantised") -> np.ndarray:
        """Upper-bound each ``other`` vector's dot product over all ``rows``. Much cheaper than pairwise bounds."""
        max_scale, max_norm, max_error = (
            values[rows].max() for values in (self.scales, self.norms, self.errors)
        )
        tile = self._code_products(rows, other)
        tile *= (self.scales[rows, None] / max_scale).astype(tile.dtype)
        estimates = (
            other.scales
            * (max_scale * _FLOAT32_SAFETY_FACTOR)
            * tile.max(axis=0, initial=0)
        )
        return (
            estimates + (max_norm + max_error) * other.errors + max_error * other.norms
        )

    def _code_products(self, rows: slice, other: "Quantised") -> np.ndarray:
        # NumPy only accelerates matrix multiplication for floats; the results match integer arithmetic exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] <= _MAX_SINGLE_PRECISION_LENGTH
            else np.float64
        )
        return self.codes[rows].astype(dtype) @ other.codes.astype(dtype).T
