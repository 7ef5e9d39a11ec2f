"""Valid vectors, and random hyperplane hashes of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(vector: Column) -> Column:
    """Whether a vector is not null, has a non-zero component and only finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a double-precision matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by way of their largest component so that no square overflows."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def hash_strings(rows: np.ndarray, seed: int, bits: int = 64) -> np.ndarray:
    """Signs of ``bits`` random projections of each row, the first as the highest bit of an unsigned number."""
    planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], bits))
    return (rows @ planes > 0) @ (np.uint64(1) << np.arange(bits - 1, -1, -1, dtype=np.uint64))
