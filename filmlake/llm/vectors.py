"""Quantize embeddings to integer vectors so that scores and distances are exact."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import ensure_unique_ids

_SCORES_PER_BATCH = 1 << 20
ArrowLists = pa.ListArray | pa.ChunkedArray


def quantize(
    embeddings_df: DataFrame, scale: int = 1024, keep: Sequence[str] = ()
) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)``.

    Returns ``vec_id, vector`` and the ``keep`` columns, deduplicated by ``vec_id``. Rows are
    dropped if ``vec_id`` or the embedding is null, or if any component is null or non-finite.
    """
    valid_df = embeddings_df.filter(
        F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    deduped_df = ensure_unique_ids(valid_df, "vec_id", "embedding", *keep)
    return deduped_df.select("vec_id", vector.alias("vector"), *keep)


def l2_norm(vector_col: str = "vector") -> Column:
    """Return the Euclidean norm of a vector column."""
    return F.sqrt(
        F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def to_padded_matrix(
    lists: ArrowLists, width: int | None = None, fill: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, padded to ``width`` (default: the longest list)."""
    lengths = pc.list_value_length(lists).to_numpy()
    width = lengths.max(initial=0) if width is None else width
    matrix = np.full((len(lists), width), fill, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def iter_inner_products(
    left: ArrowLists, right: ArrowLists
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``left`` with their exact inner products against all ``right`` vectors."""
    a = to_padded_matrix(left)
    b = to_padded_matrix(right)
    a, b = a[:, : b.shape[1]], b[:, : a.shape[1]]
    if not len(a) or not len(b):
        return
    # Matrix multiplication is much faster in float64, and is exact below 2**53.
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52:
        a, b = a.astype(float), b.astype(float)
    batch_size = max(1, _SCORES_PER_BATCH // len(b))
    for start in range(0, len(a), batch_size):
        batch_slice = slice(start, start + batch_size)
        yield batch_slice, (a[batch_slice] @ b.T).astype(np.int64, copy=False)
