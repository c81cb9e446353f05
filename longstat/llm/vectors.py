"""Vectors in a form that numpy can work on by the batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 2.0**40  # to which larger entries are brought down, so that they stay whole numbers after scaling


def usable_vectors(vectors: DataFrame, column: str = "embedding", multiple: int = 1) -> tuple[DataFrame, int]:
    """The rows with a vector of finite entries, as arrays of doubles of one width, and the width.

    Drops rows whose vector is NULL or holds NULL, NaN or infinite entries.
    Shorter vectors get zeros up to the longest one's length, or up to the next
    ``multiple``.
    """
    finite = lambda entry: entry.isNotNull() & (F.abs(entry.cast("double")) < float("inf"))
    kept = vectors.where(F.col(column).isNotNull() & F.forall(column, finite)).withColumn(column, F.col(column).cast("array<double>"))
    longest = kept.agg(F.max(F.size(column))).first()[0] or 0
    width = max(multiple, -(-longest // multiple) * multiple)
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size(column))
    full = F.when(F.size(column) < width, F.concat(column, missing)).otherwise(F.col(column))
    return kept.withColumn(column, full), width


def scaled(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Whole numbers: each entry times ``scale``, rounded down; one row per vector."""
    entries = np.clip(column.flatten().to_numpy(), -MOST, MOST) * scale
    return np.floor(entries).astype(np.int64).reshape(-1, width)
