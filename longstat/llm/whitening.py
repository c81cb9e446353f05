"""Whitening of embeddings: decorrelated components of unit variance.

The covariance is summed up on the cluster, exactly and in whole numbers; its
size depends on the width of the vectors only.  The driver finds its leading
eigenvectors, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.llm.common import stored
from longstat.llm.feast import largest_eigenpairs
from longstat.llm.vectors import scaled, usable_vectors

COMPONENTS, SCALE, SHIFT = 8, 1024, 100_000
LONGEST = float(1 << 63)


def whitened_embeddings(vectors: DataFrame) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and embedding.  Rows whose vector is NULL or holds
    NULL or non-finite entries are dropped; shorter vectors get zeros up to the
    longest one.  Entries become whole numbers, x = floor(1024 * entry) + 100000.
    Components are the unit eigenvectors of the covariance of x over all ``n``
    vectors, numbered from 1 by falling eigenvalue; those without variance are
    left out, so equal vectors give no row.  ``deviation`` is the sum over
    dimensions of (n * x - sum of x)**2, NULL if it exceeds a long.
    ``explained`` is the component's share of the variance and
    ``identity_error`` the largest deviation of the whitened covariance, as
    measured, from the identity.
    """
    usable, width = usable_vectors(vectors.select("vec_id", "embedding"))
    n, sums = _sums(usable, width)
    covariance = _covariance(usable, width, n, sums) if n else np.zeros((width, width))
    values, directions = largest_eigenpairs(covariance, COMPONENTS)
    shared = vectors.sparkSession.sparkContext.broadcast((directions / np.sqrt(values), sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, sums = shared.value
        for batch in batches:
            x = scaled(batch.column(1), width, SCALE) + SHIFT
            whitened = (x - sums / n) @ directions
            offsets = np.arange(len(x) + 1, dtype=np.int32) * directions.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _deviations(x, n, sums), pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    projected = stored(usable.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    explained = F.array(*(F.lit(float(value / np.trace(covariance))) for value in values)).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(_identity_error(projected, len(values))).alias("identity_error"),
    )


def _sums(usable: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of x in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            total += np.append((scaled(batch.column(0), width, SCALE) + SHIFT).sum(0), len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], ["at", "total"])

    rows = usable.select("embedding").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(width + 1, np.int64)
    for row in rows:
        total[row["at"]] = row["total"]
    return int(total[-1]), total[:-1]


def _covariance(usable: DataFrame, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of x with divisor n.

    Vectors are centred by the mean rounded to whole numbers, so products and
    their sums are whole as well and do not depend on the order of the tasks.
    """
    centre = np.rint(sums / n).astype(np.int64)
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            centred = (scaled(batch.column(0), width, SCALE) + SHIFT - centre).astype(float)
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(products[upper])], ["at", "product"])

    products = np.zeros((width, width))
    summed = usable.select("embedding").mapInArrow(multiply, "at long, product double").groupBy("at").agg(F.sum("product").alias("product"))
    for row in summed.collect():
        products[upper[0][row["at"]], upper[1][row["at"]]] = row["product"]
    rest = (sums - n * centre) / n
    return (products + np.triu(products, 1).T) / n - np.outer(rest, rest)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    largest = np.square(n * x.astype(float) - sums).sum(1)
    return pa.array(np.square(n * x - sums).sum(1), mask=largest >= LONGEST)


def _identity_error(projected: DataFrame, components: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    cells = [(i, j) for i in range(components) for j in range(i, components)]
    if not cells:
        return 0.0
    of = lambda i: F.get("whitened", F.lit(i))
    found = projected.agg(*(F.covar_pop(of(i), of(j)).alias(f"{i}_{j}") for i, j in cells)).first()
    return max(abs(found[f"{i}_{j}"] - (i == j)) for i, j in cells)
