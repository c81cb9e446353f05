"""Compression of vectors to short codes.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry of a small codebook, which is refined over the whole table.  The
nearest entry is found by slicing: per dimension, entries are sorted and carry
bit masks of all entries up to them.  A radius that is sure to reach the nearest
entry selects a range of each dimension; the masks of the ranges, ANDed, leave
the few candidates to measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.llm.common import stored
from longstat.llm.vectors import scaled, usable_vectors

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
FURTHEST = 1 << 27  # from zero that a scaled entry may lie, so that squares and their sums fit a long


class SlicedCodebook:
    """At most 64 entries (rows of whole numbers), sliced for exact search of the nearest."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.order = entries.argsort(0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.masks = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, 0)])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry; the lower index at a tie."""
        index, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        candidates = self.candidates(points)
        for entry, values in enumerate(self.entries):
            rows = np.flatnonzero(candidates >> np.uint64(entry) & np.uint64(1))
            distance = np.square(points[rows] - values).sum(1)
            closer = distance < least[rows]
            index[rows[closer]], least[rows[closer]] = entry, distance[closer]
        return index, least

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """A bit mask for each point of the entries that may be its nearest.

        The distance to any entry is a radius that reaches the nearest one; taken
        is the entry that follows the point in the first dimension.
        """
        follows = np.searchsorted(self.sorted[:, 0], points[:, 0]).clip(max=len(self.entries) - 1)
        distance = np.square(points - self.entries[self.order[follows, 0]]).sum(1)
        radius = np.sqrt(distance.astype(float)).astype(np.int64) + 1
        found = np.full(len(points), ~np.uint64(0))
        for values, masks, at in zip(self.sorted.T, self.masks.T, points.T, strict=True):
            found &= masks[np.searchsorted(values, at + radius, "right")] ^ masks[np.searchsorted(values, at - radius, "left")]
        return found


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks for the parts of the ``embedding`` vectors: whole numbers by part, entry and position.

    Vectors are as ``encode_vectors`` takes them.  A codebook starts as that part
    of the vectors with the 16 smallest ids, and so has fewer entries where there
    are fewer vectors.  In each of 6 rounds every vector of the table goes to the
    nearest entries, which then move to their vectors' mean, rounded down.
    """
    usable, width = usable_vectors(vectors.select("vec_id", "embedding"), multiple=PARTS)
    usable = stored(usable, "vectors")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    codebooks = np.stack(_parts(first.column(0).combine_chunks(), width), 0)
    for _ in range(ROUNDS if len(first) else 0):
        codebooks = _moved(usable, width, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``embedding`` by ``code`` and ``error``; all other columns are passed through.

    Rows whose vector is NULL or holds NULL or non-finite entries are dropped;
    missing last entries count as zero.  Entries become whole numbers,
    floor(4096 * entry), beyond 2**27 that.  ``code`` has two hex digits for each
    part: the index of its nearest entry.  ``error`` is the squared distance to
    those entries, summed over the parts.  Columns named code or error are replaced.
    """
    kept = [name for name in vectors.columns if name.lower() not in ("embedding", "code", "error")]
    usable, width = usable_vectors(vectors.select(*kept, "embedding"), multiple=PARTS)
    shared = vectors.sparkSession.sparkContext.broadcast([SlicedCodebook(entries) for entries in codebooks])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch.column(len(kept)), width)
            index, error = zip(*(book.nearest(part) for book, part in zip(shared.value, parts, strict=True)), strict=True)
            codes = np.stack(index, 1).astype(np.uint8).tobytes().hex()
            codes = [codes[i : i + 2 * PARTS] for i in range(0, len(codes), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))), pa.array(codes, pa.string()), pa.array(sum(error))],
                [*kept, "code", "error"],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.select(*kept).schema), "code string, error long"])
    return usable.mapInArrow(encode, schema)


def _parts(column: pa.ListArray, width: int) -> list[np.ndarray]:
    """The vectors' equal consecutive parts, as whole numbers."""
    return np.split(scaled(column, width, SCALE).clip(-FURTHEST, FURTHEST), PARTS, 1)


def _moved(usable: DataFrame, width: int, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at its vectors' mean, rounded down; unused entries stay."""
    shared = usable.sparkSession.sparkContext.broadcast([SlicedCodebook(entries) for entries in codebooks])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)  # and the number of vectors
        for batch in batches:
            for book, part, of_part in zip(shared.value, _parts(batch.column(0), width), total, strict=True):
                np.add.at(of_part, book.nearest(part)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    rows = usable.select("embedding").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for row in rows:
        total.flat[row["at"]] = row["total"]
    counts = total[:, :, -1:]
    return np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks)
