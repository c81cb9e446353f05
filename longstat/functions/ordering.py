"""Consecutive positions over a whole sorted output, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the sort key is split into a coarse *bucket* prefix and the rest:

* rows are numbered within their bucket by a window partitioned by bucket,
* bucket sizes are counted (one small aggregate, one row per bucket),
* each bucket's offset is the running total of the buckets before it,
  computed over that small table and broadcast back.

Positions are exact and deterministic.  The broadcast holds one row per
distinct bucket value; callers choose a bucket whose cardinality is bounded
(a code dimension), while the rows inside buckets spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked


def _sort_col(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_position(df: DataFrame, order: Sequence, bucket: Sequence[str],
                  name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole frame.

    ``order`` is a list of column names (ascending, NULLs first) or sort
    columns; ``bucket`` must be the leading column names of ``order``.
    """
    order_cols = [_sort_col(c) for c in order]
    bucket_sort = order_cols[: len(bucket)]
    rest_sort = order_cols[len(bucket):] or [F.lit(1)]
    keyed = df.withColumn("__bkey", F.struct(*[F.col(b) for b in bucket]))
    within = keyed.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__bkey").orderBy(*rest_sort)))
    counts = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy(*bucket_sort)
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(F.struct(*[F.col(b) for b in bucket]).alias("__bkey2"), "__off")
    joined = within.join(broadcast_checked(offsets),
                         within["__bkey"].eqNullSafe(offsets["__bkey2"]), "inner")
    return (joined.withColumn(name, (F.col("__off") + F.col("__rn")).cast("bigint"))
                  .drop("__bkey", "__bkey2", "__rn", "__off"))
