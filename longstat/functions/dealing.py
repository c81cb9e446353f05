"""Dealing rows out by key, so that a task's memory does not grow with the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Rows of a group-by or a window that one task gets, on average.
ROWS_PER_TASK = 500_000


def dealt_by_key(rows: DataFrame, key: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """The rows dealt out by key, to as many tasks as their number needs.

    Whatever then groups or windows by the key, or by more columns, needs no
    further shuffle.  This suits keys that are nearly unique: summing them up where
    they are read would hold most keys of a task's input and save no shuffle.  Rows
    stored in buckets that serve the ``groups`` (the key, if none are given) stay where they are.
    """
    grouped = rows.groupBy(*(groups or key)).count()
    if "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString():
        return rows
    needed = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(max(needed, rows.sparkSession.sparkContext.defaultParallelism), *key)
