"""Bronze observations laid out by natural key, so that questions about a key's history need no shuffle.

A table is dealt out by key once, when it is published.  From then on whatever
groups by the key reads each bucket where it lies: ``latest_observations``,
``revision_history`` and ``repeated_key_report`` take the published tables as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.operators.audits import OBS_COLUMNS, with_waste
from longstat.sources.published import publish
from longstat.sources.tables import DETAIL_KEY

ROWS_PER_BUCKET = 1 << 22  # one task reads one bucket


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """The least power of two that keeps buckets within their size; tables of unlike size then still join by bucket."""
    return 1 << max(0, -(-rows // rows_per_bucket) - 1).bit_length()


def publish_by_key(observations: DataFrame, name: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Publish the distinct observations, with the number of ``copies`` of each, as a table bucketed by natural key.

    Copies collapse where they are read, so a key's bucket holds one row for each
    time that a load changed or repeated it.  NULL key parts are kept.
    """
    buckets = bucket_count(observations.count(), rows_per_bucket)
    distinct = with_waste(observations).groupBy(*OBS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return publish(distinct, name, DETAIL_KEY, buckets)


def history_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table published by key: rows, distinct rows, keys, keys loaded at several times, and current and superseded rows.

    A row is current if it belongs to the latest load of its key.
    """
    frames = []
    for name, stored in tables.items():
        loads = stored.groupBy(*DETAIL_KEY, "_loaded_at").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct"))
        keys = loads.groupBy(*DETAIL_KEY).agg(F.sum("rows").alias("rows"), F.sum("distinct").alias("distinct"),
                                              F.count(F.lit(1)).alias("loads"), F.max_by("rows", "_loaded_at").alias("current"))
        total = lambda column: F.coalesce(F.sum(column), F.lit(0))
        frames.append(keys.agg(
            total("rows").alias("n_rows"), total("distinct").alias("n_distinct_rows"), F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("loads") > 1).alias("n_revised_keys"), total("current").alias("n_current_rows"),
            total(F.col("rows") - F.col("current")).alias("n_superseded_rows")).select(F.lit(name).alias("table_name"), "*"))
    report = frames[0]
    for frame in frames[1:]:
        report = report.unionByName(frame)
    return report
