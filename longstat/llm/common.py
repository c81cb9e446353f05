"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstat.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame under the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and values such as generated ids stay as they were written.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))
