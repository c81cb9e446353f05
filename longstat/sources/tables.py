"""Readers for the stored tables of a load.

A table folder holds one Parquet dataset per table (``<name>.parquet``).
Reading is lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Natural keys of the Bronze observation tables (exact text, NULL equal to NULL).
TOTALS_KEY = ["DATAFLOW", "freq", "wst_oper", "unit", "geo", "TIME_PERIOD"]
DETAIL_KEY = ["DATAFLOW", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD"]
EXPORT_KEY = ["STRUCTURE_ID", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))
