"""Observation CSV files read straight from storage, and Silver views for SQL.

For files landed in a folder (rather than held in a table), Spark's CSV
reader does the parsing: quoted fields with doubled quotes and line breaks
(``multiLine`` with ``escape='"'``), every column as text.  API files are read
by header name with ``enforceSchema`` off, so a file whose header differs
from the first file's fails instead of silently shifting columns; group such
files by header first (``header_drift`` on their text).  Labelled exports
are read by position under the fixed schema.  ``multiLine`` files cannot be
split inside a file; pass ``multi_line=False`` for files known to have no
line breaks in fields, which lets Spark split big files across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from longstat.sources.landed_csv import LABELLED_COLUMNS, LABELLED_NARROW

BASE_OPTIONS = {"quote": '"', "escape": '"', "mode": "FAILFAST", "encoding": "UTF-8"}


def with_lineage(df: DataFrame, loaded_at, source_col: str = "_metadata.file_path") -> DataFrame:
    """Add ``_source_uri`` (the file each row came from) and one ``_loaded_at`` for the load.

    If the columns already exist, only rows whose ``_source_uri`` is NULL are filled.
    """
    ts = F.lit(loaded_at).cast("timestamp")
    if "_source_uri" in df.columns:
        missing = F.col("_source_uri").isNull()
        return (df.withColumn("_loaded_at", F.when(missing, ts).otherwise(F.col("_loaded_at")))
                  .withColumn("_source_uri", F.when(missing, F.col(source_col)).otherwise(F.col("_source_uri"))))
    return df.withColumn("_source_uri", F.col(source_col)).withColumn("_loaded_at", ts)


def read_sdmx_csv(spark: SparkSession, paths: Sequence[str] | str, loaded_at,
                  multi_line: bool = True) -> DataFrame:
    """Codes-only API files: names from the header, all text, with lineage."""
    df = (spark.read.options(**BASE_OPTIONS)
          .option("header", "true").option("inferSchema", "false").option("enforceSchema", "false")
          .option("multiLine", str(multi_line).lower())
          .csv(paths))
    if "LAST UPDATE" in df.columns:
        df = df.withColumnRenamed("LAST UPDATE", "LAST_UPDATE")
    return with_lineage(df.select("*", "_metadata.file_path"), loaded_at, "file_path").drop("file_path")


def read_labelled_export(spark: SparkSession, paths: Sequence[str] | str, loaded_at, wide: bool = True,
                         multi_line: bool = True) -> DataFrame:
    """Labelled exports under the fixed positional schema (21 columns, or 19 without waste)."""
    names = LABELLED_COLUMNS if wide else LABELLED_NARROW
    schema = StructType([StructField(n, StringType()) for n in names])
    df = (spark.read.options(**BASE_OPTIONS).schema(schema)
          .option("header", "true").option("enforceSchema", "true")
          .option("multiLine", str(multi_line).lower())
          .csv(paths))
    if not wide:
        df = (df.withColumn("waste", F.lit(None).cast("string"))
                .withColumn("waste_label", F.lit(None).cast("string")).select(*LABELLED_COLUMNS))
    return with_lineage(df.select("*", "_metadata.file_path"), loaded_at, "file_path").drop("file_path")


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose frames (e.g. Silver) to ``spark.sql`` as replaceable temporary views."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
