"""The dashboard extract: Gold as a sorted CSV file with a header.

The write sorts by (geo, year, dataflow, note) with a range shuffle, so part
files come out in order and each is written by its own task; the position
column is computed in parallel (``with_position``) rather than through one
task.  The read declares the Gold schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longstat.functions.ordering import with_position
from longstat.operators.gold import GOLD_COLUMNS, GOLD_SCHEMA

EXTRACT_ORDER = ["country_code_eurostat", "year", "dataflow", "anomaly_note"]

CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def extract_rows(gold: DataFrame) -> DataFrame:
    """Gold rows with the extract's ``position`` (byte order, NULLs first)."""
    ranked = with_position(gold, EXTRACT_ORDER, bucket=["country_code_eurostat", "year"])
    return ranked.select("position", *GOLD_COLUMNS)


def write_extract(gold: DataFrame, path: str, written: Observation | None = None) -> DataFrame:
    """Write the extract CSV (replacing the previous one) and return its rows with positions.

    ``written`` takes the number of ``lines``, the header included.
    """
    rows = extract_rows(gold)
    texts = rows.select("position", *(F.col(c).cast("string") for c in GOLD_COLUMNS))
    header = rows.sparkSession.range(1).select(F.lit(0).alias("position"), *(F.lit(c).alias(c) for c in GOLD_COLUMNS))
    lines = header.union(texts).orderBy("position").select(*GOLD_COLUMNS)
    if written is not None:
        lines = lines.observe(written, F.count(F.lit(1)).alias("lines"))
    lines.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return rows


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract under the Gold schema; a missing anomaly type reads as 'none'."""
    texts = spark.read.schema(", ".join(f"{c} string" for c in GOLD_COLUMNS)).options(**CSV_OPTIONS).csv(path)
    rows = texts.where(~F.col("year").eqNullSafe("year"))
    df = rows.select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(GOLD_SCHEMA)))
    return df.withColumn("anomaly_type", F.coalesce(F.col("anomaly_type"), F.lit("none")))
