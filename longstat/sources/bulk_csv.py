"""Very large API files in storage, split over many tasks although their fields may hold line breaks.

Whether a line starts inside a quoted field depends on all quotes before it.  So
each block of a file counts its quotes on its own, a running parity over the blocks
tells how each begins, and the blocks then split into records side by side.  Only
the lines of records that span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.session import staged
from longstat.sources import landed_csv as lc
from longstat.sources.published import publish


def load_bulk_files(spark: SparkSession, folder: str, table: str = "bronze_bulk") -> DataFrame:
    """Load the API files of ``folder`` into ``table``, replacing it whole, and report each file.

    The report has path, ``reason`` (why a file was left out, else NULL) and ``n_rows``.
    Files follow the rules of ``landed_csv``, but a quote inside an unquoted field also
    makes a file unreadable.  Rows carry the file's path and modification time.
    Files without any byte are not reported.
    """
    files, records = split_files(spark, folder)
    readable = broadcast_checked(files.where("status IS NULL").select("file_id", F.size("header").alias("width")))
    records = records.where("NOT is_header").join(readable, "file_id")
    files = staged(lc.final_status(files, lc.width_failures(records)), "bulk_files")
    publish(lc.api_rows(files, records.select("file_id", lc.split_fields(F.col("record")).alias("fields"))), table)
    rows = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    n_rows = F.when(F.col("status").isNull(), F.coalesce("n", F.lit(0))).otherwise(0)
    return files.join(rows, "file_id", "left").select("path", F.col("status").alias("reason"), n_rows.alias("n_rows"))


def split_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The files (file_id, path, landed_at, header, status) and their records as text (file_id, is_header, record)."""
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.monotonically_increasing_id().alias("n"),
        F.col("value").alias("line"), (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    blocks = staged(lines.groupBy("file_id", "block").agg(F.sum("quotes").alias("quotes"), F.max("landed_at").alias("landed_at")),
                    "bulk_blocks")
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_id", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("earlier"))
    files = blocks.groupBy("file_id").agg(F.max("landed_at").alias("landed_at"), (F.sum("quotes") % 2 == 1).alias("unclosed"))

    # within its block, each line: does it start and end outside quotes, and which record is it part of (0: one begun earlier)
    so_far = Window.partitionBy("file_id", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    closed = broadcast_checked(files.where("NOT unclosed").select("file_id"))  # an open quote would take in the rest of its file
    split = (lines.drop("landed_at").join(closed, "file_id").join(broadcast_checked(starts), ["file_id", "block"])
             .withColumn("after", F.col("earlier") + F.sum("quotes").over(so_far))
             .withColumn("outside", (F.col("after") - F.col("quotes")) % 2 == 0)
             .withColumn("record", F.count_if("outside").over(so_far)))
    split = staged(split.select("file_id", "block", "n", "line", "record",
                                (F.col("outside") & (F.col("after") % 2 == 0)).alias("whole")), "bulk_lines")

    last = split.groupBy("file_id", "block").agg(F.max("record").alias("last"))
    begun = F.last(F.when(F.col("last") > 0, F.struct("block", F.col("last").alias("record"))), ignorenulls=True)
    begun = last.select("file_id", "block", begun.over(before).alias("begun"))
    place = F.when(F.col("record") > 0, F.struct("block", "record")).otherwise(F.col("begun"))
    pieces = F.sort_array(F.collect_list(F.struct("block", "n", "line")))
    joined = (split.where("NOT whole").join(broadcast_checked(begun), ["file_id", "block"])
              .groupBy("file_id", place.alias("place")).agg(F.array_join(pieces["line"], "\n").alias("text")))
    texts = split.where("whole").select("file_id", F.struct("block", "record").alias("place"), F.col("line").alias("text")).union(joined)
    is_header = (F.col("place.block") == 0) & (F.col("place.record") == 1)
    text = F.regexp_replace("text", "\r\\z", "")
    records = staged(texts.select("file_id", is_header.alias("is_header"),
                                  F.when(is_header, F.regexp_replace(text, "^\ufeff", "")).otherwise(text).alias("record")), "bulk_records")

    broken = records.where(F.col("record").contains('"') & ~F.col("record").rlike(rf"\A{lc.RECORD_PATTERN}\z"))
    broken = broken.select("file_id", F.lit(True).alias("broken")).distinct()
    headers = records.where("is_header").select("file_id", lc.split_fields(F.col("record")).alias("header"))
    status = F.when(F.col("unclosed") | F.col("broken").isNotNull(), "malformed quoting")
    files = files.join(headers, "file_id", "left").join(broken, "file_id", "left")
    return staged(files.select("file_id", F.col("file_id").alias("path"), "landed_at", "header", status.alias("status")), "bulk_files"), records
