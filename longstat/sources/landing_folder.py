"""Bronze from a storage folder of landed API files, checked against the files that should be there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstat.session import new_run_dir, staged
from longstat.sources import ingest
from longstat.sources import landed_csv as lc
from longstat.sources.published import publish


class FilesNotLoadedError(RuntimeError):
    """Expected files are missing, empty or unreadable."""


def load_landing_folder(expected: DataFrame, folder: str, table: str = "bronze_api") -> DataFrame:
    """Load the expected files found in ``folder`` into ``table``, replacing it whole, and report each file.

    ``expected`` has file_id, path, dataflow, landed_at and ``file``, the file's
    name in the folder or below it.  ``outcome`` is 'missing', 'empty' (nothing
    but white space), 'unreadable' or 'loaded'; only the last adds ``n_rows`` rows.
    A header that drifted (``header_matches``) does not stop a load, since fields go
    by name.  Unreadable files are listed with path and reason in
    ``<table>_set_aside``.  Other files in the folder are ignored.
    """
    spark = expected.sparkSession
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    bodies = stored.select(_file_name("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    # Spark lists files of zero bytes but reads no row from them
    listed = spark.createDataFrame([(path,) for path in stored.inputFiles()], "path string").select(_file_name("path"))
    found = (expected.join(listed, "file").join(bodies, "file", "left")
             .withColumns({"body": F.coalesce("body", F.lit("")), "file_format": F.lit("sdmx_csv")}))
    parsed = ingest.parse_landed(found, new_run_dir(spark, "landing_folder"))
    publish(lc.api_rows(parsed.files, parsed.records), table)
    publish(lc.rejected(parsed.files.filter("status != 'empty body'")), f"{table}_set_aside")

    checked = lc.header_drift(parsed.files).select("file_id", "header_matches", "n_data_rows")
    status = parsed.files.select("file_id", F.lit(True).alias("found"), "status").join(checked, "file_id")
    outcome = (F.when(F.col("found").isNull(), "missing").when(F.col("status") == "empty body", "empty")
               .when(F.col("status").isNotNull(), "unreadable").otherwise("loaded"))
    loaded = F.col("outcome") == "loaded"
    report = expected.select("file_id", "path").join(status, "file_id", "left").withColumn("outcome", outcome)
    return staged(report.select("file_id", "path", "outcome", F.when(loaded, F.col("header_matches")).alias("header_matches"),
                                F.when(loaded, F.col("n_data_rows")).otherwise(0).cast("bigint").alias("n_rows")), "landing_report")


def _file_name(path: str) -> Column:
    return F.regexp_extract(path, "[^/]+$", 0).alias("file")


def require_loaded(report: DataFrame) -> None:
    """Raise unless all files were loaded, so that a job running it ends with a failing status."""
    failed = {row["outcome"]: row["count"] for row in report.where("outcome != 'loaded'").groupBy("outcome").count().collect()}
    if failed:
        raise FilesNotLoadedError(", ".join(f"{n} {outcome}" for outcome, n in sorted(failed.items())))
