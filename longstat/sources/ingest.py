"""Bronze ingest jobs for landed CSV files.

Each job parses every file once into a staged table (read by the three
outputs that need it), writes the Bronze rows of readable files, and writes
the quarantine list of rejected files with their reasons.  A rejected file
never stops the others, and every output replaces its target whole, so a
rerun gives the same tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.functions.values import YEAR_PATTERN
from longstat.session import small_batches, write_counted
from longstat.sources import landed_csv as lc

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    rows: DataFrame
    n_rows: int
    quarantine: DataFrame
    header_drift: DataFrame | None = None


def _write(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def spread(landed: DataFrame) -> DataFrame:
    """Deal the landed files out before they are parsed.

    Many bodies may be stored in one piece that only a single task can read,
    and that fills much of its memory.  Such tasks only pass the files on;
    others parse them, one file at a time.
    """
    return landed.repartition("file_id")


@dataclass
class ParsedFiles:
    files: DataFrame      # per file: status, header, number of records
    records: DataFrame    # per data record: file_id, pos, fields


def parse_landed(landed: DataFrame, staging: str) -> ParsedFiles:
    """Split every landed file into records once and store them, and the list of files beside them.

    Records are stored as rows and split into fields by whoever reads
    ``records``.  Those of rejected files are among them; joining the readable
    files leaves them out.
    """
    with small_batches(landed.sparkSession):  # since a row holds a whole file
        stored = _write(lc.split_bodies(spread(landed)), staging + "/records")
    files = _write(lc.parsed_files(stored), staging + "/files")
    fields = lc.split_fields(F.col("record")).alias("fields")
    return ParsedFiles(files, stored.filter(F.col("pos") > 0).select("file_id", "pos", fields))


def ingest_api_files(landed: DataFrame, bronze_target: str, quarantine_target: str,
                     drift_target: str | None = None, staging: str | None = None) -> IngestResult:
    """Codes-only files into Bronze (fields mapped by header name) with lineage."""
    parsed = parse_landed(landed, staging or bronze_target + "_parsed")
    n_rows = write_counted(lc.api_rows(parsed.files, parsed.records), bronze_target)
    quarantine = _write(lc.rejected(parsed.files), quarantine_target)
    drift = _write(lc.header_drift(parsed.files), drift_target) if drift_target else None
    n_bad = quarantine.count()
    if n_bad:
        log.warning("%d landed files rejected; see %s", n_bad, quarantine_target)
    return IngestResult(landed.sparkSession.read.parquet(bronze_target), n_rows, quarantine, drift)


def ingest_labelled_exports(landed: DataFrame, bronze_target: str, quarantine_target: str,
                            staging: str | None = None) -> IngestResult:
    """Labelled exports into Bronze under the fixed positional schema, with lineage."""
    parsed = parse_landed(landed, staging or bronze_target + "_parsed")
    files = lc.labelled_status(parsed.files)
    quarantine = _write(lc.rejected(files), quarantine_target)
    n_rows = write_counted(lc.labelled_rows(files, parsed.records), bronze_target)
    n_bad = quarantine.count()
    if n_bad:
        log.warning("%d labelled exports rejected; see %s", n_bad, quarantine_target)
    return IngestResult(landed.sparkSession.read.parquet(bronze_target), n_rows, quarantine)


def invalid_periods(api_rows: DataFrame) -> DataFrame:
    """Ingested records whose period is not one or more ASCII digits (NULL included)."""
    bad = api_rows.filter(~F.coalesce(F.col("TIME_PERIOD").rlike(YEAR_PATTERN), F.lit(False)))
    return bad.groupBy(F.col("_source_uri").alias("source_uri"), F.col("DATAFLOW").alias("dataflow"),
                       F.col("TIME_PERIOD").alias("time_period")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
