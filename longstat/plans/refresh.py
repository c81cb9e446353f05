"""Refresh jobs: the whole run, and incremental Gold maintenance.

``refresh_run`` runs ingest, codelists, Gold and the extract in dependency
order; every output replaces its target whole.  A stopped run is run again and
resumes where it stopped; a rerun changes nothing.

``refresh_gold`` and ``fold_into_gold`` keep a stored Gold table.  Beside it
lie its groups: maxima and flags per country and year, before anything is judged.
Both tables are partitioned by dataflow, and only the partitions of dataflows that
changed are replaced (dynamic partition overwrite), so other dataflows' files stay
byte-identical.  Years are only compared within a dataflow, so this equals a
full rebuild.

* ``fold_into_gold`` takes newly arrived rows and merges them into the groups;
  no earlier observation is read again.
* ``refresh_gold`` takes the whole Bronze table, where rows may also have gone.
  A fingerprint of each dataflow's rows (their number and a sum of 64-bit
  hashes) tells which to rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from longstat.functions.dealing import dealt_by_key
from longstat.functions.joins import broadcast_checked
from longstat.operators import codelists as cl
from longstat.operators.gold import (
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    GROUP_SCHEMA,
    gold_country_year,
    judge_groups,
    merge_groups,
    pivot_indicators,
)
from longstat.session import staged, write_counted
from longstat.sources import ingest
from longstat.sources.extract import write_extract
from longstat.sources.published import content_fingerprint

log = logging.getLogger(__name__)


def refresh_run(spark: SparkSession, landed: DataFrame, structure_docs: DataFrame,
                obs_totals: DataFrame, countries: DataFrame, notes: DataFrame, out_dir: str) -> DataFrame:
    """Run every refresh step into ``out_dir`` and report rows per produced table.

    Guards run before any write: an empty codelist build stops the run
    before Bronze is touched.  Rejected landed files are quarantined and the
    run goes on.

    A ledger in ``out_dir`` tells which steps finished, and on which inputs.  A
    stopped run resumes at the step where it stopped, and a step whose inputs
    are unchanged is not repeated.  Landed files are known by all their columns but
    the body, since a changed file lands anew.
    """
    gold_path = f"{out_dir}/gold"

    def codelists() -> tuple[int, int]:
        built = cl.build_codelists(structure_docs, f"{out_dir}/codelists")
        return tuple(built.agg(F.count(F.lit(1)), F.count_distinct("codelist_id")).first())

    def bronze_api() -> tuple[int, None]:
        files = landed.filter(F.col("file_format") == "sdmx_csv")
        return ingest.ingest_api_files(files, f"{out_dir}/bronze_api", f"{out_dir}/quarantine_api",
                                       f"{out_dir}/header_drift", staging=f"{out_dir}/staging_api").n_rows, None

    def bronze_export() -> tuple[int, None]:
        files = landed.filter(F.col("file_format") == "labelled_csv")
        return ingest.ingest_labelled_exports(files, f"{out_dir}/bronze_export", f"{out_dir}/quarantine_export",
                                              staging=f"{out_dir}/staging_export").n_rows, None

    def gold() -> tuple[int, None]:
        return write_counted(gold_country_year(obs_totals, countries, notes), gold_path), None

    def extract() -> tuple[int, None]:
        written = Observation()
        write_extract(spark.read.parquet(gold_path), f"{out_dir}/extract", written)
        return written.get["lines"] - 1, None  # without the header

    of_files = content_fingerprint(landed.drop("body"))
    of_gold = "/".join(map(content_fingerprint, (obs_totals, countries, notes)))
    steps = [(codelists, content_fingerprint(structure_docs)), (bronze_api, of_files), (bronze_export, of_files),
             (gold, of_gold), (extract, of_gold)]
    report = [(step.__name__, *_finished(spark, out_dir, step, inputs)) for step, inputs in steps]
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_lists bigint")


def _finished(spark: SparkSession, out_dir: str, step: Callable[[], tuple[int, int | None]], inputs: str) -> tuple[int, int | None]:
    """The counts of a step, which is run unless the ledger says that it finished on the same inputs."""
    entry = f"{out_dir}/ledger/{step.__name__}"

    def note(inputs: str | None, counts: tuple[int | None, int | None]) -> None:
        row = spark.createDataFrame([(inputs, *counts)], "inputs string, n_rows bigint, n_lists bigint")
        row.coalesce(1).write.mode("overwrite").parquet(entry)

    if _path_exists(spark, f"{entry}/_SUCCESS") and _path_exists(spark, f"{out_dir}/{step.__name__}"):
        known = spark.read.parquet(entry).first()
        if known["inputs"] == inputs:
            log.info("%s is up to date", step.__name__)
            return known["n_rows"], known["n_lists"]
    note(None, (None, None))  # from here on its output belongs to no known inputs
    counts = step()
    note(inputs, counts)
    return counts


def dataflow_fingerprints(bronze: DataFrame) -> DataFrame:
    """Per dataflow: row count and the sum of a 64-bit hash of each whole row.

    Both are partial aggregates, so a dataflow holding most rows is still
    summed in parallel before the shuffle.
    """
    columns = [F.col(c) for c in sorted(bronze.columns)]
    row_hash = F.xxhash64(*columns, *(c.isNull() for c in columns))  # a hash skips NULLs, so their places count too
    return bronze.groupBy(F.col("DATAFLOW").alias("dataflow")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(row_hash.cast("decimal(38,0)")).cast("string").alias("hash_sum"))


def changed_dataflows(current: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Dataflows whose fingerprint differs from the stored one (or has none)."""
    if stored is None:
        return current.select("dataflow")
    j = current.join(stored.select("dataflow", F.col("n_rows").alias("__n"),
                                   F.col("hash_sum").alias("__h")), "dataflow", "left")
    return j.filter(F.col("__n").isNull() | (F.col("__n") != F.col("n_rows"))
                    | (F.col("__h") != F.col("hash_sum"))).select("dataflow")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_gold(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored partitioned Gold table, in Gold column order.

    Partitions of dataflows that have left Bronze stay on disk but are not read.
    """
    gold = spark.read.schema(GOLD_SCHEMA).parquet(f"{state_dir}/gold")
    if _path_exists(spark, f"{state_dir}/fingerprints"):
        current = spark.read.parquet(f"{state_dir}/fingerprints").select("dataflow")
        gold = gold.join(current, "dataflow", "left_semi")
    return gold.select(*GOLD_COLUMNS)


def _by_dataflow(groups: DataFrame, name: str) -> DataFrame:
    """The groups, stored once and dealt out so that each dataflow's rows are in one task.

    Otherwise every task would write a file for every dataflow.  A dataflow has one
    group per country and year, so none is large.
    """
    return dealt_by_key(staged(groups, name), ["dataflow"])


def _replace(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the dataflows that the rows belong to."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataflow").parquet(path))


def _of_dataflows(table: DataFrame, dataflows: DataFrame) -> DataFrame:
    return table.join(broadcast_checked(dataflows.select("dataflow").distinct()), "dataflow", "left_semi")


def _read_groups(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(GROUP_SCHEMA).parquet(f"{state_dir}/groups")


def fold_into_gold(new_totals: DataFrame, countries: DataFrame, notes: DataFrame, state_dir: str) -> None:
    """Merge newly arrived Bronze totals rows into the stored groups and judge their dataflows again.

    Folding the same rows twice changes nothing, so a stopped run is run again.
    """
    spark = new_totals.sparkSession
    groups = pivot_indicators(new_totals)
    if _path_exists(spark, f"{state_dir}/groups"):
        arrived = new_totals.select(F.col("DATAFLOW").alias("dataflow"))
        groups = merge_groups(groups.unionByName(_of_dataflows(_read_groups(spark, state_dir), arrived)))
    merged = _by_dataflow(groups, "merged_groups")
    _replace(merged, f"{state_dir}/groups")
    _replace(judge_groups(merged, countries, notes), f"{state_dir}/gold")


def refresh_gold(bronze_totals: DataFrame, countries: DataFrame, notes: DataFrame,
                 state_dir: str) -> int:
    """Recompute Gold for dataflows whose Bronze rows changed; returns how many changed.

    If the countries or notes changed, all dataflows are judged again from their
    stored groups.  ``state_dir`` holds ``groups`` and ``gold``, the
    ``fingerprints`` they were built from and the ``changed`` list of the last
    refresh.  The changed dataflows are stored, then semi-joined to Bronze, so no
    list passes through the driver.
    """
    spark = bronze_totals.sparkSession
    fp_path = f"{state_dir}/fingerprints"
    lookups = "/".join(content_fingerprint(lookup) for lookup in (countries, notes))
    current = dataflow_fingerprints(bronze_totals).withColumn("lookups", F.lit(lookups))
    current.write.mode("overwrite").parquet(fp_path + "_next")
    current = spark.read.parquet(fp_path + "_next")
    stored = spark.read.parquet(fp_path) if _path_exists(spark, fp_path) else None
    changed_dataflows(current, stored).write.mode("overwrite").parquet(f"{state_dir}/changed")
    changed = spark.read.parquet(f"{state_dir}/changed")
    n_changed = changed.count()
    same_lookups = stored is None or stored.where(F.col("lookups") != lookups).isEmpty()
    if n_changed:
        bronze = _of_dataflows(bronze_totals.withColumnRenamed("DATAFLOW", "dataflow"), changed)
        groups = _by_dataflow(pivot_indicators(bronze), "changed_groups")
        _replace(groups, f"{state_dir}/groups")
    if not same_lookups:
        groups = _by_dataflow(_of_dataflows(_read_groups(spark, state_dir), current), "all_groups")
    if n_changed or not same_lookups:
        _replace(judge_groups(groups, countries, notes), f"{state_dir}/gold")
    log.info("refreshed Gold for %d dataflows%s", n_changed, "" if same_lookups else " and judged all by new lookups")
    if stored is not None:
        n_changed += stored.join(current, "dataflow", "left_anti").count()
    # the fingerprints are replaced last: a refresh stopped before this point recomputes again
    current.write.mode("overwrite").parquet(fp_path)
    return n_changed
