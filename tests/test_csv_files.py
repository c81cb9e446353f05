"""Reading landed files from storage gives the same rows as parsing the bodies."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from longstat.sources import ingest
from longstat.sources import landed_csv as lc
from longstat.sources.csv_files import read_labelled_export, read_sdmx_csv, register_views

from .conftest import data_dir

T = dt.datetime(2026, 6, 1)


def _files(folder, fmt):
    path = os.path.join(data_dir(folder), "landed_files.parquet")
    return duckdb.connect().execute(
        f"SELECT file_id, body FROM read_parquet('{path}') WHERE file_format = '{fmt}' ORDER BY file_id").fetchall()


def test_api_file_round_trip(spark, tmp_path):
    fid, body = next((f, b) for f, b in _files("sf0.01", "sdmx_csv") if "waste" in b.split("\n")[0])
    path = tmp_path / f"{fid}.csv"
    path.write_bytes(body.encode("utf-8"))
    got = read_sdmx_csv(spark, str(path), T).drop("_source_uri", "_loaded_at")
    landed = spark.createDataFrame([(fid, "p", "d", "sdmx_csv", T, len(body), body)],
                                   "file_id bigint, path string, dataflow string, file_format string, "
                                   "landed_at timestamp, size_bytes bigint, body string")
    parsed = ingest.parse_landed(landed, str(tmp_path / "staging"))
    want = lc.api_rows(parsed.files, parsed.records).select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    register_views({"bronze_detail": got})
    assert spark.sql("SELECT count(*) FROM bronze_detail").first()[0] == got.count()


def test_labelled_export_round_trip(spark, tmp_path):
    fid, body = _files("sf0.01", "labelled_csv")[0]
    path = tmp_path / f"{fid}.csv"
    path.write_bytes(body.encode("utf-8"))
    wide = len(body.split("\n")[0].split(",")) == 21
    got = read_labelled_export(spark, str(path), T, wide=wide)
    assert got.columns[-2:] == ["_source_uri", "_loaded_at"]
    assert got.count() == len([line for line in body.splitlines()[1:] if line])


def test_lineage_fills_only_missing_rows(spark):
    from pyspark.sql import functions as F

    from longstat.sources.csv_files import with_lineage

    earlier = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("a", "s3://old", earlier), ("b", None, None)],
                               "v string, _source_uri string, _loaded_at timestamp")
    out = {r["v"]: r for r in with_lineage(df.withColumn("src", F.lit("s3://new")), T, "src").collect()}
    assert (out["a"]["_source_uri"], out["a"]["_loaded_at"]) == ("s3://old", earlier)
    assert (out["b"]["_source_uri"], out["b"]["_loaded_at"]) == ("s3://new", T)
