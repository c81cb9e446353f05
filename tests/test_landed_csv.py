"""The CSV parse of landed bodies against Python's csv module, file by file."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from longstat.sources import ingest, landed_csv

from .conftest import data_dir

SCHEMA = ("file_id bigint, path string, dataflow string, file_format string, landed_at timestamp, "
          "size_bytes bigint, body string")

# Bodies made up for the test: odd quoting, line endings, widths and empties.
ODD_BODIES = {
    1: 'DATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS\r\n'
       'F:X(1.0),01/01/26 00:00:00,A,GEN,T,AA,2019,"1,5",,\r\n'
       'F:X(1.0),01/01/26 00:00:00,A,GEN,T,AA,2020,"say ""hi""\nagain",e,\r\n',
    2: '\ufeffDATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS\n'
       'F:X(1.0),01/01/26 00:00:00,A,GEN,T,AA,2019,12,,\n',
    3: 'DATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS\n'
       'F:X(1.0),01/01/26 00:00:00,A,GEN,T,AA,2019\n',
    4: '',
    5: '   \n',
    6: 'DATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS\n',
    7: 'DATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS\n'
       'F:X(1.0),01/01/26 00:00:00,A,GEN,T,AA,2019,"unclosed,,\n',
    8: 'DATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_FLAG,OBS_VALUE,CONF_STATUS,OBS_COMMENT\n'
       'F:X(1.0),01/01/26 00:00:00,A,GEN,T,AA,2019-Q1,p,7,,"two\r\nlines"',
    9: 'DATAFLOW,TIME_PERIOD\nF:X(1.0),2019\n\nF:X(1.0),2020\n',
    10: 'DATAFLOW,TIME_PERIOD\r\nF:\rX(1.0),2019\r\n"F:X\r(1.0)",2020\r\n',
    11: 'DATAFLOW\nF:X(1.0)\n\nF:Y(1.0)\n\n',
}


def python_records(body: str) -> list[list[str]]:
    """Records by the csv module, which would end one at a lone CR and gives a blank line no field."""
    text = re.sub("\r(?!\n)", "\x01", body.removeprefix("\ufeff"))
    records = csv.reader(io.StringIO(text, newline=""), strict=True)
    return [[field.replace("\x01", "\r") for field in record or [""]] for record in records]


def python_parse(body: str):
    """Reference parse: None for an empty or unreadable body, else (header, rows)."""
    if body is None or body.strip() == "":
        return None
    try:
        records = python_records(body)
    except csv.Error:
        return None
    header, rows = records[0], records[1:]
    if any(len(r) != len(header) for r in rows):
        return None
    return header, [[f if f != "" else None for f in r] for r in rows]


def spark_parse(spark, rows, tmp_path):
    landed = spark.createDataFrame(rows, SCHEMA)
    files, records = (parsed := ingest.parse_landed(landed, str(tmp_path / "parsed"))).files, parsed.records
    status = {r["file_id"]: r["status"] for r in files.collect()}
    headers = {r["file_id"]: list(r["header"]) for r in files.collect()}
    fields = {}
    for r in records.orderBy("file_id", "pos").collect():
        fields.setdefault(r["file_id"], []).append([f if f != "" else None for f in r["fields"]])
    return {fid: None if st is not None else (headers[fid], fields.get(fid, []))
            for fid, st in status.items()}


def _rows_of(folder: str):
    con = duckdb.connect()
    path = os.path.join(data_dir(folder), "landed_files.parquet")
    return con.execute(f"SELECT file_id, path, dataflow, file_format, landed_at::TIMESTAMP, size_bytes, body "
                       f"FROM read_parquet('{path}')").fetchall()


def test_odd_bodies_match_python_csv(spark, tmp_path):
    now = dt.datetime(2026, 1, 1)
    rows = [(k, f"p{k}", "F:X(1.0)", "sdmx_csv", now, len(b), b) for k, b in ODD_BODIES.items()]
    got = spark_parse(spark, rows, tmp_path)
    for k, body in ODD_BODIES.items():
        assert got[k] == python_parse(body), k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_files_match_python_csv(spark, folder, tmp_path):
    rows = _rows_of(folder)
    got = spark_parse(spark, rows, tmp_path)
    for r in rows:
        assert got[r[0]] == python_parse(r[6]), r[0]


def test_api_rows_map_by_header_name(spark, tmp_path):
    now = dt.datetime(2026, 1, 1)
    rows = [(k, f"p{k}", "F:X(1.0)", "sdmx_csv", now, len(b), b) for k, b in ODD_BODIES.items()]
    landed = spark.createDataFrame(rows, SCHEMA)
    result = ingest.ingest_api_files(landed, str(tmp_path / "bronze"), str(tmp_path / "quarantine"),
                                     str(tmp_path / "drift"))
    got = {(r["_source_uri"], r["TIME_PERIOD"]): r.asDict() for r in result.rows.collect()}
    assert got[("p1", "2019")]["OBS_VALUE"] == "1,5"
    assert got[("p1", "2020")]["OBS_VALUE"] == 'say "hi"\nagain'
    assert got[("p2", "2019")]["DATAFLOW"] == "F:X(1.0)"
    # swapped columns map by name; the extra OBS_COMMENT column is ignored
    assert got[("p8", "2019-Q1")]["OBS_FLAG"] == "p" and got[("p8", "2019-Q1")]["OBS_VALUE"] == "7"
    reasons = {r["path"]: r["reason"] for r in result.quarantine.collect()}
    assert set(reasons) == {"p3", "p4", "p5", "p7", "p9"}
    drift = {r["path"]: r for r in result.header_drift.collect()}
    assert drift["p4"]["is_empty"] and drift["p4"]["header"] == [] and len(drift["p4"]["missing_columns"]) == 10
    assert drift["p6"]["n_data_rows"] == 0 and drift["p6"]["header_matches"]
    assert drift["p9"]["n_data_rows"] == 3 and drift["p11"]["n_data_rows"] == 4
    assert drift["p8"]["extra_columns"] == ["OBS_COMMENT"] and not drift["p8"]["header_matches"]


EXPECTED = ["DATAFLOW", "LAST UPDATE", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD",
            "OBS_VALUE", "OBS_FLAG", "CONF_STATUS"]


def brute_drift(body: str):
    """Header drift by hand: (header, matches, missing, extra, n_rows, empty)."""
    if body is None or body.strip() == "":
        return ([], False, [c for c in EXPECTED if c != "waste"], [], 0, True)
    records = python_records(body)
    header = records[0]
    exp = EXPECTED if "waste" in header else [c for c in EXPECTED if c != "waste"]
    return (header, header == exp, [c for c in exp if c not in header],
            [c for c in header if c not in exp], len(records) - 1, False)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_drift_duplicates_and_periods_match_brute_force(spark, folder, tmp_path):
    from collections import defaultdict

    from longstat.plans import jobs

    base = data_dir(folder)
    rows = _rows_of(folder)
    drift = {r["file_id"]: (list(r["header"]), r["header_matches"], list(r["missing_columns"]),
                            list(r["extra_columns"]), r["n_data_rows"], r["is_empty"])
             for r in jobs.header_drift_report(spark, base).collect()}
    assert drift == {r[0]: brute_drift(r[6]) for r in rows if r[3] == "sdmx_csv"}

    by_body = defaultdict(list)
    for r in rows:
        if r[6]:
            by_body[r[6]].append(r)
    want = sorted((sorted(x[0] for x in g), sorted(x[1] for x in g)) for g in by_body.values() if len(g) > 1)
    got = sorted((list(r["file_ids"]), list(r["paths"])) for r in jobs.duplicate_landings(spark, base).collect())
    assert got == want

    periods = defaultdict(int)
    for r in rows:
        parsed = python_parse(r[6]) if r[3] == "sdmx_csv" else None
        if parsed is None:
            continue
        header, recs = parsed
        for rec in recs:
            period = rec[header.index("TIME_PERIOD")] if "TIME_PERIOD" in header else None
            flow = rec[header.index("DATAFLOW")] if "DATAFLOW" in header else None
            if period is None or not (period.isascii() and period.isdigit()):
                periods[(r[1], flow, period)] += 1
    got_periods = {(r["source_uri"], r["dataflow"], r["time_period"]): r["n_rows"]
                   for r in jobs.invalid_periods(spark, base).collect()}
    assert got_periods == dict(periods)


def test_no_stored_row_holds_a_whole_file(spark, tmp_path):
    body = "DATAFLOW,TIME_PERIOD\n" + "F:X(1.0),2019\n" * 5000
    landed = spark.createDataFrame([(1, "p1", "F:X(1.0)", "sdmx_csv", dt.datetime(2026, 1, 1), len(body), body)], SCHEMA)
    parsed = ingest.parse_landed(landed, str(tmp_path / "parsed"))
    assert parsed.records.count() == 5000
    for folder in (tmp_path / "parsed").iterdir():
        rows = spark.read.parquet(str(folder)).selectExpr("length(to_json(struct(*))) AS size")
        assert rows.where("size > 1000").isEmpty(), folder.name


def test_files_stored_in_one_piece_are_parsed_by_several_tasks(spark):
    # bodies made up for the test, large enough that tasks are not merged
    body = "array_join(transform(sequence(1, 10000), i -> sha2(concat(id, ' ', i), 256)), '') AS body"
    stored = spark.range(0, 320, 1, 10).filter("id < 32").selectExpr("id AS file_id", body)
    assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    tasks = ingest.spread(stored).select("file_id", "body").rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(tasks) == 32 and max(tasks) < 32


def test_widths_are_counted_without_splitting_plain_records(spark):
    records = ["", ",", "a", "a,b,", ",,é", '"a,b",c', '"say ""x,y""\n",', "a\rb,c"]
    frame = spark.createDataFrame([(record,) for record in records], "record string")
    split = landed_csv.split_fields(frame.record)
    counted = frame.select(landed_csv.record_width(frame.record).alias("width"), F.size(split).alias("n")).collect()
    assert [row.width for row in counted] == [row.n for row in counted] == [1, 2, 1, 3, 3, 2, 2, 2]
