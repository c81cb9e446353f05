"""Labelled CSV files: what they hold, that they read back as written, and that a rerun keeps them."""

from __future__ import annotations

import csv
from pathlib import Path

from longstat.sources.csv_files import read_labelled_export
from longstat.sources.labelled_export import labelled_rows, write_labelled_files
from longstat.sources.landed_csv import LABELLED_COLUMNS, LABELLED_NARROW

OBS = ("table_name string, DATAFLOW string, freq string, wst_oper string, waste string, unit string, geo string, "
       "TIME_PERIOD string, OBS_VALUE string, OBS_FLAG string, CONF_STATUS string")
ROWS = [
    ("obs_totals", "X:T(1.0)", "A", "GEN", None, "NR", "AA", "2020", "12", "e", None),
    ("obs_totals", "X:T(1.0)", "A", "GEN", None, "NR", "BB", "2020", " 1,5 ", None, "C"),
    ("obs_detail", "X:D(1.0)", "A", "GEN", "TOTAL", "T", "AA", "2020", None, None, None),
    ("obs_detail", "X:D(2.0)", "A", "GEN", "TOTAL", "T", "CC", "2020", "", None, None),
]
LABELS = [("GEO", "AA", 'Aye, "the\r\nfirst"'), ("GEO", "AA", "Zed"), ("GEO", "BB", " Bee"), ("WASTE", "TOTAL", "All"),
          ("OBS_FLAG", "e", "estimated"), ("UNIT", "AA", "of another list")]


def test_files_read_back_as_written(spark, tmp_path):
    labels = spark.createDataFrame(LABELS, "codelist_id string, code string, label string")
    rows = labelled_rows(spark.createDataFrame(ROWS, OBS), labels)
    assert rows.count() == len(ROWS)
    release = write_labelled_files(rows, str(tmp_path))
    files = {path: path.read_bytes() for path in Path(release).rglob("*.csv")}

    found = []
    for path, body in files.items():
        wide = "table_name=obs_detail" in str(path)
        header, *records = csv.reader(body.decode().splitlines(keepends=True))
        assert header == (LABELLED_COLUMNS if wide else LABELLED_NARROW)
        assert len({record[1] for record in records}) == 1  # one dataflow a file
        back = read_labelled_export(spark, str(path), "2026-01-01", wide=wide).select(*LABELLED_COLUMNS).collect()
        assert len(back) == len(records)
        found += [tuple(row) for row in back]
    order = lambda row: [value or "" for value in row]
    want = [tuple(value or None for value in row[1:]) for row in rows.collect()]
    assert sorted(found, key=order) == sorted(want, key=order)
    by_geo = {row[LABELLED_COLUMNS.index("geo")]: row[LABELLED_COLUMNS.index("geo_label")] for row in found}
    assert by_geo == {"AA": 'Aye, "the\r\nfirst"', "BB": " Bee", "CC": None}

    assert write_labelled_files(rows.orderBy("geo"), str(tmp_path)) == release
    assert {path: path.read_bytes() for path in tmp_path.rglob("*.csv")} == files
