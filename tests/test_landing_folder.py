"""Loading a storage folder against the list of expected files."""

from __future__ import annotations

import datetime as dt

import pytest

from longstat.sources.landing_folder import FilesNotLoadedError, load_landing_folder, require_loaded

HEADER = "DATAFLOW,LAST UPDATE,freq,wst_oper,unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS"
RECORD = "X:F(1),,A,GEN,T,AA,2000,{},,"


def test_each_expected_file_is_reported(spark, tmp_path):
    swapped = HEADER.replace("unit,geo", "geo,unit")
    bodies = {
        "good.csv": f"{HEADER}\n{RECORD.format(1)}\n{RECORD.format(2)}\n", "header.csv": HEADER, "zero.csv": "", "blank.csv": " \n",
        "swapped.csv": f"{swapped}\r\n{RECORD.format(3)}", "short.csv": f"{HEADER}\na,b", "quote.csv": f'{HEADER}\n"a', "stray.csv": "x",
    }
    (tmp_path / "below").mkdir()
    for name, body in bodies.items():
        (tmp_path / ("below" if name == "good.csv" else ".") / name).write_bytes(body.encode())
    names = ["good.csv", "gone.csv", "header.csv", "zero.csv", "blank.csv", "swapped.csv", "short.csv", "quote.csv"]
    expected = spark.createDataFrame([(i, f"in/{name}", "X:F(1)", dt.datetime(2025, 1, 1), name) for i, name in enumerate(names)],
                                     "file_id long, path string, dataflow string, landed_at timestamp, file string")
    report = load_landing_folder(expected, str(tmp_path), "landed_sample")
    assert sorted(tuple(row)[1:] for row in report.collect()) == sorted([
        ("in/good.csv", "loaded", True, 2), ("in/gone.csv", "missing", None, 0), ("in/header.csv", "loaded", True, 0),
        ("in/zero.csv", "empty", None, 0), ("in/blank.csv", "empty", None, 0), ("in/swapped.csv", "loaded", False, 1),
        ("in/short.csv", "unreadable", None, 0), ("in/quote.csv", "unreadable", None, 0)])
    rows = spark.table("landed_sample").select("OBS_VALUE", "geo", "unit", "_source_uri").collect()
    assert sorted(map(tuple, rows)) == [("1", "AA", "T", "in/good.csv"), ("2", "AA", "T", "in/good.csv"), ("3", "T", "AA", "in/swapped.csv")]
    assert sorted(row["path"] for row in spark.table("landed_sample_set_aside").collect()) == ["in/quote.csv", "in/short.csv"]
    with pytest.raises(FilesNotLoadedError, match="2 empty, 1 missing, 2 unreadable"):
        require_loaded(report)
    require_loaded(report.where("outcome = 'loaded'"))
