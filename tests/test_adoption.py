"""Published tables, and adopting a landed release into them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from longstat.operators import releases
from longstat.plans import jobs, run
from longstat.sources.published import publish

from .test_releases import COLUMNS, lookups, obs

HEADER = "DATAFLOW,LAST UPDATE,freq,wst_oper,{}unit,geo,TIME_PERIOD,OBS_VALUE,OBS_FLAG,CONF_STATUS\n"


def stored_files(spark) -> set[str]:
    folder = spark.catalog.getDatabase("default").locationUri.removeprefix("file:")
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_the_same_content_is_published_once(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "b")], "n int, x string, y string")
    first = publish(rows, "sample")
    files = stored_files(spark)
    assert sorted(publish(rows.orderBy("x"), "sample").collect()) == sorted(first.collect()) == sorted(spark.table("sample").collect())
    assert stored_files(spark) == files

    moved = spark.createDataFrame([(1, None, "a"), (2, None, "b")], rows.schema)
    publish(moved, "sample")
    assert sorted(spark.table("sample").collect()) == sorted(moved.collect())
    assert sorted(first.collect()) == sorted(rows.collect())  # readers of the old version are not disturbed
    publish(rows.limit(0), "sample")
    assert spark.table("sample").count() == 0


def landed(flow: str, records: list[str], *, waste: bool = False, day: int = 1, body: str | None = None) -> tuple:
    text = HEADER.format("waste," if waste else "") + "".join(f"X:{flow}(2.0),,A,{r},,\n" for r in records)
    return (f"{flow}-{day}.csv", f"X:{flow}(2.0)", "sdmx_csv", dt.datetime(2025, 1, day), text if body is None else body)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """A small table folder with one landed release: flows to adopt, and one for every reason to refuse."""
    rate = "RCY_REU,PC,AA,{},{}"
    files = [
        landed("OLD", [rate.format(2000, 1)]), landed("OLD", [rate.format(2000, 90), rate.format(2001, 91)], day=2),
        landed("OLD", [], day=3, body="a,b\n1"),  # newer but unreadable, so the one before counts
        landed("DETAIL", ["GEN,W,T,AA,2000,5"], waste=True), landed("FRESH", [rate.format(2000, 70)]),
        landed("BROKEN", [], body=""), landed("EMPTY", []), landed("ODD", [rate.format("2000-Q1", 5)] * 2),
        landed("TWICE", [rate.format(2000, 5), rate.format(2000, 6)]),
    ]
    tables = {
        "landed_files": spark.createDataFrame([(i, *row) for i, row in enumerate(files)],
                                              "file_id long, path string, dataflow string, file_format string, landed_at timestamp, body string"),
        "obs_totals": spark.createDataFrame([obs(f"X:{flow}(1.0)", "2000", "80") for flow in ("OLD", "TWICE", "OTHER")], COLUMNS).drop("waste"),
        "obs_detail": spark.createDataFrame([obs(f"X:{flow}(1.0)", "2000", "7", waste="W") for flow in ("DETAIL", "DETAIL", "OLD")], COLUMNS),
        **dict(zip(("countries", "anomaly_notes"), lookups(spark), strict=True)),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_a_release_is_adopted_flow_by_flow(spark, folder):
    before = jobs.gold_country_year(spark, folder)
    report = jobs.adopt_release(spark, folder)
    assert {row["flow_id"]: tuple(row)[1:] for row in report.collect()} == {
        "OLD": (True, None, "OLD-2.csv", 2, 2), "DETAIL": (True, None, "DETAIL-1.csv", 1, 2), "FRESH": (True, None, "FRESH-1.csv", 1, 0),
        "BROKEN": (False, "unreadable", None, 0, 0), "EMPTY": (False, "empty", "EMPTY-1.csv", 0, 0),
        "ODD": (False, "invalid period", "ODD-1.csv", 2, 0), "TWICE": (False, "repeated key", "TWICE-1.csv", 2, 1)}
    kept = lambda table: sorted(tuple(row) for row in spark.table(table).select("DATAFLOW", "TIME_PERIOD", "OBS_VALUE").collect())
    assert kept("obs_totals") == [("X:FRESH(2.0)", "2000", "70"), ("X:OLD(2.0)", "2000", "90"), ("X:OLD(2.0)", "2001", "91"),
                                  ("X:OTHER(1.0)", "2000", "80"), ("X:TWICE(1.0)", "2000", "80")]
    assert kept("obs_detail") == [("X:DETAIL(2.0)", "2000", "5")]
    changes = releases.release_impact(*(releases.by_flow(gold.withColumnRenamed("dataflow", "DATAFLOW")) for gold in (before, spark.table("gold_country_year"))))
    assert sorted((row["flow_id"], row["year"], row["change"]) for row in changes.collect()) == [
        ("FRESH", 2000, "added"), ("OLD", 2000, "changed"), ("OLD", 2001, "added")]

    files, tables = stored_files(spark), sorted(map(str, spark.catalog.listTables()))
    assert sorted(jobs.adopt_release(spark, folder).collect()) == sorted(report.collect())
    assert (stored_files(spark), sorted(map(str, spark.catalog.listTables()))) == (files, tables)


def test_exit_status_tells_whether_the_data_passed(spark, folder, tmp_path):
    assert run.main(["adopt_release", folder, "--output", str(tmp_path / "report")]) == 1
    assert spark.read.parquet(str(tmp_path / "report")).count() == 7
    assert run.main(["available_years", folder]) == 0
    with pytest.raises(SystemExit):
        run.main(["getattr", folder])
