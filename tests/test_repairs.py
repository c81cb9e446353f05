"""Repairs of odd spelling: each rule on its own, and what the job publishes."""

from __future__ import annotations

import pytest

from longstat.operators.repairs import repair_log, repair_observations
from longstat.plans import jobs

from .conftest import data_dir

OBS = "DATAFLOW string, freq string, wst_oper string, unit string, geo string, TIME_PERIOD string, OBS_VALUE string, OBS_FLAG string"
COUNTRIES = ["AA", "BB", "bb", "CC "]  # BB exists in two spellings

GEOS = {"AA": "AA", "aa": "AA", "\tAa \r\n": "AA", "BB": "BB", "bb": "bb", "Bb": "Bb", "CC": "CC ", "XX": "XX", "": "", None: None}
VALUES = {"12": 12.0, " 12 ": 12.0, "1,5": 1.5, "-1,25\n": -1.25, "1,234": None, "1,2,3": None, "1.234,5": None, ":": None,
          "NaN": None, "1e3": 1000.0, "": None, ",5": None, "1 ,5": None, None: None}
FLAGS = {"e": "e", "E": "e", "eu": "eu", "IPU": "iu", "p": "", "ex": "", "e ": "", "": "", None: ""}


def table(spark, column, texts):
    """Rows that differ in one column, numbered by their year."""
    known = {"DATAFLOW": "X:F(1.0)", "freq": "A", "wst_oper": "GEN", "unit": "T", "geo": "AA", "TIME_PERIOD": "2020",
             "OBS_VALUE": "1", "OBS_FLAG": None}
    return {"obs_totals": spark.createDataFrame(
        [tuple({**known, "TIME_PERIOD": str(i), column: text}.values()) for i, text in enumerate(texts)], OBS)}


def repaired(spark, countries, column, texts):
    """Each text with its repaired row."""
    rows = repair_observations(table(spark, column, texts), countries).collect()
    return list(zip(texts, sorted(rows, key=lambda row: int(row["time_period"])), strict=True))


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame([(code,) for code in COUNTRIES], "geo_code string")


def test_geo(spark, countries):
    for text, row in repaired(spark, countries, "geo", GEOS):
        assert (row["geo"], row["repairs"]) == (GEOS[text], ["geo"] if GEOS[text] != text else []), text


def test_value(spark, countries):
    for text, row in repaired(spark, countries, "OBS_VALUE", VALUES):
        changed = VALUES[text] is not None and text not in ("12", "1e3")
        assert (row["obs_value"], row["repairs"]) == (VALUES[text], ["value"] if changed else []), text


def test_flags(spark, countries):
    for text, row in repaired(spark, countries, "OBS_FLAG", FLAGS):
        found = "".join(c for c, name in zip("eiu", ("is_estimated", "is_imputed", "is_low_reliability")) if row[name])
        assert (found, row["repairs"]) == (FLAGS[text], ["flag"] if FLAGS[text] and text != "e" else []), text


def test_log_counts_each_repair(spark, countries):
    tables = table(spark, "OBS_VALUE", ["1,5", "1,5", " 3", "4", ":"])
    assert sorted(map(tuple, repair_log(tables, countries).collect())) == [
        ("obs_totals", "value", " 3", "3", 1), ("obs_totals", "value", "1,5", "1.5", 2)]


def test_job_publishes_table_and_log(spark):
    base = data_dir("odd")
    rows = jobs.repair_observations(spark, base)
    n_rows = sum(spark.read.parquet(f"{base}/{name}.parquet").count() for name in ("obs_totals", "obs_detail"))
    assert rows.count() == spark.table("repaired_observations").count() == n_rows
    n_repairs = rows.selectExpr("coalesce(sum(size(repairs)), 0)").first()[0]
    assert n_repairs == spark.table("observation_repairs").selectExpr("sum(n_rows)").first()[0] > 0
