"""Backlogs, trends and vintages on small tables, with the expected rows worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from longstat.operators import timelines
from longstat.operators.gold import GOLD_SCHEMA

OBS = "DATAFLOW string, freq string, wst_oper string, waste string, unit string, geo string, TIME_PERIOD string, OBS_VALUE string, _loaded_at timestamp"
FLOW = "X:F(1.0)"
DAYS = [dt.datetime(2026, 1, day) for day in range(1, 6)]


def observed(spark, rows):
    """Rows of (wst_oper, waste, unit, geo, year, value, load day)."""
    return spark.createDataFrame([(FLOW, "A", op, waste, unit, geo, year, value, DAYS[day])
                                  for op, waste, unit, geo, year, value, day in rows], OBS)


def test_backlog_explains_later_excess(spark):
    figures = {  # generated, disposed, recovered
        "2001": ("100", "10", "60"), "2002": ("100", None, "60"), "2003": ("50", "20", "50"),
        "2004": ("50", "20", "50"), "2006": ("10", "5", "5"), "2007": (":", "5", "5")}
    rows = [(op, "TOTAL", "T", "AA", year, value, 0) for year, three in figures.items()
            for op, value in zip(("GEN", "DSP", "RCV"), three)]
    rows += [("RCY", "TOTAL", "T", "AA", "2001", "55", 0), ("GEN", "EXP", "T", "AA", "2001", "900", 0),
             ("GEN", "TOTAL", "KG_HAB", "AA", "2000", "7", 0), ("GEN", "TOTAL", "T", "BB", "2001", "10", 0),
             ("DSP", "TOTAL", "T", "BB", "2001", "15", 0), ("RCV", "TOTAL", "T", "BB", "2001", "0", 0)]
    found = timelines.backlog_ledger(observed(spark, rows * 2)).drop("dataflow").collect()
    assert sorted(map(tuple, found)) == [
        ("AA", 2001, 100, 70, 30, 30, None),
        ("AA", 2002, 100, None, None, 30, None),
        ("AA", 2003, 50, 70, -20, 10, True),  # 30 were left over
        ("AA", 2004, 50, 70, -20, -10, False),  # only 10 were
        ("AA", 2006, 10, 10, 0, -10, None),
        ("AA", 2007, None, 10, None, -10, None),
        ("BB", 2001, 10, 15, -5, -5, False),  # nothing known before
    ]


def test_vintages_follow_loads(spark):
    rate = lambda op, value, day, year="2020": (op, None, "PC", "AA", year, value, day)
    rows = [rate("RCY_REU", "80", 0), rate("RCY_REU", "80.0", 1), rate("RCV_REU", "90", 1), rate("RCY_REU", "70", 2),
            rate("RCY_REU", "75", 2), rate("RCY_REU", ":", 3), rate("RCY_REU", "60", 4, "02020"),
            rate("RCY_REU", ":", 0, "2021"), ("GEN", None, "NR", "AA", "2020", "5", 4)]
    found = timelines.gold_vintages(observed(spark, rows + rows[:3])).orderBy("known_from").collect()
    assert [tuple(row)[2:] for row in found] == [
        (2020, DAYS[0], DAYS[1], 80.0, None),
        (2020, DAYS[1], DAYS[2], 80.0, 90.0),
        (2020, DAYS[2], DAYS[3], 75.0, 90.0),  # the greater of two values of one load
        (2020, DAYS[3], DAYS[4], None, 90.0),  # revised to a text that is no number
        (2020, DAYS[4], None, 60.0, 90.0),  # another spelling of the year is a key of its own
    ]


@pytest.mark.parametrize("rates, target_year", [
    ({2001: 70.0, 2002: 75.0, 2004: 80.0}, 2006),
    ({2001: 90.0, 2002: 88.0, 2003: 86.5}, 2003),  # met in the last year, although it falls
    ({2001: 84.0, 2002: 83.0, 2003: 82.0}, None),
    ({2001: 50.0, 2002: 50.5, 2003: 51.0}, None),  # met after more than 30 years
    ({2001: 85.0, 2002: 85.0, 2003: 85.0}, 2003),
])
def test_trend_reaches_target(spark, rates, target_year):
    def gold(geo, year, rate, is_aggregate=False, anomaly=None):
        row = dict.fromkeys(part.split()[0] for part in GOLD_SCHEMA.split(", "))
        return tuple({**row, "dataflow": FLOW, "country_code_eurostat": geo, "year": year, "reuse_recycling_rate": rate,
                      "is_aggregate": is_aggregate, "anomaly_type": anomaly}.values())

    rows = [gold("AA", *item) for item in rates.items()]
    rows += [gold("AA", 2010, 150.0, anomaly="flagged_undiagnosed"), gold("AA", 2011, None)]  # would bend the line
    rows += [gold("BB", year, 90.0) for year in (2001, 2002)]  # too few years
    rows += [gold("UN", year, 90.0, is_aggregate) for year in (2001, 2002, 2003) for is_aggregate in (True, None)]
    (found,) = timelines.target_outlook(spark.createDataFrame(rows, GOLD_SCHEMA)).collect()
    slope, intercept = np.polyfit(list(rates), list(rates.values()), 1)
    assert found["country_code_eurostat"] == "AA" and found["n_years"] == 3 and found["last_year"] == max(rates)
    assert found["slope"] == pytest.approx(slope, abs=1e-9)
    assert found["trend_rate"] == pytest.approx(intercept + slope * max(rates))
    assert found["target_year"] == target_year
