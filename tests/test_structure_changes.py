"""Comparison of successive structure documents, on documents made up for the test."""

from __future__ import annotations

import datetime as dt

from longstat.operators.structure_changes import code_changes, structure_changes
from longstat.sources.structure import PARSED

DAY = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]


def document(doc_id, flow, day, lists):
    codelists = [(name, codes) for name, codes in lists.items()]
    return doc_id, flow, day, [], codelists


def test_changes_between_successive_fetches(spark):
    parsed = spark.createDataFrame([
        document(3, "X:F(1.0)", DAY[0], {"GEO": [("AA", "Aye"), ("BB", "Bee"), ("CC", "Sea")], "OLD": [("x", "X")]}),
        document(1, "X:F(1.1)", DAY[1], {"GEO": [("AA", "Aye"), ("BB", "bee"), ("DD", "Z"), ("DD", "Dee")], "OLD": []}),
        document(2, "X:F(1.1)", DAY[1], {"GEO": [("AA", "Aye"), ("BB", "bee"), ("DD", "Dee")]}),  # as the one before
        document(4, "X:F(1.2)", DAY[2], {}),
        document(5, "X:ONCE(1.0)", DAY[0], {"GEO": [("AA", "Aye")]}),
        document(6, None, DAY[0], {"GEO": [("AA", "Aye")]}), document(7, None, DAY[1], {}),
    ], PARSED)
    columns = "DATAFLOW string, freq string, wst_oper string, unit string, geo string, OBS_FLAG string, CONF_STATUS string"
    used = [("X:F(1.0)", "A", "GEN", "T", geo, None, None) for geo in ("BB", "BB", "CC", "bb")]
    used += [("X:F(9.9)", "A", "GEN", "NR", "BB", "e", None), ("X:OTHER(1.0)", "A", "GEN", "T", "BB", None, None)]
    totals = spark.createDataFrame(used, columns)
    found = structure_changes(code_changes(parsed), [totals, totals.limit(0)]).collect()
    assert sorted(map(tuple, found)) == [
        ("F", 2, 4, "GEO", "AA", "removed", "Aye", None, 0),
        ("F", 2, 4, "GEO", "BB", "removed", "bee", None, 3),
        ("F", 2, 4, "GEO", "DD", "removed", "Dee", None, 0),
        ("F", 3, 1, "GEO", "BB", "relabelled", "Bee", "bee", 3),
        ("F", 3, 1, "GEO", "CC", "removed", "Sea", None, 1),
        ("F", 3, 1, "GEO", "DD", "added", None, "Dee", 0),
        ("F", 3, 1, "OLD", "x", "removed", "X", None, 0),
    ]
