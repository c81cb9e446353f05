"""What a release or a revision changes, on small observation tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pytest

from longstat.operators import audits as a
from longstat.operators import gold as g
from longstat.operators import reconcile as rc
from longstat.operators import releases
from longstat.plans import jobs

from .conftest import data_dir

COLUMNS = ("DATAFLOW string, LAST_UPDATE string, freq string, wst_oper string, waste string, unit string, geo string, "
           "TIME_PERIOD string, OBS_VALUE string, OBS_FLAG string, CONF_STATUS string, _source_uri string, _loaded_at timestamp")


def obs(flow, year, value, *, oper="RCY_REU", unit="PC", waste=None, geo="AA", flag=None, day=1):
    return (flow, None, "A", oper, waste, unit, geo, year, value, flag, None, "file", dt.datetime(2024, 1, day))


def lookups(spark):
    return (spark.createDataFrame([("AA", "AA", "Aland", True, False)],
                                  "geo_code string, iso_alpha2 string, country_name string, is_eu_member boolean, is_aggregate boolean"),
            spark.createDataFrame([("AA", 2001, "one"), ("AA", 2001, "two")],
                                  "country_code_iso string, year long, cause_note string"))


def test_release_impact_follows_adoptable_flows(spark):
    current = [obs("X:F(1.0)", "2000", "80"), obs("X:F(1.0)", "2001", "81"), obs("X:F(1.0)", "2002", "82"),
               obs("X:BAD(1.0)", "2000", "50"), obs("X:KEPT(1.0)", "2000", "60")]
    landed = [("F", obs("X:F(2.0)", "2000", "80.0")), ("F", obs("X:F(2.0)", "2001", "90")), ("F", obs("X:F(2.0)", "2003", "84")),
              ("BAD", obs("X:BAD(2.0)", "2000", "51")), ("BAD", obs("X:BAD(2.0)", "2000", "52")),
              ("ODD", obs("X:ODD(2.0)", "2000-Q1", "5"))]
    totals = spark.createDataFrame(current, COLUMNS)
    rows = spark.createDataFrame([(*row, flow, False) for flow, row in landed], COLUMNS + ", flow_id string, has_waste boolean")
    assert [row[0] for row in releases.adoptable_flows(rows).collect()] == ["F"]

    before = g.gold_country_year(releases.by_flow(totals), *lookups(spark))
    after = g.gold_country_year(releases.adopted_totals(totals, rows), *lookups(spark))
    found = {row["year"]: row.asDict() for row in releases.release_impact(before, after).collect()}
    assert {year: row["change"] for year, row in found.items()} == {2001: "changed", 2002: "removed", 2003: "added"}
    assert {row["flow_id"] for row in found.values()} == {"F"}
    assert (found[2001]["old_recycling_rate"], found[2001]["new_recycling_rate"], found[2001]["status_changed"]) == (81, 90, False)
    assert (found[2003]["old_status"], found[2003]["new_status"], found[2003]["status_changed"]) == (None, "fail", True)


def test_gold_shows_the_largest_value_not_the_latest(spark):
    totals = spark.createDataFrame([obs("F", "2000", "90"), obs("F", "2000", "84", day=2), obs("F", "2000", "84", day=2),
                                    obs("F", "2002", "70"), obs("F", "2002", ":", day=2), obs("F", "2003", "70", day=1)], COLUMNS)
    latest = a.latest_observations({"obs_totals": totals})
    found = releases.superseded_values(*(g.gold_country_year(t, *lookups(spark)) for t in (totals, latest))).collect()
    assert sorted(tuple(row)[2:] for row in found) == [
        (2000, "reuse_recycling_rate", 90.0, 84.0, "pass", "fail"),
        (2002, "reuse_recycling_rate", 70.0, None, "undiagnosed", None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_jobs_run_over_whole_tables(spark, folder):
    impact, values = (getattr(jobs, name)(spark, data_dir(folder)) for name in ("release_impact", "superseded_gold_values"))
    for frame, key in ((impact, ["flow_id", "country_code_eurostat", "year"]),
                       (values, ["dataflow", "country_code_eurostat", "year", "indicator"])):
        assert frame.count() == frame.select(*key).distinct().count()


def test_domestic_rates_leave_exports_out(spark):
    def tonnes(oper, waste, value, year="2000"):
        return obs("F", year, value, oper=oper, waste=waste, unit="T")

    detail = spark.createDataFrame([tonnes("GEN", "TOTAL", "200"), tonnes("RCY", "TOTAL", "180"), tonnes("RCY", "EXP", "30"),
                                    tonnes("RCV", "TOTAL", "190"), tonnes("GEN", "TOTAL", "0", "2001"),
                                    tonnes("RCY", "TOTAL", "1", "2001")], COLUMNS)
    found = {row["year"]: tuple(row)[3:] for row in a.domestic_rates(detail).collect()}
    assert found == {2000: (200.0, 90.0, 15.0, 75.0, 95.0, None, None), 2001: (0.0,) + (None,) * 6}


def test_release_diff_counts_the_pairs_of_repeated_keys(spark):
    key = lambda year, waste="W": ("A", "RCY", waste, "T", "AA", year)
    values = [(v, f, None) for v, f in product(["1", "1.0", "2"], [None, "e"])]
    totals = [("X:F(1)", *key("2000", None), *v) for v in values] + [("X:F(1)", *key("2003", None), "1", None, None)]
    detail = [("X:F(1)", *key("2000"), *v) for v in values[:3]] + [("X:F(1)", *key("2001"), "1", None, None)]
    detail += [("X:F(1)", *key("2002", None), "1", None, None), ("X:GONE(1)", *key("2000"), "1", None, None)]
    new = [("X:F(2)", *key("2000", waste), v, None, None) for v in ("1", "1", "3", None) for waste in (None, "W")]
    new += [("X:F(2)", *key("2002", None), "1", None, None), ("X:F(2)", *key(None), "1", None, None)]
    schema = ", ".join(f"{name} string" for name in [*rc.KEY, *rc.MEASURES.values()])

    want = Counter()
    number = lambda text: None if text is None else float(text)
    for current, fresh in ((totals, [row for row in new if row[3] is None]), (detail, [row for row in new if row[3]])):
        sides = defaultdict(lambda: ([], []))
        for side, rows in enumerate((current, fresh)):
            for row in rows:
                if row[0] != "X:GONE(1)":
                    sides[row[1:7]][side].append(row[7:9])
        for parts, (old, landed) in sides.items():
            missing = None in parts[:2] + parts[3:] or (current is detail and parts[2] is None)
            pairs = [] if missing else list(product(old, landed))
            want.update(current=0 if pairs else len(old), new=0 if pairs else len(landed), matched=len(pairs),
                        value=sum(x[0] != y[0] for x, y in pairs), flag=sum(x[1] != y[1] for x, y in pairs),
                        numeric=sum(number(x[0]) != number(y[0]) for x, y in pairs))
    found = rc.release_diff(*(spark.createDataFrame(rows, schema) for rows in (new, totals, detail)))
    assert [tuple(row) for row in found.collect()] == [("F", *want.values())]


def test_release_diff_pairs_totals_on_the_given_tables(spark, sf001):
    found = jobs.release_diff(spark, sf001).collect()
    assert found and all(row["keys_matched"] > 0 for row in found)


def test_a_failed_dataset_raises(spark):
    schema = "dataset string, passed boolean"
    rc.require_reconciled(spark.createDataFrame([("totals", True)], schema))
    with pytest.raises(rc.LoadsDifferError, match="detail"):
        rc.require_reconciled(spark.createDataFrame([("totals", True), ("detail", False)], schema))
