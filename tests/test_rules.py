"""Rules checked on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from longstat.functions.ordering import with_position
from longstat.functions.values import format_pct, strict_year, typed_value
from longstat.operators import audits as a
from longstat.operators import codelists as cl
from longstat.operators import gold as g
from longstat.operators import reconcile as rc
from longstat.operators import reports as r
from longstat.sources.structure import dsd_codes, dsd_components, dsd_guard_report, parse_structures

T0 = dt.datetime(2026, 1, 1)


# --------------------------------------------------------------------------- expressions

def test_number_rule(spark):
    texts = ["12", "-1.5", "+3e2", "1E-3", "1,5", ":", "NaN", " 12 ", "12\n", "1.", ".5", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [row[0] for row in df.select(typed_value("t")).collect()]
    assert got == [12.0, -1.5, 300.0, 0.001, None, None, None, None, None, None, None, None, None]


def test_strict_year_fails_on_quarter(spark):
    df = spark.createDataFrame([("2019",), ("2020-Q1",)], "p string")
    with pytest.raises(Exception):
        df.select(strict_year("p")).collect()


def test_percent_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(84.25,), (84.35,), (118.8,), (None,), (1234.56,)], "x double")
    got = [row[0] for row in df.select(format_pct("x")).collect()]
    assert got == ["84.2%", "84.3%", "118.8%", "n/a", "1234.6%"]


def test_positions_are_consecutive_over_buckets(spark):
    rows = [(b, i) for b in ["a", "b", None, "c"] for i in range(5)]
    df = spark.createDataFrame(rows, "b string, i int").repartition(7)
    got = with_position(df, ["b", "i"], bucket=["b"]).orderBy("position").collect()
    assert [x["position"] for x in got] == list(range(1, 21))
    assert [(x["b"], x["i"]) for x in got] == sorted(rows, key=lambda t: ("" if t[0] is None else "~" + t[0], t[1]))


# --------------------------------------------------------------------------- structure documents

# Structure messages made up for the test: German names before English, a
# German-only name, a code without a name, an unused list, and a list that a
# later document fills while the first user's copy is empty.
DOC_1 = """<m:Structure xmlns:m="urn:example:sdmx:message" xmlns:s="urn:example:sdmx:structure"
 xmlns:c="urn:example:sdmx:common"><m:Structures><s:Codelists>
<s:Codelist id="UNIT"><s:Code id="T"><c:Name xml:lang="de">Tonne (de)</c:Name><c:Name xml:lang="en">Tonne</c:Name></s:Code>
<s:Code id="NR"><c:Name xml:lang="de">Anzahl</c:Name></s:Code><s:Code id="X"></s:Code></s:Codelist>
<s:Codelist id="GEO"></s:Codelist>
<s:Codelist id="UNUSED"><s:Code id="Z"><c:Name xml:lang="en">Zed</c:Name></s:Code></s:Codelist>
</s:Codelists><s:DataStructures><s:DataStructure id="D1"><s:DataStructureComponents>
<s:DimensionList><s:Dimension id="unit"><s:LocalRepresentation><s:Enumeration><Ref id="UNIT"/></s:Enumeration>
</s:LocalRepresentation></s:Dimension><s:Dimension id="geo"><s:LocalRepresentation><s:Enumeration><Ref id="GEO"/>
</s:Enumeration></s:LocalRepresentation></s:Dimension><s:TimeDimension id="TIME_PERIOD"><s:LocalRepresentation>
<s:TextFormat textType="ObservationalTimePeriod"/></s:LocalRepresentation></s:TimeDimension></s:DimensionList>
</s:DataStructureComponents></s:DataStructure></s:DataStructures></m:Structures></m:Structure>"""

DOC_2 = """<m:Structure xmlns:m="urn:example:sdmx:message" xmlns:str="urn:example:sdmx:structure"
 xmlns:com="urn:example:sdmx:common"><m:Structures><str:Codelists>
<str:Codelist id="GEO"><str:Code id="AA"><com:Name xml:lang="en">Aland </com:Name></str:Code></str:Codelist>
<str:Codelist id="UNIT"><str:Code id="T"><com:Name xml:lang="en">tonne</com:Name></str:Code></str:Codelist>
</str:Codelists><str:DataStructures><str:DataStructure id="D2"><str:DataStructureComponents>
<str:DimensionList><str:Dimension id="geo"><str:LocalRepresentation><str:Enumeration><Ref id="GEO"/></str:Enumeration>
</str:LocalRepresentation></str:Dimension></str:DimensionList></str:DataStructureComponents></str:DataStructure>
</str:DataStructures></m:Structures></m:Structure>"""

DOC_EMPTY = """<m:Structure xmlns:m="urn:example:sdmx:message" xmlns:s="urn:example:sdmx:structure">
<m:Structures><s:Codelists><s:Codelist id="FREQ"><s:Code id="A"/></s:Codelist></s:Codelists></m:Structures></m:Structure>"""


def _docs(spark, docs):
    rows = [(i + 1, f"F:D{i + 1}(1.0)", "F", "1.0", T0 + dt.timedelta(days=i), x) for i, x in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id bigint, dataflow string, agency string, version string, "
                                       "fetched_at timestamp, xml string")


def test_codes_labels_and_prefixes(spark):
    parsed = parse_structures(_docs(spark, [DOC_1, DOC_2]))
    codes = {(x["doc_id"], x["codelist_id"], x["code"]): x["label"] for x in dsd_codes(parsed).collect()}
    assert codes[(1, "UNIT", "T")] == "Tonne"           # English wins over an earlier German name
    assert codes[(1, "UNIT", "NR")] == "Anzahl"         # German only: the first name
    assert (1, "UNIT", "X") not in codes                # no name: dropped
    assert codes[(2, "GEO", "AA")] == "Aland "          # exact text, other prefixes
    comps = {(x["doc_id"], x["component_id"]): x["codelist_id"] for x in dsd_components(parsed).collect()}
    assert comps == {(1, "unit"): "UNIT", (1, "geo"): "GEO", (2, "geo"): "GEO"}


def test_first_use_wins_even_if_empty(spark, tmp_path):
    docs = _docs(spark, [DOC_1, DOC_2, DOC_EMPTY])
    parsed = parse_structures(docs)
    owners = {x["codelist_id"]: x["doc_id"] for x in cl.codelist_owner(parsed).collect()}
    assert owners == {"UNIT": 1, "GEO": 1}
    built = cl.build_codelists(docs, str(tmp_path / "codelists")).collect()
    assert {(x["codelist_id"], x["code"]) for x in built} == {("UNIT", "T"), ("UNIT", "NR")}
    assert all(x["_loaded_at"] == T0 for x in built)
    guard = {x["doc_id"]: x for x in dsd_guard_report(parsed).collect()}
    assert guard[1]["empty_codelists"] == ["GEO"] and guard[1]["n_codes"] == 3
    assert not guard[3]["has_components"] and guard[3]["empty_codelists"] == ["FREQ"]
    assert spark.read.parquet(str(tmp_path / "codelists_set_aside")).collect()[0]["doc_id"] == 3
    uniq = cl.code_lookup_uniqueness(parsed).collect()
    assert [(x["code"], x["labels"]) for x in uniq] == [("T", ["Tonne", "tonne"])]


# A made-up document whose foreign-namespace Codelist shares the local name.
DOC_FOREIGN = """<m:Structure xmlns:m="urn:example:sdmx:message" xmlns:s="urn:example:sdmx:structure"
 xmlns:c="urn:example:sdmx:common" xmlns:x="urn:example:other"><m:Structures><s:Codelists>
<s:Codelist id="UNIT"><s:Code id="T"><x:Name xml:lang="en">Wrong</x:Name><c:Name xml:lang="en">Tonne</c:Name></s:Code>
</s:Codelist><x:Codelist id="UNIT"><x:Code id="KG"><c:Name xml:lang="en">Kilo</c:Name></x:Code></x:Codelist>
</s:Codelists></m:Structures></m:Structure>"""


def test_foreign_namespace_elements_are_ignored(spark):
    parsed = parse_structures(_docs(spark, [DOC_FOREIGN]))
    codes = sorted((x["codelist_id"], x["code"], x["label"]) for x in dsd_codes(parsed).collect())
    assert codes == [("UNIT", "T", "Tonne")]


# Made-up documents that say the same with other declarations: single quotes, a default
# namespace, a second prefix for one namespace, a prefix bound anew further down.
SAME = [
    """<m:S xmlns:m='urn:example:sdmx:message' xmlns:s='urn:example:sdmx:structure' xmlns:c='urn:example:sdmx:common'>
<s:Codelist id='U'><s:Code id='T'><c:Name xml:lang='en'>t</c:Name></s:Code></s:Codelist>
<s:Dimension id='unit'><s:Enumeration><Ref id='U'/></s:Enumeration></s:Dimension></m:S>""",
    """<S xmlns="urn:example:sdmx:structure" xmlns:c="urn:example:sdmx:common">
<Codelist id="U"><Code id="T"><c:Name xml:lang="en">t</c:Name></Code></Codelist>
<Dimension id="unit"><Enumeration><Ref xmlns="" id="U"/></Enumeration></Dimension></S>""",
    """<a:S xmlns:a="urn:example:sdmx:structure" xmlns:b="urn:example:sdmx:structure" xmlns:c="urn:example:sdmx:common">
<a:Codelist id="U"><b:Code id="T"><c:Name xml:lang="en">t</c:Name></b:Code></a:Codelist>
<b:Dimension id="unit"><a:Enumeration><Ref id="U"/></a:Enumeration></b:Dimension></a:S>""",
    """<a:S xmlns:a="urn:example:other"><a:Codelist id="WRONG"/><x xmlns="urn:example:other"><Codelist id="WRONG"/></x>
<a:L xmlns:a="urn:example:sdmx:structure"><a:Codelist id="U"><a:Code id="T"><Name xmlns="urn:example:sdmx:common" xml:lang="en">t</Name>
</a:Code></a:Codelist><a:Dimension id="unit"><a:Enumeration><Ref id="U"/></a:Enumeration></a:Dimension></a:L></a:S>""",
]


def test_declarations_decide_not_prefixes(spark):
    parsed = parse_structures(_docs(spark, SAME))
    assert sorted(tuple(x)[2:] for x in dsd_codes(parsed).collect()) == [("U", "T", "t")] * len(SAME)
    assert sorted(tuple(x)[2:] for x in dsd_components(parsed).collect()) == [("unit", "Dimension", "U")] * len(SAME)


def test_repeated_components_empty_names_and_broken_documents(spark):
    document = """<S xmlns="urn:example:sdmx:structure" xmlns:c="urn:example:sdmx:common"><Codelist id="U">
<Code id="T"><c:Name xml:lang="de">Tonne</c:Name><c:Name xml:lang="en"/></Code></Codelist>
<Attribute id="a"><Enumeration><Ref xmlns="" id="U"/></Enumeration></Attribute>
<Dimension id="a"><Enumeration><Ref xmlns="" id="V"/></Enumeration></Dimension><Dimension id="a"/></S>"""
    parsed = parse_structures(_docs(spark, [document, None, "<S><unclosed>", ""]))
    assert [tuple(x)[2:] for x in dsd_codes(parsed).collect()] == [("U", "T", "")]
    assert [tuple(x)[2:] for x in dsd_components(parsed).collect()] == [("a", "Dimension", "V")]
    assert [x["n_codelists"] for x in dsd_guard_report(parsed).orderBy("doc_id").collect()] == [1, 0, 0, 0]


def test_empty_build_fails_before_writing(spark, tmp_path):
    target = tmp_path / "codelists"
    with pytest.raises(cl.EmptyCodelistsError):
        cl.build_codelists(_docs(spark, [DOC_EMPTY]), str(target))
    assert not target.exists()


# --------------------------------------------------------------------------- Gold

OBS = ("DATAFLOW string, LAST_UPDATE string, freq string, wst_oper string, unit string, geo string, "
       "TIME_PERIOD string, OBS_VALUE string, OBS_FLAG string, CONF_STATUS string, _source_uri string, "
       "_loaded_at timestamp")
COUNTRIES = "geo_code string, iso_alpha2 string, country_name string, is_eu_member boolean, is_aggregate boolean"


def _totals(spark, rows):
    full = [("F:T(1.0)", "x", "A", op, unit, geo, year, value, flag, None, "u", T0)
            for op, unit, geo, year, value, flag in rows]
    return spark.createDataFrame(full, OBS)


def _rates(geo, year, rec, rcv):
    out = []
    if rec is not None:
        out.append(("RCY_REU", "PC", geo, year, rec, None))
    if rcv is not None:
        out.append(("RCV_REU", "PC", geo, year, rcv, None))
    return out


def test_gold_targets_anomalies_and_status(spark):
    rows = []
    for geo, year, rec, rcv in [("MT", "2022", "84.1", None), ("MT", "2023", "62.8", None),
                                ("AT", "2018", "85.0", "95.0"), ("AT", "2019", "100.0", "100.0"),
                                ("BE", "2018", None, "90.0"), ("BE", "2019", "90.0", None),
                                ("BG", "2015", "60.0", "70.0"), ("BG", "2019", "80.0", "84.0"),
                                ("CY", "2018", "55.4", "80.0"), ("CY", "2019", "70.4", "80.0"),
                                ("CZ", "2019", "100.1", "100.1"), ("XX", "2019", "90.0", "96.0")]:
        rows += _rates(geo, year, rec, rcv)
    rows += [("GEN", "NR", "AT", "2018", "2.5", "e"), ("DSP", "T", "DK", "2019", "1", "eu")]
    countries = spark.createDataFrame(
        [(c, "GR" if c == "EL" else c, c.lower(), True, False) for c in ["MT", "AT", "BE", "BG", "CY", "CZ", "DK"]],
        COUNTRIES)
    notes = spark.createDataFrame([("MT", 2023, "note a"), ("MT", 2023, "note b")],
                                  "country_code_iso string, year bigint, cause_note string")
    gold = g.gold_country_year(_totals(spark, rows), countries, notes)
    by = {}
    for x in gold.collect():
        by.setdefault((x["country_code_eurostat"], x["year"]), []).append(x)
    assert len(by[("MT", 2023)]) == 2 and {x["anomaly_type"] for x in by[("MT", 2023)]} == {"documented"}
    row = lambda k: by[k][0]
    assert row(("MT", 2022))["target_met"] is False and row(("MT", 2022))["target_met_recovery"] is None
    assert row(("AT", 2018))["target_met"] is True and row(("AT", 2018))["elv_count"] == 3
    assert row(("AT", 2018))["any_estimated"] is True
    assert row(("AT", 2019))["anomaly_type"] is None                 # 100 is not above 100; 15 is not a swing
    assert row(("BE", 2018))["target_met"] is False and row(("BE", 2019))["target_met"] is None
    assert row(("BG", 2019))["anomaly_type"] == "flagged_undiagnosed"  # previous row across a gap
    assert row(("CY", 2019))["anomaly_type"] == "flagged_undiagnosed"  # 70.4 - 55.4 in doubles
    assert row(("CZ", 2019))["anomaly_type"] == "flagged_undiagnosed"
    assert row(("XX", 2019))["is_aggregate"] is None
    dk = row(("DK", 2019))
    assert dk["reuse_recycling_rate"] is None and dk["any_estimated"] is False   # 'eu' sets no flag
    status = {(x["country_code_eurostat"], x["year"]): x["status"] for x in r.country_status(gold).collect()}
    assert status[("MT", 2023)] == "documented" and status[("BE", 2018)] is None
    assert status[("BE", 2019)] == "pass" and status[("BG", 2015)] == "fail"
    comp = {x["year"]: x for x in r.compliance_by_year(gold).collect()}
    assert (comp[2019]["n_pass"], comp[2019]["n_total"], comp[2019]["n_target_met"]) == (2, 5, 3)


def test_pivot_keeps_every_group_and_max(spark):
    rows = [("RCY_REU", "PC", "AT", "2019", "80", None), ("RCY_REU", "PC", "AT", "2019", "90", None),
            ("DSP", "T", "BE", "2019", "5", "i")]
    wide = {x["country_code_eurostat"]: x for x in g.pivot_indicators(_totals(spark, rows)).collect()}
    assert wide["AT"]["reuse_recycling_rate"] == 90.0
    assert wide["BE"]["reuse_recycling_rate"] is None and wide["BE"]["any_imputed"] is True


# --------------------------------------------------------------------------- reconciliation

def _side(spark, rows):
    return spark.createDataFrame(
        [("F:T(1.0)", "A", "GEN", None, "T", geo, year, v, None, None) for geo, year, v in rows],
        "dataflow string, freq string, wst_oper string, waste string, unit string, geo string, "
        "time_period string, obs_value string, obs_flag string, conf_status string")


def test_diff_counts_pairs(spark):
    raw = _side(spark, [("A", "1", "1"), ("B", "1", "1"), ("C", "1", "1"), ("D", "1", None), ("E", "1", "9")])
    api = _side(spark, [("A", "1", "1"), ("B", "1", "1.0"), ("C", "1", "2"), ("D", "1", None), ("F", "1", "9")])
    x = rc.diff_counters(raw, api, key=rc.TOTALS_KEY).first()
    assert (x["keys_matched"], x["keys_only_in_raw"], x["keys_only_in_api"]) == (4, 1, 1)
    assert (x["obs_value_diff"], x["obs_value_numeric_diff"], x["total_differences"]) == (2, 1, 5)


def test_repeated_keys_pair_with_every_match(spark):
    raw = _side(spark, [("A", "1", "1"), ("A", "1", "2")])
    api = _side(spark, [("A", "1", "1"), ("A", "1", "1"), ("A", "1", "3")])
    x = rc.diff_counters(raw, api, key=rc.TOTALS_KEY).first()
    assert x["keys_matched"] == 6 and x["obs_value_diff"] == 4


def test_two_empty_sides_fail_the_verdict(spark):
    empty = _side(spark, [])
    out = rc.reconcile({"totals": (empty, empty, rc.TOTALS_KEY)}).first()
    assert out["real_total"] == 0 and out["control_total"] == 0 and out["passed"] is False


def test_self_diff_is_clean_and_control_is_not(spark):
    side = _side(spark, [("A", "2019", "1"), ("B", "2020", "2")])
    assert rc.diff_counters(side, side, key=rc.TOTALS_KEY).first()["total_differences"] == 0
    assert rc.diff_counters(side, rc.shift_period(side), key=rc.TOTALS_KEY).first()["total_differences"] > 0


# --------------------------------------------------------------------------- sketches against exact counts

def test_sketches_within_stated_error(spark, sf001):
    detail = spark.read.parquet(f"{sf001}/obs_detail.parquet")
    approx = {x["dataflow"]: x["approx_series"] for x in a.approx_series_count(detail).collect()}
    exact = {x["DATAFLOW"]: x["n"] for x in detail.groupBy("DATAFLOW").agg(
        F.count_distinct(F.struct("geo", "wst_oper", "waste", "unit")).alias("n")).collect()}
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    q = a.approx_value_quantiles(detail).collect()
    vals = (detail.select("DATAFLOW", "wst_oper", "unit", typed_value("OBS_VALUE").alias("v"))
            .filter("v IS NOT NULL").groupBy("DATAFLOW", "wst_oper", "unit")
            .agg(F.sort_array(F.collect_list("v")).alias("vs")).collect())
    sorted_vals = {(x[0], x[1], x[2]): x["vs"] for x in vals}
    for row in q:
        vs = sorted_vals[(row["dataflow"], row["wst_oper"], row["unit"])]
        n = len(vs)
        for frac, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(1 for v in vs if v < row[col])
            hi = sum(1 for v in vs if v <= row[col])
            assert lo - 0.01 * n - 1 <= frac * n <= hi + 0.01 * n + 1
