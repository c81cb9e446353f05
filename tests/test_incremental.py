"""Incremental Gold: only changed dataflows are rewritten; a rerun does nothing."""

from __future__ import annotations

import glob
import hashlib
import os

from pyspark.sql import functions as F

from longstat.operators.gold import gold_country_year
from longstat.plans.refresh import dataflow_fingerprints, fold_into_gold, read_gold, refresh_gold


def _digests(state: str) -> dict[str, str]:
    out = {}
    for path in glob.glob(os.path.join(state, "gold", "dataflow=*", "*.parquet")):
        with open(path, "rb") as fh:
            out[path] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_only_changed_dataflows_are_rewritten(spark, sf001, tmp_path):
    totals = spark.read.parquet(f"{sf001}/obs_totals.parquet")
    countries = spark.read.parquet(f"{sf001}/countries.parquet")
    notes = spark.read.parquet(f"{sf001}/anomaly_notes.parquet")
    flows = sorted(r[0] for r in totals.select("DATAFLOW").distinct().collect())
    state = str(tmp_path / "state")
    assert refresh_gold(totals, countries, notes, state) == len(flows)
    before = _digests(state)

    # a revised value in the first dataflow only
    changed = totals.withColumn(
        "OBS_VALUE", F.when((F.col("DATAFLOW") == flows[0]) & (F.col("wst_oper") == "RCY_REU")
                            & (F.col("TIME_PERIOD") == "2010"), F.lit("99.9")).otherwise(F.col("OBS_VALUE")))
    assert refresh_gold(changed, countries, notes, state) == 1
    after = _digests(state)
    untouched = [p for p in before if flows[0].replace(":", "%3A") not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)

    assert refresh_gold(changed, countries, notes, state) == 0
    assert _digests(state) == after
    want = gold_country_year(changed, countries, notes)
    got = read_gold(spark, state)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    # a dataflow that leaves Bronze leaves Gold; a value that moves between columns counts as a change
    fewer = changed.where(F.col("DATAFLOW") != flows[1])
    assert refresh_gold(fewer, countries, notes, state) == 1
    assert read_gold(spark, state).where(F.col("dataflow") == flows[1]).count() == 0
    a, b = (spark.createDataFrame([("F", *row)], "DATAFLOW string, x string, y string") for row in (("5", None), (None, "5")))
    assert dataflow_fingerprints(a).collect() != dataflow_fingerprints(b).collect()


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_notes_and_countries_reach_gold(spark, sf001, tmp_path):
    totals, countries, notes = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("obs_totals", "countries", "anomaly_notes"))
    state = str(tmp_path / "state")
    refresh_gold(totals, countries, notes, state)
    assert read_gold(spark, state).where("anomaly_type = 'documented'").count()
    renamed = countries.withColumn("country_name", F.upper("country_name"))
    for lookups in ((countries, notes.limit(0)), (renamed, notes)):
        assert refresh_gold(totals, *lookups, state) == 0
        assert same_rows(read_gold(spark, state), gold_country_year(totals, *lookups))


def test_late_and_replayed_rows_fold_into_gold(spark, sf001, tmp_path):
    totals, countries, notes = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("obs_totals", "countries", "anomaly_notes"))
    state = str(tmp_path / "state")
    part = F.pmod(F.xxhash64(*totals.columns), F.lit(3))
    for arrived in (0, 1, 1, 2, 0):  # in no order of years, two of them again
        fold_into_gold(totals.where(part == arrived), countries, notes, state)
    assert same_rows(read_gold(spark, state), gold_country_year(totals, countries, notes))
    before = _digests(state)
    fold_into_gold(totals.limit(0), countries, notes, state)
    assert _digests(state) == before


def test_each_dataflow_is_stored_in_one_file(spark, sf001, tmp_path):
    totals, countries, notes = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("obs_totals", "countries", "anomaly_notes"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that small tables have many tasks, as large ones do
    try:
        refresh_gold(totals, countries, notes, str(tmp_path / "refreshed"))
        fold_into_gold(totals, countries, notes, str(tmp_path / "folded"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    n_flows = totals.select("DATAFLOW").distinct().count()
    for state in ("refreshed", "folded"):
        for table in ("groups", "gold"):
            assert len(glob.glob(str(tmp_path / state / table / "dataflow=*" / "*.parquet"))) == n_flows
