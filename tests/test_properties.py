"""Properties over the stored tables: invariances a correct plan must keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from longstat.operators import gold as g
from longstat.operators import reconcile as rc
from longstat.plans import jobs


def _tables(spark, base):
    return {t: spark.read.parquet(f"{base}/{t}.parquet")
            for t in ("obs_totals", "obs_detail", "obs_export", "countries", "anomaly_notes")}


def test_table_diffed_with_itself_is_clean(spark, sf001):
    t = _tables(spark, sf001)
    for raw, _, key in rc.datasets(t["obs_export"], t["obs_totals"], t["obs_detail"]).values():
        # the export's natural key is unique, so each row pairs only with itself
        assert rc.side_key_unique(raw, key).first()["unique"]
        x = rc.diff_counters(raw, raw, key=key).first()
        assert x["total_differences"] == 0 and x["keys_matched"] == raw.count()


def test_swapping_sides_swaps_one_sided_counters(spark, sf001):
    sets = rc.datasets(*[_tables(spark, sf001)[n] for n in ("obs_export", "obs_totals", "obs_detail")])
    raw, api, key = sets["detail"]
    ab = rc.diff_counters(raw, api, key=key).first()
    ba = rc.diff_counters(api, raw, key=key).first()
    assert (ab["keys_only_in_raw"], ab["keys_only_in_api"]) == (ba["keys_only_in_api"], ba["keys_only_in_raw"])
    assert ab["keys_matched"] == ba["keys_matched"] and ab["total_differences"] == ba["total_differences"]


def test_repartitioning_changes_nothing(spark, odd):
    t = _tables(spark, odd)
    a = g.gold_country_year(t["obs_totals"], t["countries"], t["anomaly_notes"])
    b = g.gold_country_year(t["obs_totals"].repartition(13, "geo"), t["countries"], t["anomaly_notes"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_unique_on_its_key(spark, odd):
    gold = jobs._gold(spark, odd)
    key = ["dataflow", "country_code_eurostat", "year", "anomaly_note"]
    assert gold.groupBy(*key).count().filter(F.col("count") > 1).count() == 0
    groups = gold.select("dataflow", "country_code_eurostat", "year").distinct().count()
    assert groups == spark.read.parquet(f"{odd}/obs_totals.parquet").select(
        "DATAFLOW", "geo", "TIME_PERIOD").distinct().count()
