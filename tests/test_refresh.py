"""The whole refresh reports the row counts its steps produce on their own."""

from __future__ import annotations

import pytest

from longstat.plans import jobs


def test_refresh_report_matches_standalone_jobs(spark, sf001):
    report = {r["table_name"]: (r["n_rows"], r["n_lists"]) for r in jobs.refresh_run(spark, sf001).collect()}
    assert report["bronze_api"] == (jobs.ingest_api_files(spark, sf001).count(), None)
    assert report["bronze_export"] == (jobs.ingest_labelled_exports(spark, sf001).count(), None)
    codelists = jobs.build_codelists(spark, sf001)
    assert report["codelists"] == (codelists.count(), codelists.select("codelist_id").distinct().count())
    n_gold = jobs.gold_country_year(spark, sf001).count()
    assert report["gold"] == (n_gold, None) and report["extract"] == (n_gold, None)


def test_refresh_rerun_changes_nothing(spark, sf001, tmp_path):
    from longstat.plans import refresh
    from longstat.sources.tables import read_table

    args = [read_table(spark, sf001, t) for t in
            ("landed_files", "structure_docs", "obs_totals", "countries", "anomaly_notes")]
    out = str(tmp_path / "refresh")
    first = sorted(refresh.refresh_run(spark, *args, out).collect())
    gold_1 = spark.read.parquet(out + "/gold").collect()
    bronze_1 = spark.read.parquet(out + "/bronze_api").collect()
    second = sorted(refresh.refresh_run(spark, *args, out).collect())
    assert first == second
    assert sorted(gold_1) == sorted(spark.read.parquet(out + "/gold").collect())
    assert sorted(bronze_1) == sorted(spark.read.parquet(out + "/bronze_api").collect())


def test_stopped_refresh_resumes(spark, sf001, tmp_path, monkeypatch):
    from longstat.plans import refresh
    from longstat.sources.tables import read_table

    tables = {t: read_table(spark, sf001, t) for t in ("landed_files", "structure_docs", "obs_totals", "countries", "anomaly_notes")}
    out = str(tmp_path / "refresh")
    ran = []

    def spied(module, name, fails=False):
        original = getattr(module, name)

        def call(*args, **kwargs):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return original(*args, **kwargs)
        return call

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "gold_country_year", spied(refresh, "gold_country_year", fails=True))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_run(spark, *tables.values(), out)

    ran.clear()
    for module, name in ((refresh.cl, "build_codelists"), (refresh.ingest, "ingest_api_files"),
                         (refresh.ingest, "ingest_labelled_exports"), (refresh, "gold_country_year"), (refresh, "write_extract")):
        monkeypatch.setattr(module, name, spied(module, name))
    resumed = refresh.refresh_run(spark, *tables.values(), out).collect()
    assert ran == ["gold_country_year", "write_extract"]
    for row in resumed[:-1]:
        assert row["n_rows"] == spark.read.parquet(f"{out}/{row['table_name']}").count() > 0

    ran.clear()
    tables["anomaly_notes"] = tables["anomaly_notes"].limit(0)  # Gold must follow its changed input
    changed = refresh.refresh_run(spark, *tables.values(), out).collect()
    assert ran == ["gold_country_year", "write_extract"] and changed[:3] == resumed[:3]
    assert spark.read.parquet(f"{out}/gold").where("anomaly_type = 'documented'").isEmpty()
