"""Plan checks: dimensions are broadcast, no plan runs Python per row, and no
window over observations lacks a partition."""

from __future__ import annotations

import re

import pytest

from longstat.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACT_QUERIES = ["silver_totals", "silver_detail", "country_status", "compliance_by_year",
                "latest_observations", "late_loaded_rows", "repeated_key_report", "diff_summary",
                "unresolved_labels", "export_mass_balance", "null_profile", "unknown_geos"]


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_gold_broadcasts_dimensions_and_partitions_its_window(spark, sf001):
    text = plan_text(jobs._gold(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", text)
    assert windows and all(w.strip() for w in windows)


def test_silver_never_shuffles_facts_for_lookups(spark, sf001):
    text = plan_text(jobs.silver_detail(spark, sf001))
    assert text.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in text
