"""Observations published by natural key."""

from __future__ import annotations

import pytest

from longstat.operators import audits as a
from longstat.operators.history import bucket_count, history_report, publish_by_key

from .test_adoption import stored_files
from .test_releases import COLUMNS, obs

ROWS = [obs("F", "2000", "1", day=1), obs("F", "2000", "1", day=1), obs("F", "2000", "2", day=2), obs("F", "2000", "3", day=2),
        obs("F", "2001", None), obs("F", "2002", "5", geo=None, day=3), obs("F", "2002", "5", geo=None, day=4),
        obs("F", "2003", "6", waste="W"), obs("F", "2003", "6")]


def test_report_counts_current_and_superseded_rows(spark):
    stored = publish_by_key(spark.createDataFrame(ROWS, COLUMNS), "sample_by_key", rows_per_bucket=2)
    empty = publish_by_key(spark.createDataFrame([], COLUMNS), "empty_by_key")
    found = {row["table_name"]: tuple(row)[1:] for row in history_report({"sample": stored, "empty": empty}).collect()}
    assert found == {"sample": (9, 8, 5, 2, 6, 3), "empty": (0,) * 6}


def test_questions_about_keys_do_not_move_observations(spark):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    stored = publish_by_key(rows, "sample_by_key", rows_per_bucket=2)
    for question in (a.latest_observations, a.revision_history):
        answer = question({"sample": stored})
        assert sorted(map(str, answer.collect())) == sorted(map(str, question({"sample": rows}).collect()))
        plan = answer._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Bucketed: true" in plan


def test_a_rerun_leaves_everything_as_it_is(spark):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    publish_by_key(rows, "sample_by_key", rows_per_bucket=2)
    files, tables = stored_files(spark), {table.name for table in spark.catalog.listTables()}
    publish_by_key(rows.orderBy("OBS_VALUE"), "sample_by_key", rows_per_bucket=2)
    assert stored_files(spark) == files and {table.name for table in spark.catalog.listTables()} == tables


@pytest.mark.parametrize(("rows", "buckets"), [(0, 1), (1, 1), (10, 1), (11, 2), (20, 2), (21, 4), (1000, 128)])
def test_buckets_are_powers_of_two_that_hold_all_rows(rows, buckets):
    assert bucket_count(rows, 10) == buckets
