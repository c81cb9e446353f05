"""Key questions deal their rows out once, to as many tasks as the rows need."""

from __future__ import annotations

import datetime

import pytest

from longstat.functions import dealing
from longstat.operators import audits, reconcile
from longstat.operators.audits import OBS_COLUMNS
from longstat.sources.tables import TOTALS_KEY


@pytest.fixture()
def totals(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    loaded = datetime.datetime(2026, 5, 1)
    rows = [("X:F(1.0)", "01/05/26", "A", "GEN", "T", "AL", str(1000 + i), "1", None, None, "file", loaded) for i in range(370)]
    columns = [c for c in OBS_COLUMNS if c != "waste"]
    types = {"_loaded_at": "timestamp"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))


def shuffles(frame) -> list[str]:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_a_table_of_many_rows_goes_to_many_tasks(totals):
    assert dealing.dealt_by_key(totals, TOTALS_KEY).rdd.getNumPartitions() == 37


@pytest.mark.parametrize("audit", [audits.latest_observations, audits.revision_history])
def test_rows_are_shuffled_once(totals, audit):
    (shuffle,) = shuffles(audit({"obs_totals": totals}))
    assert ", 37)" in shuffle


def test_keys_are_counted_in_tasks_of_bounded_size(totals):
    (shuffle,) = shuffles(audits.key_uniqueness({"obs_totals": (totals, TOTALS_KEY)}))
    assert ", 37)" in shuffle


def test_late_rows_are_counted_in_tasks_of_bounded_size(totals):
    assert any(", 37)" in shuffle for shuffle in shuffles(audits.late_loaded_rows({"obs_totals": totals})))


def test_two_loads_are_compared_after_one_shuffle(totals):
    side = reconcile.api_side(totals)
    (shuffle,) = shuffles(reconcile.key_counts(side, side, reconcile.TOTALS_KEY, ["obs_value", "obs_flag"]))
    assert ", 74)" in shuffle
