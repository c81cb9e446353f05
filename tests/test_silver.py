"""Silver against its definition, given the lookup Spark builds from the
structure documents."""

from __future__ import annotations

from collections import Counter

import pytest

from longstat.plans import jobs

from .compare import normal, rows_of_spark
from .conftest import data_dir
from .expected import silver


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["silver_totals", "silver_detail"])
def test_silver_matches_its_definition(spark, folder, name):
    base = data_dir(folder)
    labels = {(r["codelist_id"], r["code"]): r["label"] for r in jobs.code_reference(spark, base).collect()}
    expected = Counter(map(normal, silver(base, labels, name == "silver_detail")))
    assert rows_of_spark(getattr(jobs, name)(spark, base)) == expected
