"""Every query with reference SQL returns the same rows as the SQL, on the
regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from longstat.plans import jobs
from longstat.plans.sql import all_sql

from .compare import assert_same, duck

QUERIES = sorted(all_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, name, folder):
    from .conftest import data_dir

    base = data_dir(folder)
    con = duck(base)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, con, all_sql()[name], name)
