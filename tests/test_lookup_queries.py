"""Queries that read the codelist table, against reference SQL given the
codelist table Spark builds from the structure documents."""

from __future__ import annotations

import pytest

from longstat.operators import codelists as cl
from longstat.operators.lookup_sql import SQL_WITH_LOOKUP
from longstat.plans import jobs
from longstat.sources.structure import parse_structures

from .compare import assert_same, duck
from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_WITH_LOOKUP))
def test_lookup_query_matches_sql(spark, folder, name):
    base = data_dir(folder)
    con = duck(base)
    built = cl.build_codelists_frame(parse_structures(spark.read.parquet(f"{base}/structure_docs.parquet")))
    con.register("codelists", built.toPandas())
    con.register("code_reference", cl.code_reference(built).toPandas())
    assert_same(getattr(jobs, name)(spark, base), con, SQL_WITH_LOOKUP[name], name)
