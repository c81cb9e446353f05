"""Gold against its definition, and the reports against SQL over those rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from longstat.operators.gold import GOLD_COLUMNS
from longstat.operators.reports_sql import SQL_BY_QUERY
from longstat.plans import jobs

from .compare import assert_same, duck, normal, rows_of_spark
from .conftest import data_dir
from .expected import gold


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_matches_its_definition(spark, folder):
    base = data_dir(folder)
    assert rows_of_spark(jobs.gold_country_year(spark, base)) == Counter(map(normal, gold(base)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_report_matches_sql(spark, folder, name):
    base = data_dir(folder)
    con = duck(base)
    columns = zip(*gold(base), strict=True)
    con.register("gold", pa.table({name: pa.array(values) for name, values in zip(GOLD_COLUMNS, columns, strict=True)}))
    assert_same(getattr(jobs, name)(spark, base), con, SQL_BY_QUERY[name], name)
