from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from longstat.llm.exact_dedup import exact_duplicates
from tests.llm.rows import documents, variants


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda chunk: F.length(chunk).cast("long")])
def test_groups_are_those_of_equal_texts(spark, identifier):
    rows = variants(1)
    long_text = rows[0][1] or "sentence. " * 900
    rows += [(900 + i, "shared opening. " * 200 + tail) for i, tail in enumerate([long_text, long_text, "b", "c"])]
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = {
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    }
    assert {tuple(row) for row in exact_duplicates(documents(spark, rows), identifier).collect()} == expected


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    found = sorted(tuple(r)[:4] for r in exact_duplicates(documents(spark, rows)).where("doc_id IS NOT NULL").collect())
    assert found == [(1, 1, 3, True)] * 2
    assert exact_duplicates(documents(spark, rows)).where("doc_id IS NULL AND kept").count() == 1
    assert exact_duplicates(documents(spark, [])).count() == 0
