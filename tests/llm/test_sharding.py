from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from longstat.llm.sharding import kd_tree_shards
from tests.llm.rows import documents, variants, words


def check(found, rows, shards):
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in found) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots = defaultdict(list)
    for row in found:
        assert 0 <= row["shard"] < shards
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_near_equal_and_keep_copies_together(spark, shards):
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randint(1, 60))) for _ in range(1500)]
    rows = list(enumerate(texts + texts[:300] + [None, ""]))
    table = spark.createDataFrame([(i, t, f"s{min(i % 9, 3)}", "en" if i % 3 else None) for i, t in rows], "doc_id long, text string, source string, lang string")
    found = kd_tree_shards(table, shards).collect()
    check(found, rows, shards)
    totals, homes = defaultdict(int), defaultdict(set)
    for row in found:
        totals[row["shard"]] += row["size"]
        homes[row["text_crc32"]].add(row["shard"])
    assert max(totals.values()) <= 1.05 * sum(totals.values()) / shards
    assert all(len(home) == 1 for home in homes.values())


def test_a_third_of_all_rows_with_one_text_is_spread(spark):
    rows = list(enumerate(["the same text"] * 500 + [f"text {i} of many" for i in range(1000)]))
    found = kd_tree_shards(documents(spark, rows), 8).collect()
    check(found, rows, 8)
    totals = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert max(totals) <= 1.05 * sum(totals) / 8


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    texts = [f"text {i:04} of many" for i in range(1000)]
    rows = list(enumerate(texts + ["nearly a shard, text"] * 180 + ["half of a shard text"] * 90 + ["a quarter shard text"] * 60))
    found = kd_tree_shards(documents(spark, rows), 5).collect()
    check(found, rows, 5)
    homes = defaultdict(set)
    for row in found:
        homes[row["text_crc32"]].add(row["shard"])
    assert all(len(home) == 1 for home in homes.values())
    totals = [sum(r["size"] for r in found if r["shard"] == s) for s in range(5)]
    assert max(totals) <= 1.05 * sum(totals) / 5


def test_sources_stay_together_whatever_their_names(spark):
    rows = [(i, f"text {i:04}", f"https://example.org/{i % 8}", "en") for i in range(1600)]
    rows.append((1600, "text none", None, "en"))
    found = kd_tree_shards(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 4).collect()
    sources = defaultdict(set)
    for row in found:
        sources[row["shard"]].add(rows[row["doc_id"]][2])
    # the tree cuts at medians: near the borders between sources, so a shard holds its two and bits of its neighbours'
    assert all(len(held) <= 4 for held in sources.values())
    assert sorted(s for held in sources.values() for s in held if s and "/0" in s) == ["https://example.org/0"]


def test_odd_rows_and_empty_table(spark):
    rows = [*variants(4), (5, "repeated id"), (None, "no id"), (None, None)]
    check(kd_tree_shards(documents(spark, rows), 4).collect(), rows, 4)
    assert kd_tree_shards(documents(spark, []), 4).count() == 0
