"""SimHash fingerprints and their links against plain votes and all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from longstat.llm import simhash
from tests.llm.rows import documents, edited, variants, words


def plain_fingerprint(text: str | None) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] > label[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a], changed = label[b], True
    return label


def test_components_are_those_of_all_close_fingerprints(spark):
    rng = random.Random(31)
    base = " ".join(words(rng, 900))
    rows = variants(30) + [(3000 + i, edited(rng, base, rng.choice([0, 1, 2, 3]))) for i in range(40)]
    prints = {i: plain_fingerprint(text) for i, text in rows}
    expected = components(prints)
    assert len(set(expected.values())) < len(set(prints.values()))
    found = simhash.similar_fingerprints(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {(i, prints[i], expected[i]) for i, _ in rows}
    assert len(found) == len(rows)


def test_repeated_and_missing_ids(spark):
    far = "entirely different words stand here"
    found = simhash.similar_fingerprints(documents(spark, [(4, "a b c"), (4, far), (None, far), (9, far), (7, None), (8, " ")])).collect()
    assert sorted(r["component_id"] for r in found if r["doc_id"]) == [4, 4, 4, 7, 7]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert simhash.similar_fingerprints(documents(spark, [])).count() == 0


@pytest.mark.parametrize("block", [1, 7, 100])
def test_long_texts_are_hashed_in_blocks(monkeypatch, block):
    texts = [text for _, text in variants(32)]
    expected = [plain_fingerprint(text) for text in texts]
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
    assert [simhash.fingerprint(text) for text in texts] == expected


def scattered(rng: np.random.Generator, n: int) -> np.ndarray:
    """Random fingerprints, balls around some of them, and one very dense ball."""
    points = rng.integers(0, 2**63, n, np.uint64) * np.uint64(2)
    flips = lambda base, most: base ^ np.bitwise_or.reduce(np.left_shift(np.uint64(1), rng.integers(0, 64, (len(base), most), np.uint64)), 1)
    return np.unique(np.concatenate([points, flips(points[:200], 2), flips(points[:200], 4), flips(np.repeat(points[:1], n), 2), flips(np.repeat(points[1:2], n), 7)]))


def all_links(points: np.ndarray) -> set[tuple[int, int]]:
    """Each point with the smallest that links lead to."""
    label, close = np.arange(len(points)), np.bitwise_count(points ^ points[:, None]) <= 2
    while True:
        new = np.where(close, label, len(points)).min(1)
        if (new == label).all():
            return set(enumerate(label.tolist()))
        label = new


def test_trees_tear_no_link(spark, monkeypatch):
    points = scattered(np.random.default_rng(3), 1500)
    expected = all_links(points)
    monkeypatch.setattr(simhash, "LEAF_POINTS", 40)
    first = dict(zip(*map(np.ndarray.tolist, simhash._connections(points)), strict=True))
    assert {(i, first.get(i, i)) for i in range(len(points))} == expected

    tree = simhash.VantageTree(points, 20)
    shard, dealt = tree.shards_of(points)
    assert len(set(shard.tolist())) > 8
    homes: dict[int, set[int]] = {}
    for s, p in zip(shard.tolist(), dealt.tolist(), strict=True):
        homes.setdefault(p, set()).add(s)
    a, b = np.nonzero(np.bitwise_count(points ^ points[:, None]) <= 2)
    assert all(homes[x] & homes[y] for x, y in zip(points[a].tolist(), points[b].tolist(), strict=True))

    monkeypatch.setattr(simhash, "SHARD_POINTS", 200)
    monkeypatch.setattr(simhash, "SAMPLE_SHARE", 0.5)
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = simhash.linked_fingerprints(table).collect()
    at = {p: i for i, p in enumerate(points.view(np.int64).tolist())}
    a, b = np.array([(at[r["a"]], at[r["b"]]) for r in links]).T
    moved, firsts = simhash._spanning(len(points), a, b)
    first = dict(zip(moved.tolist(), firsts.tolist(), strict=True))
    assert {(i, first.get(i, i)) for i in range(len(points))} == expected
