"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

A fingerprint holds 64 majority votes over a text's three-word shingles.  A
tree of vantage points divides the distinct fingerprints by their Hamming
distance: what lies within a node's radius goes to one side, the rest to the
other.  By the triangle inequality only fingerprints just inside the radius can
have a partner outside, so they go to both sides and no pair is torn apart.
The upper tree, fitted on a sample, deals fingerprints out to shards; each
shard grows its own tree below and compares fingerprints within its leaves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.llm.common import stored
from longstat.llm.components import connected_components

WORDS, SEED = 3, 42  # of a shingle and of its hash
REACH = 2  # bits in which linked fingerprints may differ
BLOCK_BYTES = 1 << 20  # of a text that are hashed at a time

SHARD_POINTS = 1 << 14  # fingerprints that a shard should hold
SAMPLE_SHARE, SAMPLE_POINTS = 1 / 256, 1 << 22  # of the fingerprints, and at most so many, shape the upper tree
SHARD_SAMPLE = 64  # of them belong to each shard, so very large inputs have larger shards
LEAF_POINTS = 512  # that are compared with each other
DIVIDES = 0.8  # of a node's fingerprints at most go to one side, else its ball is too dense to divide

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BLANK = re.compile(rb"[ \t-\r]")


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, fingerprint (long), component_id.

    Letters A to Z count as lower case and words end at ASCII white space.
    Fewer than three words are one shingle; NULL texts and texts without words
    have fingerprint 0, which is linked like any other.  Fingerprints that
    differ in at most two bits are linked, and ``component_id`` is the smallest
    doc_id that links lead to.  Rows that repeat a doc_id are linked each by its
    own text; rows without doc_id link nothing and have no component.
    """
    signed = stored(
        documents.select("doc_id", "text").mapInArrow(_sign, "doc_id long, fingerprint long"), "fingerprints"
    )
    firsts = stored(
        signed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints"
    )
    linked = connected_components(linked_fingerprints(firsts.select("fingerprint")))
    grouped = firsts.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-labels")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return signed.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", component.alias("component_id"))


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all of the distinct ``fingerprint`` values with a link between them.

    Each shard gives as few pairs as connect its fingerprints, so thousands of
    close ones do not make millions of pairs.
    """
    n = distinct.count()
    shards = -(-n // SHARD_POINTS)
    share = min(SAMPLE_SHARE, SAMPLE_POINTS / max(n, 1))
    drawn = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = distinct.where(drawn).toArrow() if shards > 1 else None
    points = np.sort(sample.column(0).to_numpy().view(np.uint64)) if sample else np.zeros(0, np.uint64)
    tree = distinct.sparkSession.sparkContext.broadcast(VantageTree(points, shards))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, dealt = tree.value.shards_of(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(dealt.view(np.int64))], ["shard", "fingerprint"])

    def connect(table: pa.Table) -> pa.Table:
        found = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        a, b = _connections(found)
        return pa.table({"a": found[a].view(np.int64), "b": found[b].view(np.int64)})

    return distinct.mapInArrow(deal, "shard int, fingerprint long").groupBy("shard").applyInArrow(connect, "a long, b long")


class VantageTree:
    """Deals fingerprints out to shards so that linked ones meet in at least one."""

    def __init__(self, sample: np.ndarray, shards: int) -> None:
        least = max(SHARD_SAMPLE, len(sample) // max(shards, 1))
        nodes: list[tuple[int, int, int, int]] = []  # vantage point, radius, node inside, node outside; leaves: radius -1
        open_nodes = [(0, sample)]
        nodes.append((0, -1, 0, 0))
        while open_nodes:
            at, points = open_nodes.pop()
            if len(points) >= 2 * least and (cut := _cut(points)):
                inside, outside = len(nodes), len(nodes) + 1
                nodes[at] = (*cut, inside, outside)
                nodes += [(0, -1, 0, 0)] * 2
                open_nodes += zip((inside, outside), _sides(points, *cut), strict=True)
        self.vantage = np.array([node[0] for node in nodes], np.uint64)
        self.radius, self.inside, self.outside = np.array([node[1:] for node in nodes], np.int32).T

    def shards_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard numbers, and with each a fingerprint that belongs there."""
        at, shards, dealt = np.zeros(len(points), np.int32), [], []
        while len(points):
            leaf = self.radius[at] < 0
            shards.append(at[leaf])
            dealt.append(points[leaf])
            at, points = at[~leaf], points[~leaf]
            distance, radius = np.bitwise_count(points ^ self.vantage[at]).astype(np.int32), self.radius[at]
            near, far = distance <= radius, distance > radius - REACH
            at = np.concatenate([self.inside[at[near]], self.outside[at[far]]])
            points = np.concatenate([points[near], points[far]])
        return np.concatenate([np.zeros(0, np.int32), *shards]), np.concatenate([np.zeros(0, np.uint64), *dealt])


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The vantage point and radius that leave the smallest larger side, if any divides the points."""
    some = points[:: -(-len(points) // 1024)]
    vantages = some[:: -(-len(some) // 8)]
    distances = np.bitwise_count(some ^ vantages[:, None])
    within = np.array([np.bincount(row, minlength=65).cumsum() for row in distances]) / len(some)
    beyond = 1 - np.pad(within, ((0, 0), (REACH, 0)))[:, :65]
    larger = np.maximum(within, beyond)
    best, radius = np.unravel_index(larger.argmin(), larger.shape)
    return (int(vantages[best]), int(radius)) if larger[best, radius] <= DIVIDES else None


def _sides(points: np.ndarray, vantage: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The points within the radius, and those outside with all that may have a partner there."""
    distance = np.bitwise_count(points ^ np.uint64(vantage)).astype(np.int32)
    return points[distance <= radius], points[distance > radius - REACH]


def _connections(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) in the sorted distinct points that connect all linked ones; fewer than there are points."""
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    open_nodes = [points]
    while open_nodes:
        node = open_nodes.pop()
        if len(node) <= LEAF_POINTS:
            a, b = np.nonzero(np.triu(np.bitwise_count(node ^ node[:, None]) <= REACH, 1))
        elif cut := _cut(node):
            open_nodes += _sides(node, *cut)
            continue
        else:
            a, b = _dense_pairs(node)
        if len(a):
            a, b = _spanning(len(node), a, b)
            pairs.append((np.searchsorted(points, node[a]), np.searchsorted(points, node[b])))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    return _spanning(len(points), a, b)


def _dense_pairs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all linked points of a ball too dense to divide.

    Two points differ in at most two bits exactly if they have a common
    neighbour, or are neighbours: so all points are sorted with their 64
    neighbours, and those of equal ones are paired in a row.
    """
    flips = np.concatenate([[np.uint64(0)], np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))])
    around = (points[:, None] ^ flips).ravel()
    order = np.argsort(around, kind="stable")
    same = np.flatnonzero(around[order[1:]] == around[order[:-1]])
    return order[same] // 65, order[same + 1] // 65


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the graph of the pairs over n points: each point that is not its component's first, and that first."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (a, b):
            np.minimum.at(label, before[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(n))
            return moved, label[moved]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text.as_py()) for text in batch.column(1)), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprint(text: str | None) -> int:
    """64 bits, each set if it is in more than half of the shingles' hashes."""
    data = (text or "").encode("utf-8", "replace")
    votes, n = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(data):
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def _shingle_hashes(data: bytes) -> Iterator[np.ndarray]:
    """Hashes of all shingles, a block of the text at a time."""
    words: list[bytes] = []
    start = hashed = 0
    while start < len(data):
        space = BLANK.search(data, start + BLOCK_BYTES)
        end = space.start() if space else len(data)
        words = words[1 - WORDS :] + data[start:end].translate(LOWER).split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(WORDS)), strict=False))
        n = max(0, len(words) - WORDS + 1)
        if n:
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
        hashed += n
        start = end
    if words and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
