"""Shards of near-equal bytes that keep similar metadata together.

Documents are points in the space of their metadata.  A K-d tree splits them at
the byte-weighted median of the widest dimension until each leaf holds the
target.  Medians come from distributed histograms that are refined step by
step; the driver sees one histogram per open node and never the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.functions.ordering import with_position
from longstat.llm.common import stored, text_or_empty

PLACE_BITS, TIE_BITS, STEP_BITS = 20, 40, 12  # of a coordinate: place on the dimension, tie-break; refined at a time
LARGE = 0.01  # of a shard: groups of equal texts above it are placed before the tree is cut
BUCKETS = 1024  # per shard, within which positions are counted


@dataclass
class _Node:
    """A node that holds ``shards`` shards from number ``first`` on."""

    first: int
    shards: int
    dimension: int = 0
    wanted: float = 0.0  # bytes that belong to the left child
    below: float = 0.0  # bytes known to lie left of ``cut``
    cut: int = 0


def kd_tree_shards(documents: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Assign every row to one of ``shards`` shards: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text plus 1 and is itself a dimension
    besides ``dimensions``.  Equal texts go to one shard, placed by their
    smallest doc_id, or where there is room if they hold over ``LARGE`` of a
    shard.  Only if no shard has room for all is each copy placed by itself.
    ``slot`` numbers the rows of a shard from 0 without
    gaps.  A NULL text counts as empty; NULL metadata lies before all values.
    """
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    names = [f"place{i}" for i in range(len(dimensions) + 1)]
    points = stored(
        documents.select(
            "doc_id",
            size.alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text, size).alias("text_key"),
            *(F.col(dimension).alias(name) for name, dimension in zip(names, dimensions, strict=False)),
            F.log2(size).alias(names[-1]),
        ),
        "shard-points",
    )
    for name in names[:-1]:
        points = _placed(points, name)
    points = stored(points, "shard-points")
    total = points.agg(F.sum("size")).first()[0] or 0
    groups = points.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") > total / shards * LARGE).orderBy(F.desc("bytes"), "text_key").collect()
    room = [total / shards] * shards
    homes = []
    for row in large:  # at most 1 / LARGE for every shard
        home = min((s for s in range(shards) if room[s] >= row["bytes"]), key=lambda s: (-room[s], s), default=-1)
        if home >= 0:
            room[home] -= row["bytes"]
        homes.append((row["text_key"], home))
    homes = points.sparkSession.createDataFrame(homes, "text_key long, home int")
    points = points.join(F.broadcast(homes), "text_key", "left")
    whole = points.where("home >= 0").withColumn("shard", F.col("home"))
    points = points.where("home IS NULL OR home < 0").withColumn("unit", F.xxhash64("text_key", F.when(F.col("home") < 0, F.col("doc_id"))))
    units = points.groupBy("unit").agg(F.sum("size").alias("size"), F.min(F.struct("doc_id", *names)).alias("at"))
    placed = _split(stored(units.select("unit", "size", *(f"at.{name}" for name in names)), "shard-units"), names, room)
    kept = ["doc_id", "size", "text_crc32", "shard"]
    return _with_slots(points.join(placed, "unit").select(*kept).union(whole.select(*kept)))


def _placed(points: DataFrame, name: str) -> DataFrame:
    """Turn a column into numbers that keep its order: text into its rank among the distinct values; NULL is -1."""
    if dict(points.dtypes)[name] != "string":
        return points.withColumn(name, F.coalesce(F.col(name).cast("double"), F.lit(-1.0)))
    values = points.select(F.col(name).alias("value")).where("value IS NOT NULL").distinct()
    values = stored(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "shard-places")
    ranks = with_position(values, ["part", "value"], bucket=["part"], name="rank").select("value", "rank")
    ranked = points.join(broadcast_checked(ranks), F.col(name) == F.col("value"), "left")
    return ranked.withColumn(name, F.coalesce(F.col("rank").cast("double"), F.lit(-1.0))).drop("value", "rank")


def _split(units: DataFrame, names: list[str], room: list[float]) -> DataFrame:
    """Split the tree level by level, in proportion to the room of the shards; returns unit and shard."""
    ends = units.agg(*(f(name).alias(f"{f.__name__}_{name}") for name in names for f in (F.min, F.max))).first()
    coordinates = []
    for name in names:
        low, high = ends[f"min_{name}"] or 0.0, ends[f"max_{name}"] or 0.0
        cell = F.floor((F.col(name) - low) / ((high - low) or 1.0) * ((1 << PLACE_BITS) - 1))
        coordinates.append(F.shiftleft(cell, TIE_BITS) + F.shiftrightunsigned("unit", 64 - TIE_BITS))
    points = units.select("unit", "size", F.array(*coordinates).alias("at"), F.lit(0).alias("shard"))
    nodes = [_Node(0, len(room))]
    while nodes := [node for node in nodes if node.shards > 1]:
        _choose_cuts(points, nodes, len(names), room)
        cuts = points.sparkSession.createDataFrame(
            [(n.first, n.dimension, n.cut, n.first + n.shards // 2) for n in nodes],
            "shard int, dimension int, cut long, right int",
        )
        right = F.get("at", F.col("dimension")) >= F.col("cut")
        points = points.join(F.broadcast(cuts), "shard", "left").select(
            "unit", "size", "at", F.when(right, F.col("right")).otherwise(F.col("shard")).alias("shard")
        )
        nodes = [
            child
            for n in nodes
            for child in (_Node(n.first, n.shards // 2), _Node(n.first + n.shards // 2, n.shards - n.shards // 2))
        ]
    return points.select("unit", "shard")


def _choose_cuts(points: DataFrame, nodes: list[_Node], n_dimensions: int, room: list[float]) -> None:
    """Set each node's widest dimension and its cut at the weighted median, as far as there is room."""
    widths = [(F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i)))).alias(f"width{i}") for i in range(n_dimensions)]
    seen = {row["shard"]: row for row in points.groupBy("shard").agg(F.sum("size").alias("size"), *widths).collect()}
    for node in nodes:
        if row := seen.get(node.first):
            cells = [row[f"width{i}"] >> TIE_BITS for i in range(n_dimensions)]
            node.dimension = cells.index(max(cells))
            middle, end = node.first + node.shards // 2, node.first + node.shards
            node.wanted = row["size"] * sum(room[node.first : middle]) / (sum(room[node.first : end]) or 1.0)
    searching = [node for node in nodes if node.first in seen]
    for shift in range(PLACE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        if not searching:
            break
        searched = points.sparkSession.createDataFrame(
            [(n.first, n.dimension, n.cut) for n in searching], "shard int, dimension int, cut long"
        )
        bucket = F.shiftright(F.get("at", F.col("dimension")) - F.col("cut"), shift)
        sums = (
            points.join(F.broadcast(searched), "shard")
            .groupBy("shard", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"))
            .where(F.col("bucket").between(0, (1 << STEP_BITS) - 1))
            .orderBy("shard", "bucket")
            .collect()
        )
        unsettled = []
        for node in searching:
            for row in (row for row in sums if row["shard"] == node.first):
                if node.below + row["size"] > node.wanted:
                    break
                node.below += row["size"]
            node.cut += row["bucket"] << shift
            if row["size"] > node.wanted / 1000:
                unsettled.append(node)
        searching = unsettled


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: in parallel within buckets, whose sizes are then summed up."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "bucket")
        .agg(F.count("*").alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
