"""Near-duplicate documents by an exact similarity join on word n-grams.

Documents are sets of five-word shingles, equal sets being collapsed first.
Rare-first prefixes give candidate pairs; length, position and then sketches of
the full sets (the suffix filter) rule most of them out, and each pair that is
left is verified once on its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked
from longstat.llm.common import stored
from longstat.llm.components import connected_components
from longstat.llm.prefix_join import SIMILAR, close_pairs, may_be_similar, shared_elements, similar_pairs

WORDS = 5  # per shingle
CLASS_BITS = 20  # shingles are counted in 2**20 classes, whose counts order them by rarity: 1 MB, whatever the corpus
SKETCH_BITS = 1024  # that stand for a document's shingles in the suffix filter
SLICES = 1024  # of the counts, summed apart: 8 KB from each input task

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
MIX = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles, component_id.

    Letters A to Z count as lower case and words end at ASCII white space.  Two
    documents are linked when at least 80 % of their distinct five-word shingles
    are common; fewer than five words are one shingle.  ``component_id`` is the
    smallest doc_id that links lead to.  NULL texts and texts without words have
    no shingle and no link.  Rows that repeat a doc_id are one vertex; a row
    without doc_id is linked with nothing and has no component.
    """
    texts = documents.select("doc_id", "text")
    rarity = documents.sparkSession.sparkContext.broadcast(_rarity(texts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in _shingle_sets(batch.column("text")):
                ordered = np.sort(_ordered(shingles, rarity.value))
                kept = ordered[: len(ordered) - -(-len(ordered) * SIMILAR // 100) + 1] if len(ordered) else ordered
                digest = xxhash.xxh3_128_digest(ordered.tobytes()) if len(ordered) else None
                rows.append((digest, len(ordered), kept))
            digests, sizes, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), _arrays(kept)],
                ["doc_id", "digest", "size", "prefix"],
            )

    signed = stored(
        texts.mapInArrow(prefixes, "doc_id long, digest binary, size long, prefix array<long>"), "document-prefixes"
    )
    known = signed.where("doc_id IS NOT NULL AND size > 0")
    # one set stands for all documents that have it: the one of the smallest doc_id
    classes = known.groupBy("digest").agg(F.min(F.struct("doc_id", "size", "prefix")).alias("of"))
    shared = stored(
        shared_elements(classes.select(F.col("of.doc_id").alias("id"), "of.size", "of.prefix")), "shared-shingles"
    )

    # first every set against the hub of each element, then what the found components leave apart
    hub = F.col("hub.id")
    first = shared.where(
        (hub != F.col("id")) & may_be_similar(F.col("size"), F.col("pos"), F.col("hub.size"), F.col("hub.pos"))
    ).select(F.greatest("id", hub).alias("a"), F.least("id", hub).alias("b"))
    first = stored(first.distinct(), "candidates")
    links = _verified(first, texts)
    parts = connected_components(links)
    labelled = shared.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("element").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    labelled = labelled.join(mixed.select("element"), "element", "left_semi").drop("hub")
    x, y = labelled.alias("x"), labelled.alias("y")
    apart = (
        (F.col("x.element") == F.col("y.element"))
        & (F.col("x.id") > F.col("y.id"))
        & (F.col("x.component") != F.col("y.component"))
        & may_be_similar(F.col("x.size"), F.col("x.pos"), F.col("y.size"), F.col("y.pos"))
    )
    rest = x.join(y, apart).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    rest = stored(rest.join(first, ["a", "b"], "left_anti"), "candidates")
    found = connected_components(links.union(_verified(rest, texts)))

    labels = (
        known.groupBy("digest")
        .agg(F.min("doc_id").alias("id"))
        .join(found, "id", "left")
        .select("digest", F.coalesce("component", "id").alias("component_id"))
    )
    components = (
        known.select("doc_id", "digest")
        .join(labels, "digest")
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    return (
        signed.select("doc_id", F.col("size").alias("n_shingles"))
        .join(components, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, without those linked to a smaller doc_id."""
    found = near_duplicates(documents)
    dropped = found.where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full sets are similar."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles.view(np.int64) for shingles in _shingle_sets(batch.column("text"))]
            sketches = [
                np.packbits(np.bincount(shingles & (SKETCH_BITS - 1), minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)
                for shingles in found
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _arrays(found), _arrays(sketches)], ["id", "elements", "sketch"]
            )

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = texts.join(broadcast_checked(ids), "doc_id", "left_semi").mapInArrow(sets, "id long, elements array<long>, sketch array<long>")
    full = stored(full, "document-sets")
    close = close_pairs(pairs, full.select("id", F.size("elements").alias("size"), "sketch"))
    return stored(similar_pairs(close, full), "links")


def _rarity(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each class are in the corpus, on a logarithmic scale from 0 to 127."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            for shingles in _shingle_sets(batch.column("text")):
                np.add.at(counts, (shingles >> np.uint64(64 - CLASS_BITS)).astype(np.int64), 1)
        parts = [part.astype("<i8").tobytes() for part in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), "<i8") for part in table.column("counts"))
        scaled = np.minimum(127, 4 * np.log2(total + 1)).astype(np.uint8)
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "scaled": pa.array([scaled.tobytes()], pa.binary())})

    slices = (
        texts.mapInArrow(count, "slice int, counts binary")
        .groupBy("slice")
        .applyInArrow(add, "slice int, scaled binary")
        .orderBy("slice")
        .collect()
    )
    table = b"".join(row["scaled"] for row in slices)
    return np.frombuffer(table, np.uint8) if table else np.zeros(1 << CLASS_BITS, np.uint8)


def _ordered(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Shingles as numbers that order them by rarity, ties by hash."""
    common = rarity[(shingles >> np.uint64(64 - CLASS_BITS)).astype(np.int64)].astype(np.int64)
    return common << 56 | (shingles & np.uint64((1 << 56) - 1)).astype(np.int64)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct 64-bit shingle hashes of each text."""
    for value in texts:
        words = (value.as_py() or "").encode("utf-8", "replace").translate(LOWER).split()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        n = max(1, len(words) - WORDS + 1) if words else 0
        shingles = np.full(n, np.uint64(min(len(words), WORDS)), np.uint64)
        for i in range(min(len(words), WORDS)):
            shingles = (shingles ^ hashes[i : i + n]) * MIX
            shingles ^= shingles >> np.uint64(32)
        yield np.unique(shingles)


def _arrays(lists: tuple | list) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64)))
